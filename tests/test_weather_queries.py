"""Check weather queries and jobs against a reference that uses Python's own JSON parser and time zone rules."""

from collections import Counter
from zoneinfo import ZoneInfo, available_timezones

import numpy as np
import pytest

from tallyhouse.queries import jobs, streams, weather
from tests import plain
from tests.support import assert_same_rows

ZONES = available_timezones()
ABSENT = object()


def read_response(row):
    body = plain.parse_json(row["body"])
    status = row["status"]
    failures = {
        "no_response": status is None,
        "http_error": status not in range(200, 300),
        "bad_json": body is plain.NOT_JSON,
        "not_object": not isinstance(body, dict),
    }
    error = next((name for name, failed in failures.items() if failed), None)
    current, zones = (
        (None, None) if error else (body.get("current_weather"), body.get("timezones"))
    )
    value = current.get("temperature", ABSENT) if isinstance(current, dict) else ABSENT
    return row | {
        "fault": error,
        "value": value,
        "zones": len(zones) if isinstance(zones, list) else 0,
    }


def degrees(value):
    return plain.number(value) if isinstance(value, str) else plain.json_number(value)


@pytest.fixture(scope="module")
def responses(feeds):
    return list(
        {
            row["response_id"]: read_response(row)
            for row in feeds.rows("api_responses")
        }.values()
    )


@pytest.fixture(scope="module")
def calls(feeds, responses):
    """Left join weather calls to cities on coordinates, returning (call, city, local time) tuples."""
    cities = plain.group_by(
        feeds.rows("cities"), lambda city: (city["lat"], city["lon"])
    )
    return [
        (
            call,
            city,
            (
                call["fetched_at"].astimezone(ZoneInfo(city["tz"]))
                if city and city["tz"] in ZONES
                else None
            ),
        )
        for call in responses
        if call["api"] == "weather"
        for city in cities.get((call["lat"], call["lon"]), [None])
    ]


def format_local_time(local_dt):
    return local_dt and f"{local_dt:%m/%d/%Y %H:%M}"


@pytest.fixture(scope="module")
def pair(feeds, responses):
    """Return a function mapping a call and city to (country code, country response ID, time zone count, outcome)."""
    codes = {row["tz"]: row["code"] for row in feeds.rows("zone_countries")}
    index = plain.group_by(
        (r for r in responses if r["api"] == "country"),
        lambda r: (r["poll_id"], r["country_code"]),
    )

    def match_country_response(call, city):
        if city is None or city["tz"] not in codes:
            return None, None, None, "unknown_zone" if city else "no_city"
        code = codes[city["tz"]]
        candidates = index.get((call["poll_id"], code), [])
        valid_responses = sorted(
            (r["fetched_at"], r["response_id"], r["zones"])
            for r in candidates
            if r["zones"]
        )
        if not valid_responses:
            return (
                code,
                None,
                None,
                "bad_country_response" if candidates else "no_country_response",
            )
        return code, *valid_responses[0][1:], "paired"

    return match_country_response


def test_parse_api_responses_and_extract_json_field(spark, data_dir, responses):
    expected = []
    for response in responses:
        value = response["value"] if response["api"] == "weather" else None
        outcome = response["fault"] or ("no_temperature" if value is ABSENT else "ok")
        reading = plain.json_number(value), plain.json_string(value)
        expected.append((response["response_id"], response["api"], outcome, *reading))
    assert_same_rows(weather.parse_api_responses(spark, data_dir), expected)
    expected_weather = [
        (response_id, *rest) for response_id, api, *rest in expected if api == "weather"
    ]
    assert_same_rows(weather.extract_json_field(spark, data_dir), expected_weather)


def test_join_city_responses(spark, data_dir, calls, pair):
    expected = [
        (call["response_id"], city and city["city_id"], *pair(call, city))
        for call, city, _ in calls
    ]
    assert_same_rows(weather.join_city_responses(spark, data_dir), expected)


def test_format_local_time(spark, data_dir, calls):
    expected = []
    for call, city, local_dt in calls:
        if city:
            offset = local_dt and int(local_dt.utcoffset().total_seconds() / 60)
            expected.append(
                (
                    call["response_id"],
                    city["city_id"],
                    city["tz"],
                    format_local_time(local_dt),
                    offset,
                )
            )
    assert_same_rows(weather.format_local_time(spark, data_dir), expected)


def test_daily_city_temperatures(spark, data_dir, calls):
    readings = [
        (city["city_id"], local_dt.date(), degrees(call["value"]))
        for call, city, local_dt in calls
        if local_dt
    ]
    days = plain.group_by(
        (r for r in readings if r[2] is not None), lambda r: r[:2], lambda r: r[2]
    )
    expected = [
        (*key, len(temps), min(temps), sum(temps) / len(temps), max(temps))
        for key, temps in days.items()
    ]
    assert_same_rows(weather.daily_city_temperatures(spark, data_dir), expected)


def test_job_weather_etl(spark, data_dir, calls, pair):
    expected = []
    for call, city, local_dt in calls:
        value = degrees(call["value"])
        text = plain.filled(call["value"]) if value is None else None
        if (
            local_dt
            and plain.filled(city["name"])
            and pair(call, city)[-1] == "paired"
            and (value is not None or text)
        ):
            ids = call["response_id"], city["city_id"]
            expected.append(
                (
                    *ids,
                    plain.strip(city["name"]),
                    value,
                    text,
                    format_local_time(local_dt),
                )
            )
    assert_same_rows(jobs.job_weather_etl(spark, data_dir), expected)


def test_stream_weather_latest(spark, data_dir, calls):
    latest = {}
    for call, city, local_dt in sorted(
        calls, key=lambda row: (row[0]["fetched_at"], row[0]["response_id"])
    ):
        value = degrees(call["value"])
        if local_dt and plain.filled(city["name"]) and value is not None:
            reading = (
                call["response_id"],
                call["fetched_at"],
                value,
                format_local_time(local_dt),
            )
            latest[city["city_id"]] = (
                city["city_id"],
                plain.strip(city["name"]),
                *reading,
            )
    assert_same_rows(streams.stream_weather_latest(spark, data_dir), latest.values())


def test_stream_response_outcomes(spark, data_dir, responses):
    def get_api_hour_key(response):
        return response["api"], response["fetched_at"].replace(
            minute=0, second=0, microsecond=0
        )

    hourly_outcomes = plain.group_by(
        responses, get_api_hour_key, lambda response: response["fault"]
    )
    outcome_types = ("no_response", "http_error", "bad_json", "not_object", None)
    expected = [
        (*key, len(outcomes), *map(outcomes.count, outcome_types))
        for key, outcomes in hourly_outcomes.items()
    ]
    assert_same_rows(streams.stream_response_outcomes(spark, data_dir), expected)


@pytest.fixture(scope="module")
def records(feeds):
    """Return (record ID, batch ID, city, temperature, local time, errors) tuples, with None for invalid values."""
    parsed_records = []
    for row in feeds.rows("weather_records"):
        payload = plain.parse_json(row["payload"])
        fields = payload if isinstance(payload, dict) else {}
        aliases = {"city": "도시", "temperature": "기온", "local_time": "현지시각"}
        raw = {
            name: fields.get(korean, fields.get(name))
            for name, korean in aliases.items()
        }
        values = {name: plain.filled(value) for name, value in raw.items()}
        values["temperature"] = values["temperature"] or plain.json_number(
            raw["temperature"]
        )
        errors = (
            ",".join(name for name, value in values.items() if value is None)
            if fields is payload
            else "payload"
        )
        parsed_records.append(
            (row["record_id"], row["batch_id"], *values.values(), errors or None)
        )
    return parsed_records


def as_text(value):
    return (
        value if isinstance(value, str) else np.format_float_positional(value, trim="0")
    )


def test_validate_weather_and_rename_by_alias(spark, data_dir, records):
    failed_batches = {batch for _, batch, *_, errors in records if errors}
    expected = []
    for record_id, batch, city, value, time, errors in records:
        values = (
            [None] * 4
            if errors
            else (city, plain.json_number(value), plain.json_string(value), time)
        )
        expected.append(
            (record_id, batch, *values, errors, batch not in failed_batches)
        )
    assert_same_rows(weather.validate_weather(spark, data_dir), expected)

    valid_rows = [record[2:5] for record in records if record[1] not in failed_batches]
    convert = (
        as_text
        if any(degrees(value) is None for _, value, _ in valid_rows)
        else degrees
    )
    renamed_df = weather.rename_by_alias(spark, data_dir)
    assert renamed_df.columns == ["도시", "기온", "현지시각"]
    assert_same_rows(
        renamed_df, [(city, convert(value), time) for city, value, time in valid_rows]
    )


def test_promote_numeric_column(spark, data_dir, records):
    readings = [
        (record_id, batch, value)
        for record_id, batch, _, value, *_ in records
        if value is not None
    ]
    text_counts = Counter(
        batch for _, batch, value in readings if degrees(value) is None
    )
    expected = [
        (
            record_id,
            batch,
            *(
                ("string", None, as_text(value))
                if text_counts[batch]
                else ("double", degrees(value), None)
            ),
        )
        for record_id, batch, value in readings
    ]
    assert_same_rows(weather.promote_numeric_column(spark, data_dir), expected)


def test_sink_parquet_columns(spark, data_dir, records):
    complete = [
        (city, degrees(value))
        for _, _, city, value, time, _ in records
        if city and time
    ]
    assert_same_rows(
        weather.sink_parquet_columns(spark, data_dir),
        [row for row in complete if row[1] is not None],
    )
