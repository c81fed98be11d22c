"""Test validation rules, reconciliation and weather checks on small synthetic datasets with invalid rows."""

import json

import pytest

from tallyhouse.errors import CheckError, DataError
from tallyhouse.frames import create_local_dataframe
from tallyhouse.operators import (
    city_weather,
    cleaning,
    reconcile,
    sales_rules,
    versions,
    weather_records,
)
from tallyhouse.sources.responses import classify_responses
from tests.support import START, assert_same_rows, feed, collect_rows

VALID_ENTRY = {"month": "2026-01", "region": "서울", "amount": "1", "category": " "}


def test_every_entry_is_accepted_or_quarantined_with_all_its_errors(spark):
    cases = [
        {
            "month": "\t2026-02\n",
            "region": "\N{IDEOGRAPHIC SPACE}NA",
            "amount": " 1e3 ",
            "extra": [],
        },
        {"month": "2026-13", "amount": "0"},
        {"month": None, "region": " ", "amount": "NaN", "extra": [None]},
    ]
    entries_df = feed(spark, "sale_entries", [VALID_ENTRY | case for case in cases])
    assert collect_rows(sales_rules.accepted_entries(entries_df, ["row_id"])) == [
        (1, "2026-02", "NA", 1000, None)
    ]
    rejected = collect_rows(sales_rules.quarantined_entries(entries_df, ["row_id"]))
    assert [row for _, row, _ in rejected] == [
        {"extra": None} | VALID_ENTRY | case for case in cases[1:]
    ]
    messages = [[error.pop("message") for error in errors] for _, _, errors in rejected]
    assert messages[0] == ["month must be YYYY-MM", "amount must be a number above 0"]
    assert [
        [tuple(error.values()) for error in errors] for _, _, errors in rejected
    ] == [
        [("month", "format", "2026-13"), ("amount", "not_positive", "0")],
        [
            ("month", "blank", None),
            ("region", "blank", " "),
            ("amount", "not_number", "NaN"),
            ("extra", "surplus", "[null]"),
        ],
    ]


def test_select_required_reports_all_missing_columns(spark):
    with pytest.raises(DataError, match="amount, region"):
        cleaning.select_required(spark.range(1), ["region", "id", "amount"])


def test_select_by_alias_accepts_source_or_target_names(spark):
    mixed_df = create_local_dataframe(
        spark, [("t", 3.0, "c")], "local_time string, `기온` double, city string"
    )
    renamed_df = cleaning.select_by_alias(mixed_df, weather_records.KOREAN_NAMES)
    assert (renamed_df.columns, collect_rows(renamed_df)) == (
        ["도시", "기온", "현지시각"],
        [("c", 3, "t")],
    )


def test_reconcile_handles_null_keys_mixed_types_and_tolerance(spark):
    left = [(None, 10**12, 1, 1), (1, 5, 5, 1), (2, 5, 5, 1), (4, None, None, 0)]
    right = [
        (None, 1e12 + 900, 1, 1),
        ("1", 5.00001, 5, 1),
        ("3", 5, 5, 1),
        ("4", None, None, 0),
    ]
    left = create_local_dataframe(
        spark, left, "key int, total bigint, mean int, count int"
    )
    right = create_local_dataframe(
        spark, right, "key string, total double, mean double, count bigint"
    )
    statuses = dict(
        collect_rows(reconcile.reconcile(left, right, ["key"]).select("key", "verdict"))
    )
    assert statuses == {
        None: "equal",
        "1": "different",
        "2": "left_only",
        "3": "right_only",
        "4": "equal",
    }
    assert reconcile.reconcile(left, left, ["key"], strict=True).count() == 4
    with pytest.raises(CheckError, match="3 key"):
        reconcile.reconcile(left, right, ["key"], strict=True)


def test_control_checks_require_exact_counts_and_sums_within_tolerance():
    reconcile.enforce_control_checks([reconcile.ControlCheck("sum", 0.1 + 0.2, 0.3)])
    with pytest.raises(CheckError, match="rows"):
        reconcile.enforce_control_checks(
            [reconcile.ControlCheck("rows", 10**12, 10**12 + 1)]
        )


def test_versions_are_ordered_by_load_time_then_row_id(spark):
    rows = [
        {"order_id": 7},
        {"order_id": 7, "loaded_at": START},
        {"order_id": 7, "loaded_at": START},
        {},
        {},
    ]
    df = feed(spark, "sale_orders", rows)
    versions_df = versions.first_and_latest_versions(
        df, versions.order_dedup_keys(), versions.ORDER_VERSION_COLUMNS
    )
    assert_same_rows(
        versions_df.filter("NOT is_latest").select("row_id"), [(2,), (4,), (5,)]
    )
    assert_same_rows(
        versions_df.filter("is_latest").select("row_id"), [(1,), (4,), (5,)]
    )


def readings(spark, *batches):
    rows = [
        {
            "batch_id": batch_id,
            "payload": json.dumps(
                {"city": " 서울 ", "temperature": value, "현지시각": "noon"}
            ),
        }
        for batch_id, batch in enumerate(batches)
        for value in batch
    ]
    return feed(spark, "weather_records", rows)


def test_invalid_record_fails_only_its_own_batch(spark, like_a_cluster):
    records_df = readings(spark, [25, "3.5"], [7, True])
    validated_df = weather_records.validate_records(records_df).select(
        "record_id", "faults", "batch_ok"
    )
    assert_same_rows(
        validated_df,
        [(1, None, True), (2, None, True), (3, None, False), (4, "temperature", False)],
    )
    assert_same_rows(
        weather_records.valid_batches_to_korean_table(records_df),
        [("서울", 25.0, "noon"), ("서울", 3.5, "noon")],
    )


def test_non_numeric_value_promotes_batch_to_string(spark):
    promoted_df = weather_records.promote_types_per_batch(
        readings(spark, [7, 1e-5, " mild "], [" 1e1 ", 2, None, ""])
    )
    text_rows = [(0, "string", None, text) for text in ("7.0", "0.00001", "mild")]
    assert_same_rows(
        promoted_df.drop("record_id"),
        [*text_rows, (1, "double", 10.0, None), (1, "double", 2.0, None)],
    )


def test_response_outcomes(spark):
    valid_body = '{"current_weather": {"temperature": null}}'
    cases = [
        (None, valid_body, "no_response"),
        (300, valid_body, "http_error"),
        (200, valid_body + "<html>", "bad_json"),
        (200, "null", "not_object"),
        (
            299,
            '{"temperature": 3, "current_weather": [{"temperature": 3}]}',
            "no_temperature",
        ),
        (200, valid_body, "ok"),
    ]
    rows = [
        {"api": "weather", "status": status, "body": body} for status, body, _ in cases
    ]
    df = feed(spark, "api_responses", rows)
    assert [
        row[2] for row in sorted(collect_rows(classify_responses(df.union(df))))
    ] == [case[2] for case in cases]
    with pytest.raises(DataError, match="5 unusable.*no_response"):
        classify_responses(df, strict=True)


def test_retried_country_calls_do_not_duplicate_rows(spark, like_a_cluster):
    coords = {"lat": 1.0, "lon": 2.0}
    cities_df = feed(
        spark,
        "cities",
        [
            {"name": "a", "tz": tz, **coords}
            for tz in ("Africa/Windhoek", "Asia/Nowhere")
        ],
    )
    zones_df = feed(spark, "zone_countries", [{"tz": "Africa/Windhoek", "code": "NA"}])
    country = {"api": "country", "country_code": "NA", "status": 200}
    responses = [
        (1, []),
        (1, ["UTC+01:00", "UTC+02:00"]),
        (1, ["UTC+01:00"]),
        (2, "UTC+01:00"),
    ]
    rows = [{"api": "weather", "poll_id": poll, **coords} for poll in (1, 2, 3)] + [
        {"api": "weather", "poll_id": 1}
    ]
    rows += [
        {**country, "poll_id": poll, "body": json.dumps({"timezones": zones})}
        for poll, zones in responses
    ]
    log_df = feed(spark, "api_responses", rows)
    expected = [
        (1, 1, "NA", 6, 2, "paired"),
        (2, 1, "NA", None, None, "bad_country_response"),
        (3, 1, "NA", None, None, "no_country_response"),
        (4, None, None, None, None, "no_city"),
        *(
            (response_id, 2, None, None, None, "unknown_zone")
            for response_id in (1, 2, 3)
        ),
    ]
    assert_same_rows(
        city_weather.build_pairing_report(log_df.union(log_df), cities_df, zones_df),
        expected,
    )
    with pytest.raises(DataError, match="unknown_zone"):
        city_weather.build_pairing_report(log_df, cities_df, zones_df, strict=True)
