"""Join logged weather API calls to their cities and country responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    resolve_timezone,
    format_local_time,
    utc_offset_minutes,
    to_local_timestamp,
)
from tallyhouse.functions.text import blank_to_null, first_label
from tallyhouse.joins import Lookup
from tallyhouse.operators.cleaning import drop_nulls
from tallyhouse.operators.validation import fail_on_errors
from tallyhouse.operators.weather_records import numeric_temperature
from tallyhouse.sources.responses import parse_responses

COORDINATE_COLUMNS = ["lat", "lon"]


def filter_weather_calls(responses: DataFrame) -> DataFrame:
    """Filter the response log to weather API calls, without deduplicating."""
    return responses.filter(F.col("api") == "weather")


def normalize_cities(cities: DataFrame) -> DataFrame:
    """Add ``city`` (the trimmed name, null if blank) and ``zone`` (the ``tz``, null if invalid)."""
    return cities.withColumns(
        {"city": blank_to_null(F.col("name")), "zone": resolve_timezone(F.col("tz"))}
    )


def join_cities(calls: DataFrame, cities: DataFrame, how: str = "inner") -> DataFrame:
    """Join each call to every city with the same coordinates. Calls are heavily skewed toward a few cities."""
    return Lookup.of(cities).join_onto(calls, COORDINATE_COLUMNS, how)


def with_country_code(df: DataFrame, zone_countries: DataFrame) -> DataFrame:
    """Add ``country_code`` by looking up each row's ``tz``. Unmatched time zones get null."""
    return df.join(
        zone_countries.select("tz", F.col("code").alias("country_code")), "tz", "left"
    )


def local_call_times(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the local time and UTC offset for each distinct weather call and matching city."""
    calls = (
        filter_weather_calls(responses)
        .select("response_id", *COORDINATE_COLUMNS, "fetched_at")
        .distinct()
    )
    fetched_at = F.col("fetched_at")
    zone = F.col("zone")
    return join_cities(calls, normalize_cities(cities)).select(
        "response_id",
        "city_id",
        "tz",
        format_local_time(fetched_at, zone).alias("local_time"),
        utc_offset_minutes(fetched_at, zone).alias("utc_offset_minutes"),
    )


def numeric_readings(responses: DataFrame) -> DataFrame:
    """Return successful weather calls whose temperature is a number or numeric string, without deduplicating."""
    parsed = parse_responses(filter_weather_calls(responses))
    readings = parsed.select(
        "response_id",
        *COORDINATE_COLUMNS,
        "fetched_at",
        numeric_temperature().alias("temperature")
    )
    return drop_nulls(readings, ["temperature"])


def daily_temperatures(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the count, minimum, mean and maximum of temperature readings per city and local date."""
    city_readings = join_cities(
        numeric_readings(responses).distinct(),
        drop_nulls(normalize_cities(cities), ["zone"]),
    )
    local_day = (
        to_local_timestamp(F.col("fetched_at"), F.col("zone"))
        .cast("date")
        .alias("local_day")
    )
    return city_readings.groupBy("city_id", local_day).agg(
        F.count("*").alias("n"),
        F.min("temperature").alias("minimum"),
        F.avg("temperature").alias("mean"),
        F.max("temperature").alias("maximum"),
    )


def get_earliest_country_responses(responses: DataFrame) -> DataFrame:
    """Return the earliest response that lists time zones, if any, for each poll and requested country."""
    calls = parse_responses(
        responses.filter((F.col("api") == "country") & F.isnotnull("country_code"))
    )
    candidate = F.when(
        F.col("timezone_count") > 0,
        F.struct("fetched_at", "response_id", "timezone_count"),
    )
    earliest = F.min(candidate)
    return calls.groupBy("poll_id", "country_code").agg(
        F.lit(True).alias("country_asked"),
        earliest["response_id"].alias("country_response_id"),
        earliest["timezone_count"].alias("timezone_count"),
    )


def pair_with_countries(
    calls: DataFrame, responses: DataFrame, cities: DataFrame, zone_countries: DataFrame
) -> DataFrame:
    """Enrich weather ``calls`` with city, country code and the same poll's earliest usable country response.

    Unmatched calls are kept: ``outcome`` is ``paired`` or identifies the first failed lookup. Retries are
    deduplicated before the join to prevent fan-out.
    """
    city_calls = join_cities(
        calls, with_country_code(normalize_cities(cities), zone_countries), "left"
    )
    outcome = first_label(
        [
            ("no_city", F.isnull("city_id")),
            ("unknown_zone", F.isnull("country_code")),
            ("no_country_response", F.isnull("country_asked")),
            ("bad_country_response", F.isnull("country_response_id")),
        ],
        otherwise="paired",
    )
    country_lookup = Lookup.of(get_earliest_country_responses(responses))
    return country_lookup.join_onto(
        city_calls, ["poll_id", "country_code"], "left"
    ).withColumn("outcome", outcome)


def build_pairing_report(
    responses: DataFrame,
    cities: DataFrame,
    zone_countries: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Apply ``pair_with_countries`` to every distinct weather call, regardless of its status or body.

    If ``strict``, raise when a city has an unknown time zone or no usable country response.
    """
    calls = (
        filter_weather_calls(responses)
        .select("response_id", "poll_id", *COORDINATE_COLUMNS)
        .distinct()
    )
    report = pair_with_countries(calls, responses, cities, zone_countries).select(
        "response_id",
        "city_id",
        "country_code",
        "country_response_id",
        "timezone_count",
        "outcome",
    )
    if strict:
        unpaired = report.filter(~F.col("outcome").isin("paired", "no_city"))
        fail_on_errors(unpaired, "weather call(s) without a usable country")
    return report
