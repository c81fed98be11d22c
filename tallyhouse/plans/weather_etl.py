"""Transform logged weather and country responses into validated records of city, temperature and local time."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import checkpoint
from tallyhouse.functions.dates import format_local_time
from tallyhouse.functions.text import blank_to_null, first_label
from tallyhouse.operators.city_weather import pair_with_countries, filter_weather_calls
from tallyhouse.operators.validation import report_errors
from tallyhouse.operators.weather_records import to_korean_table, numeric_temperature
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.csv import read_csv, write_csv
from tallyhouse.sinks.folders import reload_or_warn
from tallyhouse.sinks.parquet import read_parquet_columns, write_parquet
from tallyhouse.sinks.runs import recorded_run
from tallyhouse.sources.responses import parse_responses

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    responses: DataFrame,
    cities: DataFrame,
    zone_countries: DataFrame,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Return one record per usable weather response and city. If ``strict``, an unusable response fails the run.

    Writes under ``output``: ``quarantine`` (responses that produced no record, with the rejection reason), and the
    records with Korean column names as ``csv`` and ``parquet``. Both formats are read back after writing.
    """
    candidates = checkpoint(validate_weather_calls(responses, cities, zone_countries))
    records = candidates.filter(F.isnull("reason")).drop("reason")
    output_df = to_korean_table(records)

    def export_csv(path: str) -> None:
        write_csv(output_df, path, bom=True)
        _log_reload(
            path,
            reload_or_warn(
                path, lambda csv_path: read_csv(spark, csv_path, output_df.schema)
            ),
        )

    def export_parquet(path: str) -> None:
        write_parquet(output_df, path)
        _log_reload(path, read_parquet_columns(spark, path, output_df.columns[:2]))

    with recorded_run(spark, output):
        report_errors(
            _find_unusable_responses(candidates),
            "response(s) without a record",
            strict,
            f"{output}/quarantine",
        )
        run_concurrently(
            spark,
            lambda: export_csv(f"{output}/csv"),
            lambda: export_parquet(f"{output}/parquet"),
        )
    return records


def validate_weather_calls(
    responses: DataFrame, cities: DataFrame, zone_countries: DataFrame
) -> DataFrame:
    """Return one record per weather call and city, with a rejection ``reason`` that is null for valid records."""
    calls = parse_responses(filter_weather_calls(responses)).drop(
        "api", "status", "country_code", "timezone_count"
    )
    calls = calls.withColumn(
        "temperature_text", blank_to_null(F.col("temperature_text"))
    ).distinct()
    validation_error = first_label(
        [
            ("blank_city", F.isnull("city")),
            ("unknown_zone", F.isnull("zone")),
            ("no_temperature", F.isnull("temperature") & F.isnull("temperature_text")),
        ]
    )
    temperature = numeric_temperature()
    return pair_with_countries(calls, responses, cities, zone_countries).select(
        "response_id",
        "city_id",
        "city",
        temperature.alias("temperature"),
        F.when(temperature.isNull(), F.col("temperature_text")).alias(
            "temperature_text"
        ),
        format_local_time(F.col("fetched_at"), F.col("zone")).alias("local_time"),
        F.coalesce(
            "fault", F.nullif("outcome", F.lit("paired")), validation_error
        ).alias("reason"),
    )


def _find_unusable_responses(candidates: DataFrame) -> DataFrame:
    """Return responses that fail validation for every matched city, since cities can share coordinates."""
    all_failed = F.bool_and(F.isnotnull("reason")).alias("lost")
    return (
        candidates.groupBy("response_id")
        .agg(F.min("reason").alias("reason"), all_failed)
        .filter("lost")
        .drop("lost")
    )


def _log_reload(path: str, reloaded: DataFrame | None) -> None:
    if reloaded is not None:
        log.info(
            "reloaded %d rows of %s from %s",
            reloaded.count(),
            ", ".join(reloaded.columns),
            path,
        )
