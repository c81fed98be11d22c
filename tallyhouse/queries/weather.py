"""Queries over the API response log and collected weather records. Duplicate responses are counted once."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import create_local_dataframe, prevent_inlining
from tallyhouse.operators import city_weather, weather_records
from tallyhouse.operators.cleaning import drop_nulls, select_by_alias
from tallyhouse.sinks.parquet import read_parquet_columns, write_parquet
from tallyhouse.sources.responses import classify_responses
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import new_scratch_path


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def parse_api_responses(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Classify each response as valid or invalid, with the reason and, for weather calls, the temperature."""
    return classify_responses(read_table(spark, data_dir, "api_responses"), strict)


def extract_json_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the current temperature from each weather response body, or report why it is unavailable."""
    calls = city_weather.filter_weather_calls(
        read_table(spark, data_dir, "api_responses")
    )
    return classify_responses(calls).drop("api")


LOOKUP_COUNTRY_CODE_SQL = """
SELECT DISTINCT response_id, city_id, tz, code AS country_code
FROM api_responses JOIN cities USING (lat, lon) LEFT JOIN zone_countries USING (tz)
WHERE api = 'weather'"""


def lookup_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each weather call's country code by its city's time zone. Unmatched zones yield null."""
    responses, cities, zones = _read_tables(
        spark, data_dir, "api_responses", "cities", "zone_countries"
    )
    calls = (
        city_weather.filter_weather_calls(responses)
        .select("response_id", *city_weather.COORDINATE_COLUMNS)
        .distinct()
    )
    enriched = city_weather.join_cities(
        calls, city_weather.with_country_code(cities, zones)
    )
    return enriched.select("response_id", "city_id", "tz", "country_code")


def join_city_responses(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join each weather call to its city and the same run's country response, reporting any failed lookup."""
    inputs = _read_tables(spark, data_dir, "api_responses", "cities", "zone_countries")
    return city_weather.build_pairing_report(*inputs, strict)


def format_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each weather call's timestamp in its city's time zone."""
    return city_weather.local_call_times(
        *_read_tables(spark, data_dir, "api_responses", "cities")
    )


def daily_city_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, mean and maximum temperature per city and local date."""
    return city_weather.daily_temperatures(
        *_read_tables(spark, data_dir, "api_responses", "cities")
    )


def validate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize records to a common schema, with their validation errors and a batch-level validity flag."""
    return weather_records.validate_records(
        read_table(spark, data_dir, "weather_records")
    )


def rename_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from valid batches, mapping their field aliases to Korean column names."""
    return weather_records.valid_batches_to_korean_table(
        read_table(spark, data_dir, "weather_records")
    )


def promote_numeric_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each batch's temperatures to a common type: numeric if all are numbers, otherwise string."""
    return weather_records.promote_types_per_batch(
        read_table(spark, data_dir, "weather_records")
    )


def sink_parquet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete numeric readings to Parquet with Korean column names, then read back city and temperature."""
    readings = weather_records.parse_payloads(
        read_table(spark, data_dir, "weather_records")
    )
    names = weather_records.KOREAN_NAMES
    numeric = prevent_inlining(
        readings.withColumn("temperature", weather_records.numeric_temperature()),
        list(names),
    )
    output_df = select_by_alias(drop_nulls(numeric, list(names)), names)
    path = new_scratch_path(spark, "readings")
    write_parquet(output_df, path)
    return _read_or_empty(
        spark, path, output_df.columns[:2], "city string, temperature double"
    )


SCAN_PARQUET_COLUMNS_SQL = "SELECT response_id, status FROM api_responses"


def scan_parquet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the ID and status of every logged row. Return an empty DataFrame if the log is unreadable."""
    path = f"{data_dir}/api_responses.parquet"
    return _read_or_empty(
        spark, path, ["response_id", "status"], "response_id bigint, status int"
    )


def _read_or_empty(
    spark: SparkSession, path: str, columns: list[str], schema: str
) -> DataFrame:
    df = read_parquet_columns(spark, path, columns)
    empty_df = create_local_dataframe(spark, [], schema)
    return empty_df if df is None else df.toDF(*empty_df.columns)
