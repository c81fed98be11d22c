"""Read feeds stored as Parquet tables at ``<data_dir>/<name>.parquet``, either a single file or a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.cleaning import select_required
from tallyhouse.storage import is_file, escape_glob

_LANDED_FILES_SCHEMA = (
    "file_id bigint, file_path string, landed_at timestamp, content {}"
)

# Explicit schemas are required for streaming, and save batch reads a schema inference job over the file footers.
SCHEMAS = {
    "sale_orders": (
        "row_id bigint, order_id bigint, order_date string, region string, category string, "
        "product_name string, payment_method string, customer_gender string, quantity bigint, "
        "unit_price bigint, customer_age bigint, amount string, loaded_at timestamp"
    ),
    "sale_entries": (
        "row_id bigint, month string, region string, amount string, category string, "
        "extra array<string>, entered_at timestamp"
    ),
    "district_sales": (
        "row_id bigint, quarter_code string, district_name string, district_type string, "
        "service_code string, service_name string, monthly_sales string, male_sales string, "
        "female_sales string, age10_sales string, age20_sales string, age30_sales string"
    ),
    "sale_json_files": _LANDED_FILES_SCHEMA.format("string"),
    "sale_csv_files": _LANDED_FILES_SCHEMA.format("binary"),
    "order_csv_files": _LANDED_FILES_SCHEMA.format("binary"),
    "district_csv_files": _LANDED_FILES_SCHEMA.format("binary"),
    "api_responses": (
        "response_id bigint, poll_id bigint, api string, lat double, lon double, country_code string, "
        "fetched_at timestamp, status int, body string"
    ),
    "weather_records": "record_id bigint, batch_id bigint, payload string",
    "cities": "city_id bigint, name string, lat double, lon double, tz string",
    "zone_countries": "tz string, code string",
    "password_candidates": "candidate_id bigint, candidate string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the feed ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the feed ``name`` from ``data_dir``, assuming it matches the declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet table at ``path`` as feed ``name``. Missing columns raise an error instead of being read as null."""
    return select_required(
        spark.read.parquet(path), StructType.fromDDL(SCHEMAS[name]).names
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed ``name`` as a stream, with at most ``files_per_batch`` files per micro-batch if set."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The streaming file source requires a folder or glob pattern, not a single file path.
        path = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
