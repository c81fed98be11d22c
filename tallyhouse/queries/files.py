"""Queries that read and validate archives of landed files. Redelivered paths and repeated rows are not deduplicated.

The scans return rows from usable files, and ``report_refused_files`` lists the rejected files. The underlying readers
also accept directories and support a strict mode.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import cached, union_by_name
from tallyhouse.operators.profiling import quality_by_column, quality_report
from tallyhouse.operators.reconcile import control_checks_to_df
from tallyhouse.plans.sales_summary import summarize
from tallyhouse.sources import csv_files, districts, orders, sale_files
from tallyhouse.sources.csv_pieces import read_landed_csv_files, read_landed_parts
from tallyhouse.sources.files import read_landed_files
from tallyhouse.sources.tables import read_table


def _read_validated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = sale_files.parse_sale_documents(
        read_landed_files(spark, read_table(spark, data_dir, "sale_json_files"))
    )
    return sale_files.validate_sale_documents(documents)


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each array element and its position from the readable JSON sales files, without validation."""
    return sale_files.scan_sale_documents(
        spark, read_table(spark, data_dir, "sale_json_files")
    ).rows


def validate_sales_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each JSON sales file, returning ``ok`` or its first error with the record index and field names."""
    return _read_validated_documents(spark, data_dir).select(
        "file_id",
        F.coalesce("fault", F.lit("ok")).alias("verdict"),
        "record_index",
        "field_names",
        F.array_size("records").alias("record_count"),
    )


def check_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each control total of the JSON sales summary in two ways and report whether they match."""
    with cached(
        sale_files.sale_records(_read_validated_documents(spark, data_dir))
    ) as records:
        return control_checks_to_df(spark, summarize(records).controls)


def scan_csv_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from the readable sales CSV files as raw strings, with a count of extra fields per row."""
    rows = sale_files.scan_sale_csv_files(
        spark, read_table(spark, data_dir, "sale_csv_files")
    ).rows
    return rows.select(
        "file_id",
        "record_no",
        *sale_files.SALE_COLUMNS,
        F.size("surplus").alias("surplus_fields")
    )


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid order CSV files into one typed DataFrame, regardless of each file's column order."""
    return orders.scan_order_files(
        spark, read_table(spark, data_dir, "order_csv_files")
    ).rows


def scan_csv_lossy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read region, category and amount from order files, tolerating invalid bytes and flagging repaired rows."""
    return orders.scan_damaged_order_files(
        spark, read_table(spark, data_dir, "order_csv_files")
    ).rows


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each order file to detect schema drift."""
    files = read_landed_csv_files(spark, read_table(spark, data_dir, "order_csv_files"))
    return csv_files.infer_column_types(orders.parse_order_files(files))


def check_required_columns(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List each order file's missing columns for the aggregate and model jobs. If ``strict``, raise listing all."""
    required_columns = {
        "aggregate": orders.AGGREGATE_COLUMNS,
        "model": orders.MODEL_COLUMNS,
    }
    files = read_landed_csv_files(spark, read_table(spark, data_dir, "order_csv_files"))
    return csv_files.check_headers(files, required_columns, strict)


def detect_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding of each district file from its full contents."""
    return csv_files.detect_encodings(
        read_landed_parts(spark, read_table(spark, data_dir, "district_csv_files"))
    )


def scan_csv_legacy_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and cast the ten columns used from the UTF-8 and CP949 district files."""
    return districts.scan_district_files(
        spark, read_table(spark, data_dir, "district_csv_files")
    ).rows


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report encoding and row, duplicate, missing, negative and zero counts per usable district file and column."""
    file_keys = ["file_id", "encoding"]
    files = read_landed_csv_files(
        spark, read_table(spark, data_dir, "district_csv_files")
    )
    rows = districts.district_rows(
        districts.parse_district_files(files), keep=file_keys
    )
    report = quality_report(
        rows, districts.DISTRICT_COLUMNS, districts.MEASURES, by=file_keys
    )
    return quality_by_column(report, file_keys).select(
        "file_id",
        "column_name",
        "encoding",
        "row_count",
        "duplicate_rows",
        "missing",
        "negatives",
        "zeros",
    )


def report_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected files from all four file feeds, with reasons, so that redelivery can be requested."""
    readers_by_feed = {
        "sale_json_files": partial(sale_files.scan_sale_documents, validate=True),
        "sale_csv_files": sale_files.scan_sale_csv_files,
        "order_csv_files": orders.scan_order_files,
        "district_csv_files": districts.scan_district_files,
    }
    return union_by_name(
        reader(spark, read_table(spark, data_dir, feed)).refused.select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, reader in readers_by_feed.items()
    )
