"""End-to-end jobs over the feeds in a data directory. Each writes to a new directory in shared storage."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    csv_profile,
    district_sales,
    iqr_aggregate,
    model_selection,
    order_ingest,
    order_scoring,
    rejection_report,
    sales_model,
    sales_summary,
    validation_etl,
    weather_etl,
)
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.storage import new_scratch_path


def job_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid JSON sales files: region totals and counts, month and category totals, and the top three."""
    files = read_table(spark, data_dir, "sale_json_files")
    return sales_summary.run(spark, files, new_scratch_path(spark, "sales_summary"))


def job_validation_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sales CSV files and return accepted and quarantined row counts per file."""
    files = read_table(spark, data_dir, "sale_csv_files")
    return validation_etl.run(spark, files, new_scratch_path(spark, "validation_etl"))


def job_iqr_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked region and category totals from the order CSV files, excluding outliers."""
    files = read_table(spark, data_dir, "order_csv_files")
    return iqr_aggregate.run(spark, files, new_scratch_path(spark, "iqr_aggregate"))


def job_weather_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract validated city, temperature and local-time records from the API response log."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("api_responses", "cities", "zone_countries")
    )
    return weather_etl.run(spark, *inputs, new_scratch_path(spark, "weather_etl"))


def job_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of statistical test results and ridge model test-set metrics for the cleaned orders."""
    orders = spark.read.parquet(table_path(data_dir, "sale_orders"))
    return sales_model.run(spark, orders, new_scratch_path(spark, "sales_model"))


def job_district_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top services, age band totals, row counts and tree model metrics for the district CSV files."""
    files = read_table(spark, data_dir, "district_csv_files")
    return district_sales.run(spark, files, new_scratch_path(spark, "district_sales"))


def job_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order CSV files into a typed table and return monthly control totals."""
    files = read_table(spark, data_dir, "order_csv_files")
    return order_ingest.run(spark, files, new_scratch_path(spark, "order_ingest"))


def job_score_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the amount of each order CSV record using a ridge model trained on the order table."""
    files, orders = (
        read_table(spark, data_dir, name) for name in ("order_csv_files", "sale_orders")
    )
    return order_scoring.run(
        spark, files, new_scratch_path(spark, "order_scoring"), training=orders
    )


def job_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six ridge penalties with five-fold cross-validation on the cleaned orders and flag the best."""
    orders = read_table(spark, data_dir, "sale_orders")
    return model_selection.run(
        spark, orders, new_scratch_path(spark, "model_selection")
    )


def profile_csv_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the order and district CSV files: type, missing values and summary statistics."""
    feeds = {
        name: read_table(spark, data_dir, name)
        for name in ("order_csv_files", "district_csv_files")
    }
    return csv_profile.run(spark, feeds, new_scratch_path(spark, "csv_profile"))


def explain_rejected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each invalid field in the sales CSV files with its location, raw value and what was expected."""
    files = read_table(spark, data_dir, "sale_csv_files")
    return rejection_report.run(
        spark, files, new_scratch_path(spark, "rejection_report")
    )
