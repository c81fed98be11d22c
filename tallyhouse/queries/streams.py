"""Queries that run the streaming jobs until all available input in a data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.outliers import exact_fence
from tallyhouse.queries.models import fit_on_inliers
from tallyhouse.queries.sql_fragments import (
    VALIDATED_ENTRIES_CTE,
    INLIERS_CTE,
    ORDERS_CTE,
    month_sql,
)
from tallyhouse.sources.orders import read_orders
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.storage import new_scratch_path
from tallyhouse.streaming.districts import DistrictLoader
from tallyhouse.streaming.orders import CurrentOrders, InlierTotals, ModelScoring
from tallyhouse.streaming.sales import EntryValidation, RunningSalesSummary
from tallyhouse.streaming.weather import CurrentWeather, ResponseMonitor

STREAM_VALIDATION_ETL_SQL = f"""WITH {VALIDATED_ENTRIES_CTE}
SELECT row_id, true AS accepted, month, region, amount, category, NULL AS failed_fields FROM accepted
UNION ALL
SELECT row_id, false, month, region, NULL, category, regexp_replace(errors, ':[a-z_]+', '', 'g')
FROM judged WHERE errors <> ''"""


def stream_validation_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate manually entered sales rows and return both the accepted and the rejected output."""
    job = EntryValidation(spark, new_scratch_path(spark, "entry_validation"))
    return job.drain(stream_table(spark, data_dir, job.feed))


def stream_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals and high-value subtotals by month and category from valid JSON sales files."""
    job = RunningSalesSummary(spark, new_scratch_path(spark, "running_summary"))
    return job.drain(stream_table(spark, data_dir, job.feed))


STREAM_FENCED_AGGREGATE_SQL = f"""WITH {INLIERS_CTE}
SELECT o.region, o.category, sum(k.amount) AS total, avg(k.amount) AS mean, count(k.amount) AS count,
    count(o.amount) - count(k.amount) AS outliers, count(*) - count(o.amount) AS null_amounts
FROM typed_orders o LEFT JOIN kept k USING (row_id) GROUP BY ALL"""


def stream_fenced_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running inlier order totals by region and category, using IQR bounds from the static table."""
    bounds = exact_fence(read_orders(spark, data_dir), "amount")
    job = InlierTotals(spark, new_scratch_path(spark, "fenced_totals"), bounds)
    return job.drain(stream_table(spark, data_dir, job.feed))


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge model, then score the order stream and return daily prediction errors."""
    orders = read_orders(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    bounds = exact_fence(orders, "amount")
    fit_on_inliers(orders.filter(bounds.contains("amount"))).save(model_path)
    job = ModelScoring(
        spark, new_scratch_path(spark, "model_scoring"), model_path, bounds
    )
    return job.drain(stream_table(spark, data_dir, job.feed))


def stream_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid reading for each city in the response log."""
    job = CurrentWeather(
        spark,
        new_scratch_path(spark, "current_weather"),
        read_table(spark, data_dir, "cities"),
    )
    return job.drain(stream_table(spark, data_dir, job.feed))


def stream_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid responses and failures by reason, per API and UTC hour."""
    job = ResponseMonitor(spark, new_scratch_path(spark, "response_monitor"))
    return job.drain(stream_table(spark, data_dir, job.feed))


def incremental_district_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load district files incrementally and report, per file path, the version in the final cleaned table."""
    job = DistrictLoader(spark, new_scratch_path(spark, "district_load"))
    return job.drain(stream_table(spark, data_dir, job.feed))


MERGE_ORDER_CORRECTIONS_SQL = f"""WITH {ORDERS_CTE},
latest AS (
    SELECT * FROM typed_orders
    QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, row_id DESC) = 1
)
SELECT {month_sql("order_date")} AS month, region, count(*) AS n, sum(amount) AS total
FROM latest WHERE month IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""


def merge_order_corrections(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Upsert the order history in ``loads`` time-based batches and return monthly totals of the deduplicated orders."""
    current_orders = CurrentOrders(spark, new_scratch_path(spark, "current_orders"))
    current_orders.backfill(read_table(spark, data_dir, "sale_orders"), loads)
    return current_orders.monthly_totals()
