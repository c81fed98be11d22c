"""Profiling, outlier handling and aggregation queries on the order table.

Redelivered orders are not deduplicated, and keys are compared exactly. Inliers have an amount within the IQR bounds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataError
from tallyhouse.frames import (
    checkpoint,
    checkpoint_with_metrics,
    create_local_dataframe,
)
from tallyhouse.functions.dates import extract_year_month
from tallyhouse.operators import aggregates, outliers, profiling, ranking
from tallyhouse.operators.cleaning import (
    coerce_numbers,
    cohort,
    drop_nulls,
    select_required,
)
from tallyhouse.operators.reconcile import normalize_totals, reconcile
from tallyhouse.operators.versions import (
    ORDER_VERSION_COLUMNS,
    first_and_latest_versions,
    order_dedup_keys,
)
from tallyhouse.plans.iqr_aggregate import MONEY_COLUMNS, aggregate_within_bounds
from tallyhouse.plans.sales_model import COMPARED_REGIONS
from tallyhouse.queries.sql_fragments import (
    INLIERS_CTE,
    ORDERS_CTE,
    REPORT_RANK_EXPR,
    TOTAL_MEAN_COUNT_EXPRS,
    month_sql,
)
from tallyhouse.sinks.csv import read_csv, write_csv
from tallyhouse.sources.orders import (
    AGGREGATE_COLUMNS,
    GROUP_KEYS,
    MODEL_COLUMNS,
    NUMERIC_COLUMNS,
    ORDER_COLUMNS,
    cached_amounts,
    read_orders,
)
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.storage import new_scratch_path


def read_inlier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the orders whose amount is within the exact IQR bounds."""
    return outliers.remove_outliers(read_orders(spark, data_dir), "amount")


SELECT_REQUIRED_COLUMNS_SQL = (
    f"WITH {ORDERS_CTE} SELECT row_id, {', '.join(MODEL_COLUMNS)} FROM typed_orders"
)


def select_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model job's required columns in order, or raise an error listing all missing columns."""
    orders = spark.read.parquet(table_path(data_dir, "sale_orders"))
    return coerce_numbers(
        select_required(orders, ["row_id", *MODEL_COLUMNS]), ["amount"]
    )


DROP_NULL_ROWS_SQL = f"""WITH {ORDERS_CTE}
SELECT row_id, region, category, amount FROM typed_orders
WHERE region IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL"""


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a non-null region, category and numeric amount."""
    return drop_nulls(read_orders(spark, data_dir), AGGREGATE_COLUMNS).select(
        "row_id", *AGGREGATE_COLUMNS
    )


FILTER_COHORT_SQL = f"""WITH {ORDERS_CTE}
SELECT row_id, region, amount FROM typed_orders WHERE region IN {COMPARED_REGIONS} AND amount IS NOT NULL"""


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric amounts for the two regions compared in the t-test."""
    cohort_orders = cohort(
        read_orders(spark, data_dir), "region", COMPARED_REGIONS, "amount"
    )
    return cohort_orders.select("row_id", "region", "amount")


DATE_TO_MONTH_SQL = (
    f"SELECT row_id, order_date, {month_sql('order_date')} AS month FROM sale_orders"
)


def date_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's month, or null if its date is not a valid ``YYYY-MM-DD``."""
    month = extract_year_month(F.col("order_date")).alias("month")
    return read_table(spark, data_dir, "sale_orders").select(
        "row_id", "order_date", month
    )


PROFILE_COLUMNS_SQL = f"WITH {ORDERS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no,
        replace(lower(typeof(min({name}))), 'varchar', 'string') AS data_type,
        count(*) AS row_count, count({name}) AS non_null, row_count - non_null AS missing
    FROM typed_orders""" for position, name in enumerate(ORDER_COLUMNS, start=1)
)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order column's position, data type, and non-null and null counts."""
    return profiling.profile_columns(
        read_orders(spark, data_dir).select(*ORDER_COLUMNS)
    )


NULL_COUNTS_SQL = f"SELECT column_name, missing FROM ({PROFILE_COLUMNS_SQL})"


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per order column. Unparseable amounts count as null; empty strings do not."""
    return profile_columns(spark, data_dir).select("column_name", "missing")


DESCRIBE_NUMERIC_SQL = f"WITH {ORDERS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS minimum,
        quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
    FROM (SELECT {name}::DOUBLE AS x FROM typed_orders)"""
    for name in NUMERIC_COLUMNS
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for quantity, price, age and amount, including outliers."""
    return profiling.describe(read_orders(spark, data_dir), NUMERIC_COLUMNS)


IQR_BOUNDS_SQL = f"WITH {INLIERS_CTE} SELECT * FROM fence"


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the exact quartiles and IQR bounds of the amount."""
    bounds = outliers.exact_fence(read_orders(spark, data_dir), "amount")
    return create_local_dataframe(spark, [bounds.figures()], outliers.IQR_BOUNDS_SCHEMA)


OUTLIER_AUDIT_SQL = f"""WITH {INLIERS_CTE}
SELECT *, (SELECT count(*) FROM typed_orders) AS rows_before,
    (SELECT count(*) - count(amount) FROM typed_orders) AS null_amounts,
    (SELECT count(amount) FROM typed_orders) - (SELECT count(*) FROM kept) AS outliers,
    (SELECT count(*) FROM kept) AS rows_after
FROM fence"""


def outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the exact IQR bounds, null and outlier counts, and row counts before and after filtering."""
    orders = read_orders(spark, data_dir)
    return outliers.audit_outliers(
        orders, "amount", outliers.exact_fence(orders, "amount")
    )


FILTER_IQR_OUTLIERS_SQL = (
    f"WITH {INLIERS_CTE} SELECT row_id, {', '.join(MODEL_COLUMNS)} FROM kept"
)


def filter_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inlier orders with the input columns for the statistics and models."""
    return read_inlier_orders(spark, data_dir).select("row_id", *MODEL_COLUMNS)


GROUP_OUTLIER_AUDIT_SQL = f"""WITH {INLIERS_CTE},
judged AS (
    SELECT product_name, amount,
        quantile_cont(amount, 0.25) OVER (PARTITION BY product_name) AS q1,
        quantile_cont(amount, 0.75) OVER (PARTITION BY product_name) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
        amount NOT BETWEEN lower_bound AND upper_bound AS own, row_id NOT IN (SELECT row_id FROM kept) AS overall
    FROM typed_orders WHERE amount IS NOT NULL
)
SELECT product_name, count(*) AS n, lower_bound, upper_bound, count(*) FILTER (own) AS own_outliers,
    count(*) FILTER (overall) AS global_outliers, count(*) FILTER (own AND overall) AS both_outliers
FROM judged GROUP BY ALL"""


def group_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's outlier counts under per-product and global IQR bounds."""
    return outliers.audit_group_outliers(
        read_orders(spark, data_dir), "product_name", "amount"
    )


def iqr_trim_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat IQR filtering until no rows are removed, and report what each iteration removes."""
    return outliers.trim_until_stable(read_orders(spark, data_dir), "amount")


COUNT_BY_KEY_SQL = "SELECT region, count(*) AS n FROM sale_orders GROUP BY region"


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per region, regardless of amount."""
    return aggregates.count_by(read_table(spark, data_dir, "sale_orders"), ["region"])


RANK_BY_FREQUENCY_SQL = """
SELECT region, count(*) AS n, min(row_id) AS first_row_id, row_number() OVER (ORDER BY n DESC, first_row_id) AS place
FROM sale_orders GROUP BY region"""


def rank_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by order count, breaking ties by first occurrence."""
    ranked = ranking.rank_by_frequency(
        read_table(spark, data_dir, "sale_orders"), "region", F.col("row_id")
    )
    return ranked.withColumnRenamed("first_seen", "first_row_id")


COLLECT_ORDERED_SQL = f"""WITH {ORDERS_CTE}
SELECT category, row_number() OVER (PARTITION BY category ORDER BY row_id) - 1 AS list_index, row_id, amount
FROM typed_orders WHERE amount IS NOT NULL"""


def collect_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each category's amounts in input order, using one row per element to avoid array size limits."""
    amounts = drop_nulls(read_orders(spark, data_dir), ["amount"]).select(
        "category", "row_id", "amount"
    )
    indexed = ranking.with_group_index(amounts, ["category"], ["row_id"], "list_index")
    return indexed.select("category", "list_index", "row_id", "amount")


GROUP_TOTAL_MEAN_COUNT_SQL = f"WITH {ORDERS_CTE} SELECT region, category, {TOTAL_MEAN_COUNT_EXPRS} FROM typed_orders GROUP BY ALL"


def group_total_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, mean and count of amounts per region and category, including outliers."""
    return aggregates.total_mean_count(
        read_orders(spark, data_dir), GROUP_KEYS, "amount"
    )


SORT_NULLS_LAST_SQL = (
    f"SELECT *, {REPORT_RANK_EXPR} FROM ({GROUP_TOTAL_MEAN_COUNT_SQL})"
)


def sort_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ``group_total_mean_count`` in report order: by total descending, then by keys, with nulls last."""
    return ranking.rank_by_total(group_total_mean_count(spark, data_dir), GROUP_KEYS)


NORMALIZE_RESULT_SQL = """
SELECT customer_age::VARCHAR AS customer_age, sum(quantity)::DOUBLE AS total, avg(quantity) AS mean,
    count(quantity) AS count,
    row_number() OVER (ORDER BY total DESC NULLS LAST, customer_age::VARCHAR NULLS LAST) AS place
FROM sale_orders GROUP BY sale_orders.customer_age"""


def normalize_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity by customer age (both integers) and normalize to the standard report types and sort order."""
    keys = ["customer_age"]
    quantity_totals = aggregates.total_mean_count(
        read_table(spark, data_dir, "sale_orders"), keys, "quantity"
    )
    return ranking.rank_by_total(normalize_totals(quantity_totals, keys), keys)


SQL_BOUNDED_AGGREGATE_SQL = f"""WITH {INLIERS_CTE}
SELECT region, category, {TOTAL_MEAN_COUNT_EXPRS}, {REPORT_RANK_EXPR} FROM kept GROUP BY region, category"""


def sql_bounded_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked totals of inlier orders with a single SQL statement parameterized by the IQR bounds."""
    with cached_amounts(spark, data_dir, GROUP_KEYS) as orders:
        bounds = outliers.exact_fence(orders, "amount")
        return ranking.with_row_number(
            aggregates.bounded_totals_by_sql(orders, bounds.lower, bounds.upper)
        )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the top 15 totals of inlier orders, rounded to two decimals, with the total group count."""
    return ranking.preview(sql_bounded_aggregate(spark, data_dir))


def approx_iqr_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute region and category totals within approximate IQR bounds, including the quartiles on every row."""
    orders = read_orders(spark, data_dir)
    bounds = outliers.estimated_fence(orders, "amount")
    quartiles = F.lit(bounds.q1).alias("q1"), F.lit(bounds.q3).alias("q3")
    return aggregate_within_bounds(orders, bounds).select(
        *GROUP_KEYS, *quartiles, "total", "mean", "count"
    )


MONTHLY_TOTALS_SQL = f"""WITH {INLIERS_CTE}
SELECT {month_sql("order_date")} AS month, sum(amount) AS total, count(*) AS n
FROM kept WHERE month IS NOT NULL GROUP BY month"""


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales totals for inlier orders with a valid date."""
    return aggregates.monthly_totals(
        read_inlier_orders(spark, data_dir), "order_date", "amount"
    )


GROUPED_BAR_SERIES_SQL = f"""WITH {INLIERS_CTE},
bars AS (
    SELECT region, category, {TOTAL_MEAN_COUNT_EXPRS} FROM kept
    WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT category, list(region ORDER BY total DESC, region) AS regions, list(total ORDER BY total DESC, region) AS totals,
    list(mean ORDER BY total DESC, region) AS means, list(count ORDER BY total DESC, region) AS counts
FROM bars GROUP BY category"""


def grouped_bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one bar chart series per category from inlier orders, with regions sorted by total descending."""
    inliers = drop_nulls(read_inlier_orders(spark, data_dir), GROUP_KEYS)
    totals, metrics = checkpoint_with_metrics(
        aggregates.total_mean_count(inliers, GROUP_KEYS, "amount"), n=F.count("*")
    )
    if not metrics["n"]:
        raise DataError(
            "no kept order has both a region and a category, so there is nothing to chart"
        )
    sort_keys = [-F.col("total"), F.col("region")]
    return aggregates.collect_sorted_arrays(
        totals,
        "category",
        sort_keys,
        regions="region",
        totals="total",
        means="mean",
        counts="count",
    )


def sink_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranked totals of all orders to a CSV report with two decimals and read them back.

    The report cannot distinguish empty keys from null keys, so they are grouped together.
    """
    keys = [F.nullif(key, F.lit("")).alias(key) for key in GROUP_KEYS]
    totals = aggregates.total_mean_count(read_orders(spark, data_dir), keys, "amount")
    report = ranking.rank_by_total(totals, GROUP_KEYS)
    path = new_scratch_path(spark, "report")
    write_csv(report, path, two_decimals=MONEY_COLUMNS)
    return read_csv(spark, path, report.schema)


_VERSION_TOTALS_TEMPLATE = f"""
    SELECT order_date, region, category, {TOTAL_MEAN_COUNT_EXPRS}
    FROM (
        SELECT * FROM typed_orders
        QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY loaded_at {{0}}, row_id {{0}}) = 1
    )
    WHERE amount IS NOT NULL GROUP BY ALL"""

RECONCILE_TABLES_SQL = f"""WITH {ORDERS_CTE},
l AS ({_VERSION_TOTALS_TEMPLATE.format("ASC")}),
r AS ({_VERSION_TOTALS_TEMPLATE.format("DESC")})
SELECT coalesce(l.order_date, r.order_date) AS order_date, coalesce(l.region, r.region) AS region,
    coalesce(l.category, r.category) AS category, l.total AS left_total, l.mean AS left_mean,
    l.count AS left_count, r.total AS right_total, r.mean AS right_mean, r.count AS right_count,
    CASE WHEN r.count IS NULL THEN 'left_only' WHEN l.count IS NULL THEN 'right_only'
        WHEN abs(l.total - r.total) <= 1e-6 + 1e-9 * abs(r.total)
            AND abs(l.mean - r.mean) <= 1e-6 + 1e-9 * abs(r.mean) AND l.count = r.count THEN 'equal'
        ELSE 'different' END AS verdict
FROM l FULL JOIN r ON l.order_date IS NOT DISTINCT FROM r.order_date
    AND l.region IS NOT DISTINCT FROM r.region AND l.category IS NOT DISTINCT FROM r.category"""


def reconcile_tables(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Reconcile daily sales per region and category between the first (left) and latest (right) order versions."""
    keys = ["order_date", *GROUP_KEYS]
    orders = read_orders(spark, data_dir).select(
        "order_id", *ORDER_VERSION_COLUMNS, *keys, "amount"
    )
    versions = drop_nulls(
        first_and_latest_versions(orders, order_dedup_keys(), ORDER_VERSION_COLUMNS),
        ["amount"],
    )
    totals = checkpoint(
        aggregates.total_mean_count(versions, ["is_latest", *keys], "amount")
    )
    return reconcile(
        totals.filter("NOT is_latest"), totals.filter("is_latest"), keys, strict
    )
