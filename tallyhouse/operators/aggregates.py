"""Grouped aggregations and reshaping helpers for reports.

All aggregations use map-side partial aggregation, so skewed keys add no extra cost.
Null keys form their own groups unless documented otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataError
from tallyhouse.frames import with_columns_once, create_local_dataframe
from tallyhouse.functions.dates import extract_year_month
from tallyhouse.operators.cleaning import drop_nulls

# For SQL users: pass the orders and both bounds to ``spark.sql``, as ``bounded_totals_by_sql`` does.
BOUNDED_TOTALS_STATEMENT = """
    SELECT region, category, sum(amount) AS total, avg(amount) AS mean, count(amount) AS count
    FROM {orders}
    WHERE amount BETWEEN :lower AND :upper
    GROUP BY region, category
    ORDER BY total DESC, region NULLS LAST, category NULLS LAST
"""


def count_by(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Return the row count ``n`` for each group."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def totals_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``total`` of ``value_col`` and the row count ``n`` for each group."""
    return df.groupBy(*keys).agg(
        F.sum(value_col).alias("total"), F.count("*").alias("n")
    )


def total_mean_count(
    df: DataFrame, keys: Sequence[str | Column], value_col: str
) -> DataFrame:
    """Return the ``total``, ``mean`` and ``count`` of each group's non-null values."""
    return df.groupBy(*keys).agg(
        F.sum(value_col).alias("total"),
        F.avg(value_col).alias("mean"),
        F.count(value_col).alias("count"),
    )


def bounded_totals_by_sql(orders: DataFrame, lower: float, upper: float) -> DataFrame:
    """Run ``BOUNDED_TOTALS_STATEMENT`` on orders with a numeric amount."""
    # Spark uncaches the plan behind a statement's temporary view, so use a distinct plan to keep the input cached.
    view_df = orders.select("region", "category", "amount").filter("amount IS NOT NULL")
    return orders.sparkSession.sql(
        BOUNDED_TOTALS_STATEMENT, {"lower": lower, "upper": upper}, orders=view_df
    )


def monthly_totals(
    df: DataFrame, date_col: str, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Apply ``totals_by`` per ``month`` and ``keys``, excluding rows without a value or a valid ``YYYY-MM-DD`` date."""
    with_month_df = with_columns_once(
        df, {"month": extract_year_month(F.col(date_col).cast("string"))}
    )
    return totals_by(
        drop_nulls(with_month_df, ["month", value_col]), ["month", *keys], value_col
    )


def column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``column_name, total`` row per column. Raise ``DataError`` if a column has no non-null values."""
    totals = (
        df.agg(*(F.sum(name).cast("double").alias(name) for name in columns))
        .first()
        .asDict()
    )
    all_null_cols = [name for name, total in totals.items() if total is None]
    if all_null_cols:
        raise DataError(f"there is nothing to sum in: {', '.join(all_null_cols)}")
    return create_local_dataframe(
        df.sparkSession, totals.items(), "column_name string, total double"
    )


def collect_sorted_arrays(
    df: DataFrame, key: str, order_by: Sequence[Column], **array_cols: str
) -> DataFrame:
    """Collect pre-aggregated rows into one row per ``key`` with parallel arrays, sorted ascending by ``order_by``.

    Each keyword argument maps an output array name to its source column. Arrays have one element per aggregated
    group, so their length is independent of the underlying row count.
    """
    sort_keys = [column.alias(f"_order{i}") for i, column in enumerate(order_by)]
    entries = F.sort_array(F.collect_list(F.struct(*sort_keys, *array_cols.values())))
    nested_df = df.groupBy(key).agg(entries.alias("_entries"))
    return nested_df.select(
        key,
        *(F.col("_entries")[column].alias(name) for name, column in array_cols.items()),
    )
