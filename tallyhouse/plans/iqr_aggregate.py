"""Profile order CSV files, remove amount outliers using global IQR bounds, and aggregate by region and category."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import bounded_totals_by_sql, total_mean_count
from tallyhouse.operators.outliers import IqrBounds, audit_outliers, build_iqr_bounds
from tallyhouse.operators.profiling import describe, profile_columns
from tallyhouse.operators.ranking import PREVIEW_ROWS, preview, rank_by_total
from tallyhouse.operators.reconcile import reconcile
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.csv import write_csv
from tallyhouse.sinks.runs import recorded_run
from tallyhouse.sources.csv_files import profile_header_columns
from tallyhouse.sources.csv_pieces import read_landed_csv_files
from tallyhouse.sources.files import Files, loaded, report_refused
from tallyhouse.sources.orders import (
    AGGREGATE_COLUMNS,
    GROUP_KEYS,
    NUMERIC_COLUMNS,
    ORDER_COLUMNS,
    order_rows,
    parse_order_files,
)

MONEY_COLUMNS = ("total", "mean")


def run(
    spark: SparkSession,
    source: Files,
    output: str,
    preview_rows: int = PREVIEW_ROWS,
    strict: bool = False,
    own_columns: bool = False,
) -> DataFrame:
    """Return ranked totals across all valid files. If ``strict``, an invalid file fails the run.

    Writes under ``output``: ``refused``, ``profile``, ``numeric_summary``, ``fence`` (IQR bounds and outlier audit),
    ``totals``, and a ``preview`` of the top totals. Totals are published only after they are reconciled against an
    equivalent SQL query. The profile covers the standard order columns. With ``own_columns``, it covers the columns
    in the file headers instead, which requires a second read.
    """
    parsed = parse_order_files(read_landed_csv_files(spark, source), AGGREGATE_COLUMNS)
    with recorded_run(spark, output), loaded(parsed, order_rows) as (
        orders,
        files_without_rows,
    ):
        report_refused(files_without_rows, strict, f"{output}/refused")
        profile = (
            profile_header_columns(parsed)
            if own_columns
            else profile_columns(orders.select(*ORDER_COLUMNS))
        )
        ranked, _ = run_concurrently(
            spark,
            lambda: _publish_totals(orders, output, preview_rows),
            lambda: write_csv(profile, f"{output}/profile"),
        )
    return ranked


def aggregate_within_bounds(orders: DataFrame, fence: IqrBounds) -> DataFrame:
    """Compute the total, mean and count of amounts within the IQR bounds, by region and category."""
    return total_mean_count(
        orders.filter(fence.contains("amount")), GROUP_KEYS, "amount"
    )


def _publish_totals(orders: DataFrame, output: str, preview_rows: int) -> DataFrame:
    spark = orders.sparkSession
    summary = describe(orders, NUMERIC_COLUMNS)
    bounds = build_iqr_bounds(
        "amount", *summary.filter("column_name = 'amount'").select("q1", "q3").first()
    )
    ranked, *_ = run_concurrently(
        spark,
        lambda: rank_by_total(aggregate_within_bounds(orders, bounds), GROUP_KEYS),
        lambda: write_csv(audit_outliers(orders, "amount", bounds), f"{output}/fence"),
        lambda: write_csv(summary, f"{output}/numeric_summary"),
    )
    reconcile(
        ranked,
        bounded_totals_by_sql(orders, bounds.lower, bounds.upper),
        GROUP_KEYS,
        strict=True,
    )
    run_concurrently(
        spark,
        lambda: write_csv(ranked, f"{output}/totals", two_decimals=MONEY_COLUMNS),
        lambda: write_csv(
            preview(ranked, preview_rows),
            f"{output}/preview",
            two_decimals=MONEY_COLUMNS,
        ),
    )
    return ranked
