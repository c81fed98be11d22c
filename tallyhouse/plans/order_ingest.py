"""Ingest order CSV files into a typed table partitioned by month, and report values that fail to parse."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import checkpoint_with_metrics, prevent_inlining
from tallyhouse.functions.dates import DAY_FORMATS, day_in_formats
from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.text import null_words_to_null
from tallyhouse.operators.reconcile import ControlCheck, enforce_control_checks
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.csv import write_csv
from tallyhouse.sinks.json import write_json
from tallyhouse.sinks.parquet import write_partitioned
from tallyhouse.sinks.runs import recorded_run
from tallyhouse.sources.csv_pieces import read_landed_csv_files
from tallyhouse.sources.files import Files, loaded, report_refused
from tallyhouse.sources.orders import (
    AGGREGATE_COLUMNS,
    NUMERIC_COLUMNS,
    ORDER_COLUMNS,
    order_rows,
    parse_order_files,
)

_SOURCE_COLUMNS = ("file_id", "file_path")


def run(
    spark: SparkSession,
    source: Files,
    output: str,
    date_formats: Sequence[str] = DAY_FORMATS,
    strict: bool = False,
) -> DataFrame:
    """Return monthly control totals for the written table. Orders without a date have a null month.

    Every record in a valid file is written. If ``strict``, an invalid file fails the run. Numbers keep their decimals,
    and non-integer order IDs become null. An unparseable date, quantity, price, age or amount is stored as null and
    reported with its raw text, unless it is a null marker. Writes under ``output``: ``orders`` (Parquet, partitioned
    as ``month=YYYY-MM``), ``lost_values`` (parse failures), ``controls`` and ``refused``. Fails if the reloaded
    table's row count differs from the input row count.
    """
    cast_exprs = {name: to_number(F.col(name)) for name in NUMERIC_COLUMNS}
    cast_exprs["order_date"] = day_in_formats(F.col("order_date"), date_formats)
    parsed = parse_order_files(read_landed_csv_files(spark, source), AGGREGATE_COLUMNS)
    with recorded_run(spark, output), loaded(
        parsed, partial(_cast_orders, readings=cast_exprs), _SOURCE_COLUMNS
    ) as (rows, files_without_rows):
        report_refused(files_without_rows, strict, f"{output}/refused")
        orders = rows.selectExpr(
            "* EXCEPT (lost)",
            "size(lost) AS lost_values",
            "left(string(order_date), 7) AS month",
        )
        accepted_count, *_ = run_concurrently(
            spark,
            rows.count,
            lambda: write_partitioned(orders, f"{output}/orders", "month"),
            lambda: write_json(
                rows.select(*_SOURCE_COLUMNS, "record_no", F.inline("lost")),
                f"{output}/lost_values",
            ),
        )
        reloaded = spark.read.schema(orders.schema).parquet(f"{output}/orders")
        totals, metrics = checkpoint_with_metrics(
            _control_totals(reloaded), rows=F.sum("n")
        )
        enforce_control_checks(
            [ControlCheck("orders reloaded", accepted_count, metrics["rows"] or 0)]
        )
        write_csv(totals.orderBy("month"), f"{output}/controls")
    return totals


def _cast_orders(
    parsed: DataFrame, keep: Sequence[str], readings: Mapping[str, Column]
) -> DataFrame:
    """Cast order columns with the expressions in ``readings``, collecting unparseable raw values in ``lost``."""
    raw_orders = order_rows(
        parsed, keep=keep, **dict.fromkeys(readings, null_words_to_null)
    )
    typed = prevent_inlining(
        raw_orders.withColumns({"raw": F.struct(*readings), **readings}), list(readings)
    )

    def build_parse_failure(name: str) -> Column:
        raw_text = F.col("raw")[name]
        entry = F.struct(F.lit(name).alias("column_name"), raw_text.alias("raw_text"))
        return F.when(F.isnull(name) & raw_text.isNotNull(), entry)

    parse_failures = F.array_compact(
        F.array(*map(build_parse_failure, readings))
    ).alias("lost")
    return typed.select(*keep, "record_no", *ORDER_COLUMNS, parse_failures)


def _control_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("month").agg(
        F.count("*").alias("n"),
        F.sum("lost_values").alias("lost_values"),
        *(F.sum(name).alias(f"{name}_total") for name in ("quantity", "amount")),
        *(F.avg(name).alias(f"{name}_mean") for name in ("unit_price", "customer_age")),
    )
