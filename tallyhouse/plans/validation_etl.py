"""Split raw sales CSV rows into accepted and rejected, write both outputs, and reconcile their row counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import checkpoint_with_metrics, union_by_name
from tallyhouse.functions.numbers import to_number
from tallyhouse.operators.reconcile import ControlCheck, enforce_control_checks
from tallyhouse.operators.sales_rules import (
    accepted_entries,
    entry_validation_rules,
    quarantined_entries,
)
from tallyhouse.operators.validation import FieldRule, passes_rules
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.csv import read_csv, write_csv
from tallyhouse.sinks.json import read_json, write_json
from tallyhouse.sinks.runs import recorded_run
from tallyhouse.sources.csv_pieces import read_landed_csv_files
from tallyhouse.sources.files import Files, loaded, report_refused
from tallyhouse.sources.sale_files import (
    SALE_COLUMNS,
    parse_sale_csv_files,
    sale_csv_rows,
)


def run(spark: SparkSession, source: Files, output: str) -> DataFrame:
    """Return each file's ``status`` and its counts of rows read, accepted and rejected.

    Writes under ``output``: ``refused`` (unreadable files, which do not fail the run), ``accepted`` (typed CSV
    with a byte order mark) and ``rejected`` (JSON with the raw values and every error). Fails if the reloaded
    outputs do not have the expected row counts.
    """
    unknown = F.col("unknown_columns")
    header_rule = FieldRule(
        "header",
        {"unknown_column": F.size(unknown) > 0},
        F.to_json(unknown),
        "name only sale columns",
    )
    rules = [*entry_validation_rules(), header_rule]
    parsed = parse_sale_csv_files(read_landed_csv_files(spark, source))
    with recorded_run(spark, output), loaded(parsed, sale_csv_rows) as (
        rows,
        files_without_rows,
    ):
        report_refused(files_without_rows, path=f"{output}/refused")
        entries = rows.withColumnRenamed("surplus", "extra")
        accepted = accepted_entries(entries, ["file_id"], rules)
        rejected = quarantined_entries(entries, ["file_id", "record_no"], rules)

        def write_and_count_accepted() -> int:
            sales = accepted.select(*SALE_COLUMNS)
            write_csv(sales, f"{output}/accepted", bom=True)
            return read_csv(spark, f"{output}/accepted", sales.schema).count()

        def write_and_count_rejected() -> int:
            write_json(rejected, f"{output}/rejected")
            return read_json(spark, f"{output}/rejected", rejected.schema).count()

        totals = {name: F.sum(name) for name in ("accepted", "rejected")}
        summary = _summarize_per_file(entries, passes_rules(rules), files_without_rows)
        (per_file, metrics), written_accepted_count, written_rejected_count = (
            run_concurrently(
                spark,
                lambda: checkpoint_with_metrics(summary, **totals),
                write_and_count_accepted,
                write_and_count_rejected,
            )
        )
        enforce_control_checks(
            [
                ControlCheck(
                    "accepted rows reloaded",
                    metrics["accepted"] or 0,
                    written_accepted_count,
                ),
                ControlCheck(
                    "rejected rows reloaded",
                    metrics["rejected"] or 0,
                    written_rejected_count,
                ),
            ]
        )
    return per_file


def _summarize_per_file(
    entries: DataFrame, is_accepted: Column, rowless: DataFrame
) -> DataFrame:
    amounts = entries.select(
        "file_id", F.when(is_accepted, to_number(F.col("amount"))).alias("amount")
    )
    file_stats = amounts.groupBy("file_id").agg(
        F.lit("ok").alias("status"),
        F.count("*").alias("rows_read"),
        F.count("amount").alias("accepted"),
        (F.count("*") - F.count("amount")).alias("rejected"),
        F.sum("amount").alias("accepted_total"),
    )
    return union_by_name(
        [file_stats, rowless.selectExpr("file_id", "coalesce(fault, 'ok') AS status")]
    ).fillna(0)
