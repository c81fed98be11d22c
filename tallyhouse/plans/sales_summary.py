"""Summarize JSON sales files by region, month and category, after validating every record."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import checkpoint_with_metrics, union_by_name
from tallyhouse.operators.aggregates import totals_by
from tallyhouse.operators.cleaning import at_least
from tallyhouse.operators.ranking import rank_by_frequency, top_rows, with_group_index
from tallyhouse.operators.reconcile import (
    ControlCheck,
    control_checks_to_df,
    enforce_control_checks,
)
from tallyhouse.operators.sales_rules import HIGH_VALUE
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.csv import write_csv
from tallyhouse.sinks.parquet import write_parquet
from tallyhouse.sinks.runs import recorded_run
from tallyhouse.sources.files import Files, read_landed_files, loaded, report_refused
from tallyhouse.sources.sale_files import (
    parse_sale_documents,
    sale_records,
    validate_sale_documents,
)

INPUT_ORDER = ("file_id", "record_index")


@dataclass(frozen=True)
class SalesSummary:
    """Summary sections (region_total, region_count, month_category and top3) and their control checks."""

    sections: DataFrame
    controls: list[ControlCheck]


def run(
    spark: SparkSession,
    source: Files,
    output: str,
    threshold: float = HIGH_VALUE,
    strict: bool = False,
) -> DataFrame:
    """Summarize the valid files. A file with any invalid record is rejected, which fails the run if ``strict``.

    Writes under ``output``: ``refused``, ``high_value`` (records with amount >= ``threshold``), ``category_amounts``
    (each category's amounts indexed in input order), ``summary`` and ``controls``.
    """
    documents = validate_sale_documents(
        parse_sale_documents(read_landed_files(spark, source))
    )
    with recorded_run(spark, output), loaded(documents, sale_records) as (
        records,
        files_without_rows,
    ):
        report_refused(files_without_rows, strict, f"{output}/refused")
        high_value = at_least(records, "amount", threshold).drop("is_object")

        def write_category_amounts() -> None:
            amounts = records.select("category", *INPUT_ORDER, "amount")
            indexed = with_group_index(amounts, ["category"], INPUT_ORDER, "list_index")
            write_parquet(indexed, f"{output}/category_amounts")

        summary, *_ = run_concurrently(
            spark,
            lambda: summarize(records, threshold),
            lambda: write_parquet(high_value, f"{output}/high_value"),
            write_category_amounts,
        )
        enforce_control_checks(summary.controls)
        run_concurrently(
            spark,
            lambda: write_csv(summary.sections, f"{output}/summary"),
            lambda: write_csv(
                control_checks_to_df(spark, summary.controls), f"{output}/controls"
            ),
        )
    return summary.sections


def summarize(records: DataFrame, threshold: float = HIGH_VALUE) -> SalesSummary:
    """Build the summary sections from valid records, with control checks against independently computed totals."""
    high_value = at_least(records, "amount", threshold)
    region_counts, top_sales = run_concurrently(
        records.sparkSession,
        lambda: rank_by_frequency(
            records, "region", F.struct(*INPUT_ORDER), F.sum("amount").alias("total")
        ),
        lambda: top_rows(records, "amount", INPUT_ORDER),
    )
    section_dfs = {
        "region_total": totals_by(high_value, ["region"], "amount"),
        "region_count": region_counts,
        "month_category": totals_by(records, ["month", "category"], "amount"),
        "top3": top_sales.withColumns({"n": F.lit(1), "total": F.col("amount")}),
    }
    combined = union_by_name(
        df.withColumn("section", F.lit(name)) for name, df in section_dfs.items()
    )
    sections, metrics = checkpoint_with_metrics(
        combined.select(
            "section", "region", "month", "category", "place", "n", "total"
        ),
        high_total=F.expr("sum(if(section = 'region_total', total, 0))"),
        records=F.expr("sum(if(section = 'region_count', n, 0))"),
        top=F.expr(
            "sort_array(collect_list(if(section = 'top3', struct(place, total), NULL))).total"
        ),
    )
    high_amount = F.when(F.col("amount") >= threshold, F.col("amount"))
    record_count, high_total = records.agg(F.count("*"), F.sum(high_amount)).first()
    controls = [
        ControlCheck(
            "region_totals_add_up", high_total or 0.0, metrics["high_total"] or 0.0
        ),
        ControlCheck("region_counts_add_up", record_count, metrics["records"] or 0),
        ControlCheck(
            "top_amounts_never_rise",
            0,
            sum(curr > prev for prev, curr in pairwise(metrics["top"])),
        ),
    ]
    return SalesSummary(sections, controls)
