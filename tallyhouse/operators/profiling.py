"""Data profiling: table shape, null counts, summary statistics, duplicates and type coercion failures."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import with_columns_once, create_local_dataframe, quoted
from tallyhouse.functions.numbers import to_number
from tallyhouse.operators.quantiles import (
    QUARTILES,
    estimated_quantiles,
    exact_quantiles,
)
from tallyhouse.session import run_concurrently

_SUMMARY_STATS = ("mean", "stddev", "minimum", *QUARTILES, "maximum")


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Sequence[Column]],
) -> DataFrame:
    """Evaluate ``build_aggregates(name)`` for all ``columns`` in a single scan, returning one row per column."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), *build_aggregates(name))
        for name in columns
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and total, non-null and null row counts."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts = df.selectExpr("count(*) AS row_count", f"array({count_exprs}) AS present")
    names, types = (F.lit(list(values)) for values in zip(*df.dtypes, strict=True))
    return counts.selectExpr(
        "row_count", "posexplode(present) AS (position, non_null)"
    ).select(
        F.get(names, "position").alias("column_name"),
        F.expr("position + 1 AS column_no"),
        F.get(types, "position").alias("data_type"),
        "row_count",
        "non_null",
        F.expr("row_count - non_null AS missing"),
    )


def _summary_aggregates(name: str) -> list[Column]:
    value = F.col(name).cast("double")
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    ]


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per numeric column."""
    summary_rows, quartiles = run_concurrently(
        df.sparkSession,
        _aggregate_per_column(df, columns, _summary_aggregates).collect,
        lambda: exact_quantiles(df, columns, list(QUARTILES.values())),
    )
    rows = [
        (*row[:-1], *quartiles[row.column_name], row.maximum) for row in summary_rows
    ]
    stats_schema = ", ".join(f"{name} double" for name in _SUMMARY_STATS)
    return create_local_dataframe(
        df.sparkSession, rows, f"column_name string, n bigint, {stats_schema}"
    )


def describe_roughly(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``describe`` statistics in a single scan. Only the quartiles are approximate."""
    summary = _aggregate_per_column(
        df,
        columns,
        lambda name: [
            *_summary_aggregates(name),
            *estimated_quantiles(F.col(name).cast("double")),
        ],
    )
    return summary.select("column_name", "n", *_SUMMARY_STATS)


def find_duplicate_groups(
    df: DataFrame, columns: Sequence[str], id_col: str
) -> DataFrame:
    """Return each group of duplicates on ``columns`` with its min ID, max ID and ``repeats`` (row count minus one)."""
    groups = df.groupBy(*columns).agg(
        F.min(id_col).alias(f"first_{id_col}"),
        F.max(id_col).alias(f"last_{id_col}"),
        (F.count("*") - 1).alias("repeats"),
    )
    return groups.filter(F.col("repeats") > 0)


def quality_report(
    df: DataFrame,
    columns: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a nested report of size, duplicates and suspicious values for the table or each ``by`` group.

    ``missing_values`` has a count for each of ``columns``; ``negative_values`` and ``zero_values`` have one
    for each of ``measures``. Identical rows are grouped first and then weighted by their count,
    so the input is scanned only once. Duplicates are reported, not removed.
    """

    def build_count_sql(condition: str) -> str:
        return f"coalesce(sum(_copies) FILTER (WHERE {condition}), 0)"

    def build_struct_sql(names: Sequence[str], predicate: str) -> str:
        counts = (
            f"{build_count_sql(f'{name} {predicate}')} AS {name}"
            for name in map(quoted, names)
        )
        return f"struct({', '.join(counts)})"

    metrics = {
        "rows": build_count_sql("true"),
        "columns": f"{len(columns)}L",
        "selected_duplicate_rows": f"{build_count_sql('true')} - count(*)",
        "missing_values": build_struct_sql(columns, "IS NULL"),
        "negative_values": build_struct_sql(measures, "< 0"),
        "zero_values": build_struct_sql(measures, "= 0"),
    }
    distinct_rows = df.groupBy(*by, *columns).agg(F.count("*").alias("_copies"))
    return distinct_rows.groupBy(*by).agg(
        *(F.expr(sql).alias(name) for name, sql in metrics.items())
    )


def quality_by_column(report: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Unpivot a ``quality_report`` to one row per column. Negative and zero counts are null for non-measure columns."""
    measures = report.schema["zero_values"].dataType.names

    def build_column_struct(name: str) -> Column:
        field = quoted(name)
        negative, zero = (
            (f"negative_values.{field}", f"zero_values.{field}")
            if name in measures
            else ("NULL", "NULL")
        )
        counts = (
            f"missing_values.{field} AS missing",
            f"bigint({negative}) AS negatives",
            f"bigint({zero}) AS zeros",
        )
        return F.struct(F.lit(name).alias("column_name"), *map(F.expr, counts))

    structs = map(build_column_struct, report.schema["missing_values"].dataType.names)
    row_counts = F.expr("rows AS row_count"), F.expr(
        "selected_duplicate_rows AS duplicate_rows"
    )
    return report.select(*passthrough_cols, *row_counts, F.inline(F.array(*structs)))


def audit_coercion(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count successful and failed numeric conversions per string column, and report the most frequent invalid value."""
    unpivoted = df.select(F.posexplode(F.array(*columns)).alias("column_no", "text"))
    text = F.col("text")
    value = F.col("value")
    invalid_text = F.col("lost_text")
    row_count = F.col("rows")
    conversion_counts = (
        with_columns_once(unpivoted, {"value": to_number(text)})
        .groupBy("column_no", F.when(value.isNull(), text).alias("lost_text"))
        .agg(
            F.count("*").alias("rows"),
            F.count(value).alias("converted"),
            F.sum(value).alias("total"),
        )
    )
    # Add a zero-count row per column so every column appears in the result even when the input is empty.
    placeholder_rows = [(index, None, 0, 0, None) for index in range(len(columns))]
    most_frequent = F.min(
        F.when(
            invalid_text.isNotNull(),
            F.struct((-row_count).alias("rarity"), invalid_text),
        )
    )
    return (
        conversion_counts.union(
            create_local_dataframe(
                df.sparkSession, placeholder_rows, conversion_counts.schema
            )
        )
        .groupBy(F.get(F.lit(list(columns)), "column_no").alias("column_name"))
        .agg(
            F.sum(F.when(invalid_text.isNull(), row_count - F.col("converted"))).alias(
                "already_null"
            ),
            F.sum("converted").alias("converted"),
            F.sum(F.when(invalid_text.isNotNull(), row_count).otherwise(0)).alias(
                "lost"
            ),
            F.sum("total").alias("converted_total"),
            most_frequent["lost_text"].alias("commonest_lost"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias(
                "commonest_lost_count"
            ),
        )
    )
