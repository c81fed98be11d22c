"""Sorting, row numbering and top-k. DataFrames are unordered, so ties are broken by explicit columns."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyhouse.errors import DataError, ParameterError
from tallyhouse.frames import checkpoint_with_metrics
from tallyhouse.joins import Lookup

Order = Sequence[str | Column]

PREVIEW_ROWS = 15

# monotonically_increasing_id is the partition ID followed by this many bits of row number.
_ROW_BITS = 33


def with_row_number(
    sorted_df: DataFrame, output_col: str = "place", start: int = 1
) -> DataFrame:
    """Add consecutive row numbers to a sorted DataFrame as a bigint column.

    A global ``row_number`` runs in a single task. Instead, each sorted partition numbers its own rows,
    offset by the sizes of the preceding partitions. The checkpoint fixes the partitioning so that the
    sizes remain valid after an executor is lost.
    """
    partition_id = F.shiftright("_serial", _ROW_BITS)
    numbered_df, metrics = checkpoint_with_metrics(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id()),
        last=F.max(partition_id),
    )
    row_number = F.col("_serial").bitwiseAND((1 << _ROW_BITS) - 1) + start
    if metrics["last"]:
        partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (partition_sizes.get(index, 0) for index in range(metrics["last"])),
            initial=0,
        )
        offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
        row_number += F.get(offset_array, partition_id.cast("int"))
    return numbered_df.withColumn(output_col, row_number).drop("_serial")


def with_group_index(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a zero-based row index within each group, sorted by ``order_by``.

    Rows are range-partitioned on both the keys and the sort columns, so a large group spans many tasks.
    """
    numbered_df = with_row_number(df.orderBy(*keys, *order_by), output_col)
    offsets = Lookup.of(
        numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    )
    indexed_df = offsets.join_onto(numbered_df, keys, null_safe=True).withColumn(
        output_col, F.col(output_col) - F.col("_start")
    )
    return indexed_df.drop("_start")


def report_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Return the report sort order: ``measure`` descending, then ``keys`` ascending, nulls always last."""
    return [F.desc_nulls_last(measure), *(F.asc_nulls_last(key) for key in keys)]


def rank_by_total(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank group totals in ``report_order``, adding a one-based ``place`` column."""
    return with_row_number(totals_df.orderBy(*report_order("total", keys)))


def rank_by_frequency(
    df: DataFrame, key: str, input_order: Column, *measures: Column
) -> DataFrame:
    """Rank each ``key`` by row count, returning ``n``, ``first_seen``, any extra ``measures`` and ``place``.

    Ties are broken by first occurrence.
    """
    counts_df = df.groupBy(key).agg(
        F.count("*").alias("n"), F.min(input_order).alias("first_seen"), *measures
    )
    return with_row_number(counts_df.orderBy(F.desc("n"), "first_seen"))


def first_k_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, ranked in ``place``. Each task emits at most ``k`` rows."""
    if k < 0:
        raise ParameterError(f"the number of rows cannot be negative, got {k}")
    return with_row_number(df.orderBy(*order_by).limit(k)).withColumn(
        "place", F.col("place").cast("int")
    )


def top_rows(
    df: DataFrame, value_col: str, input_order: Order, k: int = 3
) -> DataFrame:
    """Return the ``k`` rows with the largest non-null ``value_col``, breaking ties by input order."""
    return first_k_rows(
        df.filter(F.col(value_col).isNotNull()), [F.desc(value_col), *input_order], k
    )


def top_k_groups(df: DataFrame, key: str, value_col: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` keys by ``total`` of ``value_col``, breaking ties by key. Nulls in either are skipped."""
    totals_df = (
        df.dropna(subset=[key, value_col])
        .groupBy(key)
        .agg(F.sum(value_col).alias("total"))
    )
    top_df = first_k_rows(totals_df, report_order("total", [key]), k)
    if k and top_df.isEmpty():
        raise DataError(f"no row has both a {key} and a {value_col}")
    return top_df


def top_k_groups_per_parent(
    df: DataFrame, parent_key: str, key: str, value_col: str, k: int = 10
) -> DataFrame:
    """Compute ``top_k_groups`` per ``parent_key``, with ``parent_total`` summed over all of the parent's keys.

    Spark also applies the limit on ``place`` before the window's shuffle, so a parent with many keys
    shuffles only ``k`` rows per task.
    """
    totals_df = (
        df.dropna(subset=[parent_key, key, value_col])
        .groupBy(parent_key, key)
        .agg(F.sum(value_col).alias("total"))
    )
    window = Window.partitionBy(parent_key).orderBy(*report_order("total", [key]))
    top_df = totals_df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )
    return top_df.join(
        totals_df.groupBy(parent_key).agg(F.sum("total").alias("parent_total")),
        parent_key,
    )


def preview(
    ranked_df: DataFrame, num_rows: int = PREVIEW_ROWS, decimals: int = 2
) -> DataFrame:
    """Return the top ``num_rows`` ranked rows, with doubles rounded and the full row count in ``group_count``."""
    if num_rows < 1:
        raise ParameterError(f"a preview needs at least one row, got {num_rows}")
    double_cols = [
        field.name
        for field in ranked_df.schema
        if isinstance(field.dataType, DoubleType)
    ]
    return (
        ranked_df.orderBy("place")
        .limit(num_rows)
        .withColumns({name: F.bround(name, decimals) for name in double_cols})
        .withColumn("group_count", F.lit(ranked_df.count()).cast("bigint"))
    )
