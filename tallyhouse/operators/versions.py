"""Deduplicate records that were delivered in multiple versions.

Deduplication uses an aggregate rather than a window, so each task shuffles one candidate per key regardless
of how often that key was resent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order versions are sorted by load time, with the loader's row number as the tiebreaker.
ORDER_VERSION_COLUMNS = ("loaded_at", "row_id")


def order_dedup_keys() -> list[str | Column]:
    """Return the deduplication keys for orders. Each row with a null order ID is a separate order."""
    return ["order_id", F.when(F.isnull("order_id"), F.col("row_id"))]


def latest_versions(
    df: DataFrame, keys: Sequence[str | Column], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as determined by ``version_cols``."""
    latest_df = df.groupBy(*keys).agg(
        F.max(_versioned_row_struct(df, version_cols)).alias("_row")
    )
    return latest_df.select("_row.*").select(*df.columns)


def first_and_latest_versions(
    df: DataFrame, keys: Sequence[str | Column], version_cols: Sequence[str]
) -> DataFrame:
    """Return two rows per key in one shuffle: the first and latest versions, distinguished by ``is_latest``."""
    row_struct = _versioned_row_struct(df, version_cols)
    min_max_df = df.groupBy(*keys).agg(
        F.min(row_struct).alias("_first"), F.max(row_struct).alias("_latest")
    )
    stacked_df = min_max_df.selectExpr(
        "stack(2, false, _first, true, _latest) AS (is_latest, _row)"
    )
    return stacked_df.select("_row.*", "is_latest").select(*df.columns, "is_latest")


def _versioned_row_struct(df: DataFrame, version_cols: Sequence[str]) -> Column:
    return F.struct(
        *version_cols, *(name for name in df.columns if name not in version_cols)
    )
