"""Utilities that control how a DataFrame is evaluated, without changing its rows."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.storage import get_shared_folder, create_temp_folder

_STORED_ROW_GROUP_BYTES = 16 << 20


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace ``columns`` in order, evaluating each expensive expression only once per row.

    Catalyst inlines a projected expression into every filter that uses it, so a parse followed by a few
    conditions runs several times per row. Wrapping the expression in a generator prevents that inlining.
    """
    for name, column in columns.items():
        df = df.withColumn(name, F.explode(F.array(column)))
    return df


def prevent_inlining(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent Catalyst from inlining existing ``columns`` (see ``with_columns_once``) and move them to the end."""
    other_columns = (quoted(name) for name in df.columns if name not in columns)
    return df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(map(quoted, columns))})))"
    )


def has_few_partitions(df: DataFrame, per_core: int = 1) -> bool:
    """Return whether a shuffle-free plan has fewer than ``per_core`` partitions per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return not df.isStreaming and df.rdd.getNumPartitions() < per_core * num_cores


def repartition_if_needed(df: DataFrame, *keys: str, per_core: int = 1) -> DataFrame:
    """Repartition a scan across all cores if it ``has_few_partitions``. Use before expensive per-row work.

    Rows are hash-partitioned by ``keys``; omit them for round-robin partitioning when there is no unique key.
    A scan with enough partitions is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, *keys) if has_few_partitions(df, per_core) else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost partitions are recomputed from their lineage.

    The cache is materialized eagerly. Otherwise, concurrent actions would block each other while populating it, and
    adaptive query execution could plan one of them from the row count of a partially populated cache.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute aggregate ``metrics`` over its rows in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(column.alias(name) for name, column in metrics.items())
    )
    return checkpoint(observed_df), observation.get


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Unlike ``checkpoint``, this allows column pruning on wide rows."""
    path = f"{create_temp_folder(df.sparkSession)}/table"
    df.write.option("parquet.block.size", _STORED_ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
