"""Write Parquet output and read it back with column pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sinks.folders import reload_or_warn, safe_overwrite_writer


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, overwriting previous output."""
    safe_overwrite_writer(df, path).parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` as Parquet partitioned by ``column``, overwriting previous output.

    The rebalance hint writes each small partition as one file and splits skewed partitions across tasks.
    """
    safe_overwrite_writer(df.hint("rebalance", column), path, column).parquet(path)


def read_parquet_columns(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame | None:
    """Read only ``columns``. Log a warning and return None if the table is missing or any part file is unreadable.

    The executors eagerly scan these columns in every file, so corruption surfaces here instead of in a later action.
    """

    def read_and_validate(table_path: str) -> DataFrame:
        df = spark.read.parquet(table_path).select(*columns)
        df.write.format("noop").mode("append").save()
        return df

    return reload_or_warn(path, read_and_validate)
