"""Read and write UTF-8 JSON Lines. A one-row report is also a valid standalone JSON document."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sinks.folders import safe_overwrite_writer

JSON_OPTIONS = {"ignoreNullFields": False}


def write_json(df: DataFrame, path: str) -> None:
    """Write each row as a JSON object. Null fields are preserved and non-ASCII text is not escaped."""
    safe_overwrite_writer(df, path).options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_json``. A malformed line fails the read."""
    return spark.read.json(path, schema, mode="FAILFAST")


def flatten_report(report: DataFrame) -> DataFrame:
    """Unpivot a nested report into rows of ``json_path`` (dot-separated keys) and ``figure`` (the leaf value)."""
    leaf_columns = [F.col(path).alias(path) for path in _leaf_paths(report.schema)]
    return report.unpivot([], leaf_columns, "json_path", "figure")


def _leaf_paths(struct: StructType) -> Iterator[str]:
    for field in struct:
        if isinstance(field.dataType, StructType):
            yield from (f"{field.name}.{path}" for path in _leaf_paths(field.dataType))
        else:
            yield field.name
