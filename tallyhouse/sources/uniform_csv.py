"""Read arbitrary CSV files that share a header using Spark's built-in CSV reader, and infer their column types."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataError
from tallyhouse.frames import quoted, prevent_inlining
from tallyhouse.functions.numbers import to_integer, to_number
from tallyhouse.functions.text import null_words_to_null
from tallyhouse.sources.csv_files import TYPES, narrowest_type
from tallyhouse.storage import glob_paths

log = logging.getLogger(__name__)

_CONVERTERS = {"bigint": to_integer, "double": to_number, "string": null_words_to_null}


def read_uniform_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multi_line: bool = True,
    missing_ok: bool = False,
) -> DataFrame | None:
    """Read the columns in ``types`` from UTF-8 CSV with a header. Defaults to all columns, typed by ``infer_types``.

    Null markers and unparseable values become null. Disabling ``multi_line`` makes large files splittable, but
    fields must not contain line breaks. Missing or empty input raises ``DataError``, or logs a warning and
    returns None if ``missing_ok`` is set.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multi_line,
        "enforceSchema": False,
    }
    raw_df = (
        spark.read.options(**options).csv(path) if glob_paths(spark, path) else None
    )
    if raw_df is None or not raw_df.columns:
        if not missing_ok:
            raise DataError(f"{path} is missing or has no header")
        log.warning("%s is missing or has no header", path)
        return None
    types = types or infer_types(raw_df)
    typed_columns = (
        _CONVERTERS[data_type](F.col(quoted(name))).alias(name)
        for name, data_type in types.items()
    )
    return prevent_inlining(raw_df.select(*typed_columns), list(types))


def infer_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type in ``TYPES`` that fits each string column, ignoring null markers.

    Spark's ``inferSchema`` would treat a numeric column as a string if it contained a single ``NA``.
    """
    row_types = raw_df.select(F.transform(F.array("*"), narrowest_type).alias("types"))
    widest_types = row_types.selectExpr(
        *(f"max(types[{index}])" for index in range(len(raw_df.columns)))
    ).first()
    return {
        name: "string" if type_index is None else TYPES[type_index]
        for name, type_index in zip(raw_df.columns, widest_types, strict=True)
    }
