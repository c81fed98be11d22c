"""Read and write UTF-8 CSV with headers, in a dialect that other tools can read losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.charsets import BOM
from tallyhouse.functions.numbers import format_fixed_decimals
from tallyhouse.sinks.folders import safe_overwrite_writer

# By default Spark trims whitespace, escapes quotes with a backslash and infers the line separator from the data.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, bom: bool = False, two_decimals: Sequence[str] = ()
) -> None:
    """Write ``df`` with a header in every file. Nulls and empty strings are both written as empty fields.

    If ``bom`` is set, every file starts with a byte order mark, which spreadsheets need to decode Hangul correctly.
    Columns in ``two_decimals`` are written in fixed-point notation. The sort order of ``df`` is preserved
    across part files in filename order.
    """
    # Avoid small files: Spark would write a small local DataFrame as one file per row.
    output_df = df.coalesce(1) if df.isLocal() else df
    output_df = output_df.withColumns(
        {name: format_fixed_decimals(F.col(name)) for name in two_decimals}
    )
    if bom:
        output_df = output_df.withColumnRenamed(df.columns[0], BOM + df.columns[0])
    safe_overwrite_writer(output_df, path).options(**_CSV_OPTIONS, emptyValue="").csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. Empty fields become null, and a malformed row fails the read."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        path, schema
    )
