"""Profile all columns in landed CSV files: presence, inferred type, missing values and exact summary statistics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import checkpoint, union_by_name, materialize_as_parquet
from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.text import text_array
from tallyhouse.joins import Lookup
from tallyhouse.operators.quantiles import QUARTILES, group_quantiles
from tallyhouse.operators.validation import report_errors
from tallyhouse.sinks.csv import write_csv
from tallyhouse.sinks.runs import recorded_run
from tallyhouse.sources.csv_files import (
    TYPES,
    CsvPolicy,
    csv_cells,
    narrowest_type,
    parse_csv_files,
)
from tallyhouse.sources.csv_pieces import read_landed_csv_files
from tallyhouse.sources.files import Files, refused_files

_POLICY = CsvPolicy("korean", refuse_long_rows=True)
_KEYS = ["feed", "column_name"]


def run(
    spark: SparkSession,
    source: Files | Mapping[str, Files],
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Return one row per feed and column. ``source`` maps feed names to files, or is a single feed named ``input``.

    Files are decoded as UTF-8, falling back to CP949. A file that cannot be decoded, has no header or has a row longer
    than its header is skipped, or fails the run if ``strict``. Null markers and absent fields count as missing. Numeric
    statistics cover all numeric values, even in string columns. Writes ``profile`` and ``refused`` under ``output``.
    """
    feeds = source if isinstance(source, Mapping) else {"input": source}
    parsed_feeds = {
        feed: parse_csv_files(read_landed_csv_files(spark, files), _POLICY)
        for feed, files in feeds.items()
    }

    def union_feeds(transform) -> DataFrame:
        return union_by_name(
            transform(df).select(F.lit(feed).alias("feed"), "*")
            for feed, df in parsed_feeds.items()
        )

    with recorded_run(spark, output):
        report_errors(
            union_feeds(refused_files), "refused file(s)", strict, f"{output}/refused"
        )
        profile_df = checkpoint(_profile_cells(union_feeds(csv_cells)))
        write_csv(profile_df.orderBy(_KEYS), f"{output}/profile")
    return profile_df


def _profile_cells(cells_df: DataFrame) -> DataFrame:
    text = F.col("text")
    # Quartiles need several scans. Materialize without the raw text so each cell is parsed once and takes a few bytes.
    typed_df = materialize_as_parquet(
        cells_df.withColumns(
            {"type": narrowest_type(text), "number": to_number(text)}
        ).drop("text")
    )
    aggregates = {
        "files": F.count_if("is_header"),
        "row_count": F.expr("count_if(NOT is_header)"),
        "non_null": F.count("type"),
        "missing": F.expr("count_if(NOT is_header) - count(type)"),
        "inferred_type": F.get(text_array(TYPES), F.max("type")),
        "numbers": F.count("number"),
        "mean": F.avg("number"),
        # Centre on the median so large, close values such as IDs keep their precision and a constant gives exactly 0.
        "stddev": F.expr("stddev_samp(number - median)"),
        "minimum": F.min("number"),
        **{name: F.first(name) for name in QUARTILES},
        "maximum": F.max("number"),
    }
    with_quartiles_df = Lookup.of(group_quantiles(typed_df, _KEYS, "number")).join_onto(
        typed_df, _KEYS, "left"
    )
    return with_quartiles_df.groupBy(_KEYS).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
