"""Read large CSV files line by line, without copying or shuffling the data.

Most large files are "plain": valid UTF-8 with one record per line. A single pass over their blocks detects this and
collects the statistics needed for validation. Each line of a plain file can then be parsed directly as a record.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import checkpoint
from tallyhouse.functions.csv_text import ends_inside_quotes, field_count
from tallyhouse.joins import Lookup
from tallyhouse.sources.files import COMPRESSED_PATH_PATTERN, FileListing, url_to_path

_BLOCK_KEYS = ["url", "block"]
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


class LineScan(NamedTuple):
    """The non-empty ``lines`` of the large files, and their ``blocks`` (input splits).

    Each block row includes file-level metadata: the listing columns, the first line (``opening``), the line count
    (``lines``), the maximum field count (``widest``) and ``is_plain``.
    """

    lines: DataFrame
    blocks: DataFrame


def read_large_file_lines(listing: FileListing, threshold_bytes: int) -> DataFrame:
    """Return ``url, block, value`` for each line of the large files, preserving line order within each block."""
    text_df = listing.files.sparkSession.read.text(
        listing.paths, lineSep="\n", recursiveFileLookup=True
    )
    large_df = text_df.filter(
        (F.col("_metadata.file_size") > threshold_bytes)
        & ~F.col("_metadata.file_name").rlike(COMPRESSED_PATH_PATTERN)
    )
    return large_df.selectExpr(
        "_metadata.file_path AS url", "_metadata.file_block_start AS block", "value"
    )


def scan_lines(listing: FileListing, threshold_bytes: int) -> LineScan:
    """Scan the large files once and checkpoint one row of statistics per block."""
    spark = listing.files.sparkSession
    # Split size depends on the core count, which varies with dynamic allocation. Pin it so both passes get the same splits.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)

    line = F.col("line")
    strip_cr_expr = "if(endswith(value, '\\r'), string(substr(binary(value), 1, octet_length(value) - 1)), value)"
    non_empty_lines = read_large_file_lines(listing, threshold_bytes).filter(
        "value NOT IN ('', '\\r')"
    )
    lines = non_empty_lines.selectExpr(
        *_BLOCK_KEYS,
        "monotonically_increasing_id() AS line_no",
        f"{strip_cr_expr} AS line",
    )
    is_plain = (
        F.is_valid_utf8(line)
        & ~line.contains("\r")
        & ~(line.contains('"') & ends_inside_quotes(line))
    )
    # Including collect_set makes Spark use hash-based aggregation instead of sorting the lines.
    block_stats = lines.groupBy(_BLOCK_KEYS).agg(
        F.count("*").alias("own_lines"),
        F.min("line_no").alias("first_line_no"),
        F.min_by(line, "line_no").alias("opening"),
        F.max(field_count(line)).alias("widest"),
        F.array_min(F.collect_set(is_plain)).alias("is_plain"),
    )
    running_window = Window.partitionBy("url").orderBy("block")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = block_stats.withColumns(
        {
            "file_path": url_to_path(F.col("url")),
            "lines_before": F.sum("own_lines").over(running_window)
            - F.col("own_lines"),
            "lines": F.sum("own_lines").over(file_window),
            "opening": F.first("opening").over(file_window),
            "widest": F.max("widest").over(file_window),
            "is_plain": F.min("is_plain").over(file_window),
        }
    ).join(listing.files, "file_path")
    return LineScan(lines, checkpoint(blocks))


def with_line_index(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the lines of plain files, joined to their block metadata, with a zero-based ``line_index``."""
    offset = F.col("line_no") - F.col("first_line_no")
    is_unchanged = (offset >= 0) & (offset < F.col("own_lines"))
    is_plain = F.when(is_unchanged, F.col("is_plain")).otherwise(
        F.raise_error("a file changed while it was read")
    )
    joined = Lookup.of(blocks).join_onto(lines, _BLOCK_KEYS, "left")
    return joined.filter(is_plain).withColumn(
        "line_index", F.col("lines_before") + offset
    )
