"""Split large CSV files that cannot be read line by line into pieces that can be parsed in parallel.

A piece is the file's header followed by a batch of complete records, so it parses like a small file. Splitting
operates on raw bytes, which is safe because in both UTF-8 and CP949 a quote, comma or line-feed byte is never
part of a multi-byte character.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.frames import (
    checkpoint_with_metrics,
    union_by_name,
    materialize_as_parquet,
)
from tallyhouse.functions.charsets import BOM, bytes_as_text, text_as_bytes
from tallyhouse.functions.csv_text import (
    ends_inside_quotes,
    first_record,
    split_record_batches,
)
from tallyhouse.joins import Lookup
from tallyhouse.sources.csv_lines import LineScan, read_large_file_lines, scan_lines
from tallyhouse.sources.files import (
    Files,
    FileListing,
    read_landed_files,
    list_files,
    url_to_path,
    read_files,
)

# Prime, so that split points do not repeatedly fall at the same offset within multi-line records.
LINES_PER_PIECE = 4999

# Splitting costs a few extra jobs and a second parse, so it only pays off above roughly this size.
LARGEST_WHOLE_BYTES = 32 << 20

_FILE_KEYS = ["file_id", "file_path", "landed_at"]


class CsvFiles(NamedTuple):
    """Landed CSV files: ``plain`` for large plain files read from paths, ``contents`` for the rest. Either may be None.

    In ``contents``, a large file spans multiple rows, ordered by an additional ``piece`` column.
    """

    contents: DataFrame | None
    plain: LineScan | None = None


def read_landed_csv_files(spark: SparkSession, source: Files) -> CsvFiles:
    """Read CSV files like ``read_landed_files``, but distribute each large file across multiple tasks."""
    if isinstance(source, DataFrame):
        small_files, pieces = _split_large_files(source)
        return CsvFiles(
            small_files
            if pieces is None
            else union_by_name([small_files, _with_headers(pieces)])
        )
    listing = list_files(spark, source)
    if not _has_large_file(listing.files, F.col("size")):
        return CsvFiles(read_files(listing))
    scan = scan_lines(listing, LARGEST_WHOLE_BYTES)
    remaining_files, counts = checkpoint_with_metrics(
        listing.files.join(scan.blocks.filter("is_plain"), "file_id", "anti"),
        all=F.count("*"),
        large=F.count_if(F.col("size") > LARGEST_WHOLE_BYTES),
    )
    contents = (
        [read_files(listing, LARGEST_WHOLE_BYTES)]
        if counts["all"] > counts["large"]
        else []
    )
    if counts["large"]:
        contents.append(
            _with_headers(_split_by_lines(listing._replace(files=remaining_files)))
        )
    return CsvFiles(union_by_name(contents) if contents else None, scan)


def read_landed_parts(spark: SparkSession, source: Files) -> DataFrame:
    """Read files like ``read_landed_files``, but split each large file's bytes across rows ordered by ``piece``."""
    if isinstance(source, DataFrame):
        small_files, pieces = _split_large_files(source)
    else:
        listing = list_files(spark, source)
        small_files = read_files(listing, LARGEST_WHOLE_BYTES)
        pieces = (
            _split_by_lines(listing)
            if _has_large_file(listing.files, F.col("size"))
            else None
        )
    return (
        small_files
        if pieces is None
        else union_by_name(
            [
                small_files,
                _restore_file_boundaries(pieces).select(
                    *_FILE_KEYS, "piece", "content"
                ),
            ]
        )
    )


def _restore_file_boundaries(pieces: DataFrame) -> DataFrame:
    """Restore a BOM dropped by splitting and remove an added trailing newline, detecting both from the file size."""
    size_diff = (F.sum(F.octet_length("content")) - F.max("size")).alias("surplus")
    boundaries = pieces.groupBy("file_id").agg(
        size_diff, F.min("piece").alias("first"), F.max("piece").alias("last")
    )
    bom = F.when(F.expr("piece = first AND surplus < 0"), BOM.encode()).otherwise(b"")
    trimmed_content = F.expr(
        "substr(content, 1, octet_length(content) - if(piece = last, pmod(surplus, 3), 0))"
    )
    return (
        Lookup.of(boundaries)
        .join_onto(pieces, ["file_id"])
        .withColumn("content", F.concat(bom, trimmed_content))
    )


def _has_large_file(files: DataFrame, size: Column) -> bool:
    return bool(files.agg(F.max(size) > LARGEST_WHOLE_BYTES).first()[0])


def _split_large_files(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return a table's small files and the pieces of its large files (None if there are no large files)."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    size = F.octet_length("content")
    if not _has_large_file(files, size):
        return read_landed_files(files.sparkSession, files), None
    is_large = F.coalesce(size > LARGEST_WHOLE_BYTES, F.lit(False))
    batches = F.posexplode(
        split_record_batches(bytes_as_text(F.col("content")), LINES_PER_PIECE)
    ).alias("piece", "run")
    pieces = (
        files.filter(is_large)
        .select(*_FILE_KEYS, size.alias("size"), batches)
        .repartition(parallelism, "file_id", "piece")
    )
    pieces = pieces.withColumns(
        {"content": text_as_bytes(F.col("run")), "opening": first_record(F.col("run"))}
    )
    return read_landed_files(
        files.sparkSession, files.filter(~is_large)
    ), materialize_as_parquet(pieces.drop("run"))


def _with_headers(pieces: DataFrame) -> DataFrame:
    """Prepend each file's header (the ``opening`` record of its first piece) to its remaining pieces."""
    first_piece = F.min(F.struct(F.isnull("opening"), "piece", "opening"))
    headers = pieces.groupBy("file_id").agg(
        first_piece["piece"].alias("first"), first_piece["opening"].alias("header")
    )
    header = text_as_bytes(F.concat("header", F.lit("\n")))
    content_with_header = F.concat(
        F.coalesce(F.when(F.col("piece") > F.col("first"), header), F.lit(b"")),
        "content",
    )
    return (
        Lookup.of(headers)
        .join_onto(pieces, ["file_id"])
        .filter(F.col("piece") >= F.col("first"))
        .select(*_FILE_KEYS, "piece", content_with_header.alias("content"))
    )


def _split_by_lines(listing: FileListing) -> DataFrame:
    """Read large files by byte range into chunks of lines, merging chunks where a record spans the boundary."""
    line = F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("line")
    lines = (
        read_large_file_lines(listing, LARGEST_WHOLE_BYTES)
        .select("url", "block", F.monotonically_increasing_id().alias("line_no"), line)
        .withColumn("run", F.expr(f"line_no DIV {LINES_PER_PIECE}"))
    )
    file_lookup = Lookup.of(listing.files)
    file_path = url_to_path(F.col("url"))
    raw_chunks = lines.mapInArrow(
        _concat_lines, "url string, block bigint, line_no bigint, content binary"
    )
    text = F.col("text")
    chunks = materialize_as_parquet(
        file_lookup.join_onto(
            raw_chunks.withColumn("file_path", file_path), ["file_path"], "semi"
        )
        .withColumn("text", bytes_as_text(F.col("content")))
        .withColumns(
            {
                "opening": first_record(text),
                "opens": ends_inside_quotes(text),
                "stays_open": ends_inside_quotes(F.concat(F.lit('"'), text)),
            }
        )
        .drop("text")
    )
    assigned_chunks = Lookup.of(_assign_pieces(chunks)).join_onto(
        chunks, ["url", "block", "line_no"]
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("block", "line_no", "content"))
    )
    merged_content = F.concat_ws(
        "", sorted_chunks["content"].cast("array<string>")
    ).cast("binary")
    merged_pieces = (
        assigned_chunks.filter(~F.col("alone"))
        .groupBy("url", "piece")
        .agg(merged_content.alias("content"))
    )
    merged_pieces = merged_pieces.withColumn(
        "opening", first_record(bytes_as_text(F.col("content")))
    )
    pieces = (
        assigned_chunks.filter("alone")
        .select(*merged_pieces.columns)
        .union(merged_pieces)
    )
    return file_lookup.join_onto(
        pieces.withColumn("file_path", file_path), ["file_path"]
    )


def _concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into chunks within each Arrow batch. A Spark aggregation would shuffle all the text."""
    for batch in batches:
        grouped = pa.table(batch).group_by(["url", "block", "run"], use_threads=False)
        chunks = grouped.aggregate([("line_no", "min"), ("line", "list")])
        columns = {name: chunks[name] for name in ("url", "block")}
        columns |= {
            "line_no": chunks["line_no_min"],
            "content": pc.binary_join(chunks["line_list"], b""),
        }
        yield from pa.table(columns).to_batches()


def _assign_pieces(chunks: DataFrame) -> DataFrame:
    """Assign each chunk to a ``piece`` that ends outside quotes, flagging single-chunk pieces as ``alone``.

    Each chunk records whether it ends inside quotes when starting outside (``opens``) or inside (``stays_open``) them.
    It therefore resets, preserves or toggles the quote state; the actual state is the last reset plus later toggles.
    """
    running_window = Window.partitionBy("url").orderBy("block", "line_no")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flips = F.col("flips")
    last_reset = F.last(
        F.when(opens == stays_open, opens.cast("int") + flips), ignorenulls=True
    ).over(running_window)
    closed = F.col("closed")
    return (
        chunks.withColumn("flips", F.count_if(opens & ~stays_open).over(running_window))
        .withColumn("closed", (F.coalesce(last_reset, F.lit(0)) + flips) % 2 == 0)
        .select(
            "url",
            "block",
            "line_no",
            (F.count_if(closed).over(running_window) - closed.cast("int")).alias(
                "piece"
            ),
            (closed & F.lag(closed, default=True).over(running_window)).alias("alone"),
        )
    )
