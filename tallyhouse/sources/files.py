"""Read landed files into a DataFrame with one row per file: ``file_id, file_path, landed_at, content``.

All readers use this schema, so they work the same way whether the files are archived in a table
or stored in a folder.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import cached, create_local_dataframe, repartition_if_needed
from tallyhouse.functions.text import first_label
from tallyhouse.joins import Lookup
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.operators.validation import report_errors
from tallyhouse.storage import list_hidden_entries, list_input_files, glob_paths

Files = DataFrame | str | Sequence[str]

# Tables of landed files have few rows, often in a single row group, so many of their input splits are empty.
SPLITS_PER_CORE = 2

# Files that are listed but rejected without being read: compressed files, and hidden files that Spark skips.
COMPRESSED_PATH_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|zip|xz)\z"
_HIDDEN_PATH_PATTERN = r"/[_.][^/]*\z"

_LISTING_SCHEMA = "file_path string, landed_at timestamp, size bigint"


class FileScan(NamedTuple):
    """The lazily evaluated results of a scan: ``rows`` from valid files, and the rejected files in ``refused``."""

    rows: DataFrame
    refused: DataFrame


class FileListing(NamedTuple):
    """The existing input ``paths``, metadata for their ``files``, and the ``scan`` that reads the file contents."""

    paths: list[str]
    files: DataFrame
    scan: DataFrame


def read_landed_files(spark: SparkSession, source: Files) -> DataFrame:
    """Read landed files from ``source``: a DataFrame of files, or one or more folders, files or glob patterns."""
    if isinstance(source, DataFrame):
        return repartition_if_needed(source, "file_id", per_core=SPLITS_PER_CORE)
    return read_files(list_files(spark, source))


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> FileListing:
    """List files under ``paths``, numbered from 1 in path order. ``size`` is null if missing, hidden or compressed."""
    paths = [paths] if isinstance(paths, str) else list(dict.fromkeys(paths))
    existing_paths = [path for path in paths if glob_paths(spark, path)]
    scan = create_local_dataframe(spark, [], f"{_LISTING_SCHEMA}, content binary")
    if existing_paths:
        scan = spark.read.load(
            existing_paths, "binaryFile", recursiveFileLookup=True
        ).toDF(*scan.columns)
    # Spark lists empty files but returns no rows for them.
    input_files = create_local_dataframe(
        spark, [(url, None, 0) for url in list_input_files(scan)], _LISTING_SCHEMA
    )
    hidden_paths = [
        entry for path in existing_paths for entry in list_hidden_entries(spark, path)
    ]
    skipped_files = create_local_dataframe(
        spark,
        [(path, None, None) for path in {*paths} - {*existing_paths} | {*hidden_paths}],
        _LISTING_SCHEMA,
    )
    all_entries = (
        scan.drop("content")
        .union(input_files.withColumn("file_path", url_to_path(F.col("file_path"))))
        .union(skipped_files)
    )
    size = F.when(~F.col("file_path").rlike(COMPRESSED_PATH_PATTERN), F.max("size"))
    files = all_entries.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"), size.alias("size")
    )
    return FileListing(
        existing_paths, with_row_number(files.orderBy("file_path"), "file_id"), scan
    )


def url_to_path(url: Column) -> Column:
    """Convert an encoded file URL reported by Spark to its ``file_path``."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(url, r"\A(\w+):///", "$1:/"), F.lit("+"), F.lit("%2B")
        )
    )


def read_files(listing: FileListing, max_bytes: int | None = None) -> DataFrame:
    """Read the listed files, skipping those larger than ``max_bytes`` if set. Missing files have null content."""
    size = F.col("size")
    size_filter = size > 0 if max_bytes is None else size.between(1, max_bytes)
    file_id_lookup = Lookup.of(
        listing.files.filter(size_filter).select("file_path", "file_id")
    )
    empty_or_missing = listing.files.filter(size.isNull() | (size == 0)).withColumn(
        "content", F.when(size == 0, b"")
    )
    files = file_id_lookup.join_onto(
        listing.scan.filter(size_filter), ["file_path"]
    ).unionByName(empty_or_missing)
    return files.select("file_id", "file_path", "landed_at", "content")


def refused_files(parsed: DataFrame) -> DataFrame:
    """Return the rejected files with their error code (``fault``) and ``detail``."""
    fault, path = F.col("fault"), F.col("file_path")
    skip_reason = first_label(
        [
            ("compressed", path.rlike(COMPRESSED_PATH_PATTERN)),
            ("hidden_name", path.rlike(_HIDDEN_PATH_PATTERN)),
        ]
    )
    resolved_fault = F.coalesce(F.when(fault == "missing", skip_reason), fault).alias(
        "fault"
    )
    return parsed.filter(fault.isNotNull()).select(
        "file_id", "file_path", resolved_fault, "detail"
    )


def report_refused(
    parsed: DataFrame, strict: bool = False, path: str | None = None
) -> int:
    """Count and log the rejected files, writing a JSON report to ``path`` if one is given.

    If ``strict``, raise an error for the first rejected file.
    """
    return report_errors(refused_files(parsed), "refused file(s)", strict, path)


def build_file_scan(
    parsed: DataFrame, rows_of: Callable[[DataFrame], DataFrame], strict: bool
) -> FileScan:
    """Split parsed files into extracted rows and rejected files. If ``strict``, raise on any rejected file."""
    if strict:
        report_refused(parsed, strict=True)
    return FileScan(rows_of(parsed), refused_files(parsed))


@contextmanager
def loaded(
    parsed: DataFrame,
    rows_of: Callable[..., DataFrame],
    keep: Sequence[str] = ("file_id",),
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield ``rows_of(parsed, keep=keep)`` and the rejected or empty files, cached until the context exits.

    Each rejected or empty file is represented by one placeholder row, so a single pass over the files produces
    both DataFrames and the raw text is never cached.
    """
    has_no_rows = F.expr("fault IS NOT NULL OR size(records) = 0")
    with_placeholders = parsed.withColumns(
        {
            "rowless": F.when(has_no_rows, F.struct("file_path", "fault", "detail")),
            "records": F.when(has_no_rows, F.array(F.lit(None))).otherwise(
                F.col("records")
            ),
            "fault": F.lit(None).cast("string"),
        }
    )
    with cached(rows_of(with_placeholders, keep=[*keep, "rowless"])) as cached_df:
        files_without_rows = cached_df.filter("rowless IS NOT NULL").select(
            "file_id", "rowless.*"
        )
        yield cached_df.filter("rowless IS NULL").drop("rowless"), files_without_rows
