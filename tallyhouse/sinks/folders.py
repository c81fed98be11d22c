"""Helpers for safely overwriting and reloading output directories."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter

from tallyhouse.errors import ParameterError
from tallyhouse.storage import is_file, escape_glob, glob_paths

log = logging.getLogger(__name__)

# Some clusters disable the _SUCCESS marker, which distinguishes complete output from an interrupted write.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

# Matches every name except those created by Spark's writers: part-*, _SUCCESS and _temporary.
_NON_OUTPUT_FILES_GLOB = "{[!p_]*,p,p[!a]*,pa,pa[!r]*,par,par[!t]*,part,part[!-]*}"


def safe_overwrite_writer(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return an optionally partitioned writer that overwrites previous output at ``path``, complete or partial.

    Raises ``ParameterError`` if the path contains anything else, so a mistyped path cannot delete unrelated files.
    """
    spark = df.sparkSession
    escaped_path = escape_glob(path)
    unexpected_paths = {*glob_paths(spark, f"{escaped_path}/{_NON_OUTPUT_FILES_GLOB}")}
    if partition_by:
        unexpected_paths -= {*glob_paths(spark, f"{escaped_path}/{partition_by}=*")}
        unexpected_paths |= {
            *glob_paths(
                spark, f"{escaped_path}/{partition_by}=*/{_NON_OUTPUT_FILES_GLOB}"
            )
        }
    if is_file(spark, path) or unexpected_paths:
        raise ParameterError(
            f"{path} holds something other than earlier output, so it is left alone"
        )
    writer = df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS)
    # Force static mode: a session set to dynamic partition overwrite would leave stale partitions behind.
    return (
        writer.partitionBy(partition_by).option("partitionOverwriteMode", "static")
        if partition_by
        else writer
    )


def reload_or_warn(path: str, read: Callable[[str], DataFrame]) -> DataFrame | None:
    """Return ``read(path)``, or log a warning and return None if the output is missing or unreadable."""
    try:
        return read(path)
    except (PySparkException, Py4JJavaError) as error:
        # The corrupt file is often named in a nested cause rather than in the top-level exception.
        message, *trace_lines = str(error).splitlines()
        causes = dict.fromkeys(
            line for line in trace_lines if line.startswith("Caused by")
        )
        log.warning("cannot reload %s: %s", path, " ".join([message, *causes]))
        return None
