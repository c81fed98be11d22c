"""Status markers that distinguish the output of completed runs from that of failed or interrupted runs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyhouse.storage import exists, read_text, write_text

_STATUS = "_STATUS"


@contextmanager
def recorded_run(spark: SparkSession, output: str) -> Iterator[None]:
    """Mark ``output`` as unfinished before the block overwrites anything, and as finished if the block succeeds."""
    write_text(spark, f"{output}/{_STATUS}", "unfinished")
    yield
    write_text(spark, f"{output}/{_STATUS}", "finished")


def is_finished(spark: SparkSession, output: str) -> bool:
    """Return whether the last run that wrote to ``output`` succeeded, meaning its outputs are consistent."""
    return (
        exists(spark, f"{output}/{_STATUS}")
        and read_text(spark, f"{output}/{_STATUS}") == "finished"
    )
