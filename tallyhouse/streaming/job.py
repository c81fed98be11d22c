"""Base classes for streaming jobs: output folders, checkpointing and idempotent batch processing."""

from abc import ABC, abstractmethod
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


class StreamJob(ABC):
    """A job that consumes its ``feed`` as a stream and stores its outputs and checkpoints under ``folder``."""

    feed: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the ``result``."""
        return self._run(stream, availableNow=True)

    def follow(self, stream: DataFrame, every: str) -> DataFrame:
        """Like ``drain``, but trigger at the interval ``every`` until the queries are stopped or one fails."""
        return self._run(stream, processingTime=every)

    def _run(self, stream: DataFrame, **trigger_options) -> DataFrame:
        with ExitStack() as stack:
            queries = []
            for name, writer in self.writers(stream).items():
                queries.append(
                    writer.trigger(**trigger_options).start(
                        checkpointLocation=f"{self.folder}/checkpoints/{name}"
                    )
                )
                stack.callback(queries[-1].stop)
            # Poll the queries in turn so that a failure in any one is raised while the others are still running.
            while queries:
                queries = [
                    query for query in queries if not query.awaitTermination(timeout=1)
                ]
        return self.result()


class MicroBatchJob(StreamJob):
    """A job that merges each micro-batch into stored tables, so it needs no watermark and never drops late data."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"batches": self.prepare(stream).writeStream.foreachBatch(self.apply)}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one prepared batch. Must be idempotent, because Spark replays the batch after a failure."""

    def batch_path(self, output: str, batch_id: int) -> str:
        """Return the batch's partition path in an append-only output. A replay overwrites this partition."""
        return f"{self.folder}/{output}/batch={batch_id}"
