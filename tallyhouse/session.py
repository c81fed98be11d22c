"""SparkSession setup for the CLI and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, compiling generated code looks up every class over the network.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# AQE coalesces small shuffle partitions but does not split uniformly large ones, so start with a high count.
CLUSTER_SHUFFLE_PARTITIONS = 8192

ARROW_BATCH_BYTES = 4 << 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    name: str = "tallyhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The recommended settings affect only performance, never results."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    sc = spark.sparkContext
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        is_local = sc.master.startswith("local")
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            sc.defaultParallelism if is_local else CLUSTER_SHUFFLE_PARTITIONS,
        )
    return spark


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    A worker holds several copies of a batch. The setting is not restored, because Spark reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    This lets the short final stage of one action overlap with the scan of another. All actions finish before
    the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
