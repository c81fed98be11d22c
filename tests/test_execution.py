"""Tests for skewed joins, caching, shared storage, code generation and task retries."""

from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyhouse import joins
from tallyhouse.errors import ParameterError
from tallyhouse.frames import (
    cached,
    checkpoint_with_metrics,
    with_columns_once,
    repartition_if_needed,
)
from tallyhouse.joins import Lookup
from tallyhouse.operators.outliers import IqrBounds, exact_fence
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.operators.sampling import sample_exact
from tallyhouse.queries import districts, files
from tallyhouse.session import run_concurrently
from tallyhouse.storage import new_scratch_path, get_shared_folder
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(0, 9000, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def entries(spark):
    return spark.range(-2, 4000).selectExpr(
        "int(nullif(id, -2)) AS key", "string(id) AS label"
    )


def test_small_lookup_is_broadcast(skewed, entries):
    assert "hashpartitioning" not in get_physical_plan(
        Lookup.of(entries).join_onto(skewed, ["key"])
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    skewed, entries, like_a_cluster, how, null_safe
):
    expected_df = (
        joins.join_null_safe(skewed, entries, ["key"], how)
        if null_safe
        else skewed.join(entries, "key", how)
    )
    assert_same_rows(
        Lookup.of(entries).join_onto(skewed, ["key"], how, null_safe),
        collect_rows(expected_df),
    )


def test_hot_keys_are_distributed_across_partitions(skewed, entries, like_a_cluster):
    joined_df = Lookup.of(entries).join_onto(skewed, ["key"], "left")
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 4


def test_expensive_column_is_not_inlined_into_filters(spark):
    hashed_df = with_columns_once(
        spark.range(5), {"digest": F.md5(F.col("id").cast("string"))}
    )
    assert (
        get_physical_plan(hashed_df.filter("digest > 'a' AND digest < 'e'")).count(
            "md5"
        )
        == 1
    )


def test_repartitions_only_scans_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_if_needed(spark.range(0, 99, 1, 1), "id").rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_needed(spark.range(0, 99, 1, cores), "id")
    )


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), cached(df):
        run_concurrently(spark, df.count, lambda: 1 / 0)
    assert not df.is_cached


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (urlparse(new_scratch_path(spark, "x")).path for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ParameterError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "query",
    [
        files.scan_csv_typed,
        files.scan_csv_legacy_charset,
        districts.duplicate_row_groups,
    ],
)
def test_codegen_for_wide_conversions_stays_under_jit_method_limit(
    spark, data_dir, query
):
    result_df = query(spark, data_dir)
    result_df.collect()
    debug = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package")
    stages = debug.codegenStringSeq(result_df._jdf.queryExecution().executedPlan())
    assert (
        max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        < 8000
    )


def test_retried_tasks_do_not_double_count_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")

    df = spark.range(0, 100_001, 1, 4).mapInArrow(fail_first_attempt, "id bigint")
    checkpointed_df, metrics = checkpoint_with_metrics(df, n=F.count("*"))
    assert metrics["n"] == checkpointed_df.count() == 100_001
    assert exact_fence(df, "id") == IqrBounds(25_000, 75_000)
    assert (
        with_row_number(df.orderBy("id"), start=0).filter("id = place").count()
        == 100_001
    )
    assert sample_exact(df, ["id"], 777).count() == 777
