"""Check that streaming job results are independent of batch boundaries, arrival order and restarts."""

import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.frames import create_local_dataframe
from tallyhouse.models.ridge import fit_ridge
from tallyhouse.operators.outliers import IqrBounds
from tallyhouse.queries.models import fit_on_inliers
from tallyhouse.queries.orders import read_inlier_orders
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.streaming.districts import DistrictLoader
from tallyhouse.streaming.job import MicroBatchJob
from tallyhouse.streaming.orders import CurrentOrders, InlierTotals, ModelScoring
from tallyhouse.streaming.rolling_table import RollingTable, merge_by_sum
from tallyhouse.streaming.sales import EntryValidation, RunningSalesSummary
from tallyhouse.streaming.weather import CurrentWeather, ResponseMonitor
from tests.support import START, assert_same_rows, feed, collect_rows

FENCE = IqrBounds(90_000.0, 400_000.0)


def scoring(spark, folder, data_dir):
    model_path = Path(folder).parent / "model"
    if not model_path.exists():
        fit_on_inliers(read_inlier_orders(spark, data_dir)).save(str(model_path))
    return ModelScoring(spark, folder, str(model_path), FENCE)


def current_weather(spark, folder, data_dir):
    return CurrentWeather(spark, folder, read_table(spark, data_dir, "cities"))


# Job name -> (factory, name of its append-only side output, if any).
JOBS = {
    "validation": (lambda spark, folder, _: EntryValidation(spark, folder), None),
    "summary": (lambda spark, folder, _: RunningSalesSummary(spark, folder), "refused"),
    "fenced": (lambda spark, folder, _: InlierTotals(spark, folder, FENCE), None),
    "scoring": (scoring, "predictions"),
    "latest": (current_weather, None),
    "monitor": (lambda spark, folder, _: ResponseMonitor(spark, folder), None),
    "districts": (
        lambda spark, folder, _: DistrictLoader(spark, folder, pending_batches=1),
        "refused",
    ),
}


def fail_before_commit(job):
    """Make the job fail after writing a batch but before Spark commits it to the checkpoint, forcing a replay."""
    original_apply = job.apply

    def apply_then_fail(batch, batch_id):
        original_apply(batch, batch_id)
        raise RuntimeError("stopped by the test")

    job.apply = apply_then_fail
    return job


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batching_order_and_restarts(
    spark, data_dir, tmp_path, name
):
    create_job, side_output = JOBS[name]
    baseline_job = create_job(spark, str(tmp_path / "at_once"), data_dir)
    table = baseline_job.feed
    baseline_df = baseline_job.drain(stream_table(spark, data_dir, table))

    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    shuffled_indices = random.Random(9).sample(range(len(rows)), len(rows))
    (tmp_path / f"{table}.parquet").mkdir()

    def write_and_stream(*parts):
        for part in parts:
            pq.write_table(
                rows.take(shuffled_indices[part::4]),
                tmp_path / f"{table}.parquet" / f"{part}.parquet",
            )
        return stream_table(spark, str(tmp_path), table, files_per_batch=1)

    def restart_job():
        return create_job(spark, str(tmp_path / "in_parts"), data_dir)

    restart_job().drain(write_and_stream(0))
    if isinstance(job := restart_job(), MicroBatchJob):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            fail_before_commit(job).drain(write_and_stream(1))
    else:
        job.drain(write_and_stream(1))
    assert_same_rows(
        restart_job().drain(write_and_stream(2, 3)), collect_rows(baseline_df)
    )

    if side_output:
        reader = spark.read.format(
            "parquet" if side_output == "predictions" else "text"
        )
        expected, actual = (
            reader.load(str(tmp_path / run / side_output)).drop("batch")
            for run in ("at_once", "in_parts")
        )
        assert_same_rows(actual, collect_rows(expected))


def test_follow_ingests_new_files_until_batch_fails(spark, tmp_path):
    def append_order(amount):
        feed(spark, "sale_orders", [{"amount": amount}]).write.parquet(
            f"{tmp_path}/sale_orders.parquet", mode="append"
        )

    class AppendThenFailJob(InlierTotals):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id:
                raise RuntimeError("stopped by the test")
            append_order("20")

    append_order("10")
    job = AppendThenFailJob(spark, str(tmp_path / "job"), FENCE)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.follow(
            stream_table(spark, str(tmp_path), job.feed), every="200 milliseconds"
        )
    assert (
        collect_rows(job.result().select("total", "count")) == [(30, 2)]
        and not spark.streams.active
    )


def test_restart_preserves_initial_iqr_bounds(spark, tmp_path):
    InlierTotals(spark, str(tmp_path), FENCE)
    assert InlierTotals(spark, str(tmp_path), IqrBounds(0.0, 1.0)).fence == FENCE


def test_restart_preserves_initial_model(spark, tmp_path):
    model = fit_ridge(spark.range(30).selectExpr("id AS x", "id AS y"), "y", ["x"], [])
    model_path = f"{tmp_path}/model"
    for intercept in (1.0, 2.0):
        replace(model, intercept=intercept).save(model_path)
        assert (
            ModelScoring(spark, str(tmp_path), model_path, FENCE).model.intercept == 1.0
        )


def test_dedup_lookup_prunes_partitions_to_batch_days(spark, tmp_path):
    job = ResponseMonitor(spark, str(tmp_path))
    log_df = job.prepare(
        feed(
            spark,
            "api_responses",
            [{"fetched_at": START + timedelta(days=n)} for n in range(5)],
        )
    )
    job.apply(log_df, 0)
    seen_df = job.seen_before(log_df.filter("response_id IN (1, 5)"), 1)
    assert {Path(file).parent.name for file in seen_df.inputFiles()} == {
        "day=2025-03-01",
        "day=2025-03-05",
    }


def test_small_upserts_do_not_shuffle_or_rewrite_order_table(spark, tmp_path):
    history_df = feed(
        spark, "sale_orders", [{"order_id": i, "amount": "1"} for i in range(5000)]
    )
    current = CurrentOrders(spark, str(tmp_path), pending_loads=1)
    current.upsert(history_df)
    for order_id in range(3):
        current.upsert(
            history_df.filter(F.col("order_id") == order_id).withColumn(
                "row_id", F.col("row_id") + 9000
            )
        )
    assert (
        len(list(tmp_path.glob("*-snapshot-*"))) == 1
        and len(current.table.superseded()) == 2
    )
    assert collect_rows(
        current.read().agg(F.count("*"), F.count_if(F.col("row_id") >= 9000))
    ) == [(5000, 3)]

    merge_row_counts = []
    replace(
        current.table, merge=lambda df: merge_row_counts.append(df.count()) or df
    ).read()
    assert merge_row_counts == [6]


def test_failed_commit_leaves_table_readable(spark, tmp_path):
    table = RollingTable(
        spark, str(tmp_path / "odd [name]"), "key string, n bigint", merge_by_sum("key")
    )
    batch = create_local_dataframe(
        spark, [("a", 1), (None, 2)], table.schema
    ).repartition(2)
    assert table.read().isEmpty()
    table.commit(batch, 0)
    with pytest.raises(Exception, match="stopped by the test"):
        table.commit(
            batch.withColumn("n", F.raise_error("stopped by the test").cast("bigint")),
            1,
        )
    assert_same_rows(table.read(), [("a", 1), (None, 2)])
    for version in (1, 1, 0):
        table.commit(batch, version)
    assert_same_rows(table.read(), [("a", 2), (None, 4)])
    assert len(table.superseded()) == 1


@pytest.mark.parametrize("pending_loads", [0, 2])
def test_upsert_keeps_latest_version_regardless_of_load_order(
    spark, tmp_path, pending_loads
):
    sale = {"order_date": "2025-01-02", "region": "old", "amount": "10"}
    rows = [sale | {"order_id": 1}, sale | {"order_id": 2}, sale, sale]
    rows += [
        sale | {"order_id": 1, "region": "new"},
        sale | {"order_id": 2, "amount": None},
    ]
    orders_df = feed(spark, "sale_orders", rows)
    for load_filter in (
        "row_id > 4",
        "row_id <= 4",
        "row_id <= 4",
        "row_id < 0",
        "row_id = 1",
    ):
        CurrentOrders(spark, str(tmp_path), pending_loads).upsert(
            orders_df.filter(load_filter)
        )
    current = CurrentOrders(spark, str(tmp_path), pending_loads)
    assert_same_rows(current.read(), collect_rows(orders_df.filter("row_id > 2")))
    assert_same_rows(
        current.monthly_totals(),
        [("2025-01", "old", 2, 20.0), ("2025-01", "new", 1, 10.0)],
    )
