"""Tests that LSH nearest neighbour search has high recall against brute force and returns exact distances."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.frames import create_local_dataframe
from tallyhouse.llm import neighbours, queries
from tallyhouse.llm.multiprobe import (
    LshHasher,
    LshConfig,
    LshIndex,
    calibrate_slot_width,
)
from tests.support import assert_same_rows, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(
    results: list[tuple], vectors: dict[int, np.ndarray], query_ids: list[int]
) -> float:
    assert len(results) == 10 * len(query_ids)
    hits = 0
    for query_id in query_ids:
        distances = {
            vec_id: np.linalg.norm(vectors[vec_id] - vectors[query_id])
            for vec_id in vectors
            if vec_id != query_id
        }
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        assert scores == pytest.approx([distances[vec_id] for vec_id in ids], rel=1e-12)
        hits += len(
            set(ids)
            & set(
                sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:10]
            )
        )
    return hits / len(results)


def test_recall_across_many_shards_with_one_third_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 500_000)
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 18_000)
    points = np.random.default_rng(1).normal(500, 30, (1500, 16))
    points[::3] = points[0]
    vectors_df = create_local_dataframe(
        spark, enumerate(points.tolist()), VECTORS_SCHEMA
    )
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    results_df = neighbours.nearest_neighbours(vectors_df, queries_df)
    recall = validate_and_compute_recall(
        collect_rows(results_df), dict(enumerate(points)), list(range(0, 1500, 50))
    )
    assert recall >= 0.9
    assert neighbours.recall(
        results_df, neighbours.exact_neighbours(vectors_df, queries_df)
    ) == pytest.approx(recall)


def test_probing_clustered_vectors_returns_few_candidates():
    rng = np.random.default_rng(2)
    config = LshConfig()
    points = np.repeat(rng.normal(size=(100, 32)), 20, axis=0) + rng.normal(
        0, 0.1, (2000, 32)
    )
    index = LshIndex(
        LshHasher(config, 32, calibrate_slot_width(config, 32, 1.0, 0.97)), points
    )
    candidates = [index.candidates(point) for point in points[::20]]
    assert (
        np.mean(
            [np.sum(rows // 20 == cluster) for cluster, rows in enumerate(candidates)]
        )
        > 19
    )
    assert np.mean([len(rows) for rows in candidates]) < 40


def test_falls_back_to_exact_search_only_when_no_shard_has_enough_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 100_000)
    recorded_queries = []
    original_search = neighbours._search

    def search_spy(vectors, queries_df, *args):
        recorded_queries.append(queries_df)
        return original_search(vectors, queries_df, *args)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    rng = np.random.default_rng(3)
    clusters = np.repeat(rng.normal(size=(40, 16)), 20, axis=0) + rng.normal(
        0, 0.05, (800, 16)
    )
    points = np.vstack([clusters, np.full(16, 50.0)])
    vectors_df = create_local_dataframe(
        spark, enumerate(points.tolist()), VECTORS_SCHEMA
    )
    results = collect_rows(
        neighbours.nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"))
    )
    assert (
        validate_and_compute_recall(
            results, dict(enumerate(points)), list(range(0, 801, 20))
        )
        >= 0.9
    )
    assert collect_rows(recorded_queries[-1].select("vec_id")) == [(800,)]


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (1, [1.0, 0.0]),
        (4, [1e6, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 0.1]),
        *((100 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)),
    ]
    vectors_df = create_local_dataframe(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "'x' AS dimension", "'x' AS shard", "'x' AS score"
    )
    results_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0")
    )
    assert_same_rows(
        results_df,
        [(0, 1, 1, 0.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 4, 999_999.0)],
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_local_dataframe(spark, [], VECTORS_SCHEMA)
    assert neighbours.nearest_neighbours(empty_df, empty_df).isEmpty()


def test_recall_on_stored_embeddings(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: np.array(row["embedding"]) for row in rows if row["embedding"]
    }
    results = collect_rows(queries.approximate_neighbours(spark, data_dir))
    assert (
        validate_and_compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )
