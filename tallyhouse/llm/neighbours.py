"""Approximate nearest neighbour search by Euclidean distance, using multiprobe LSH with exact reranking.

Vectors are hash-partitioned by id into shards of bounded size, each with its own hash tables, so a hot bucket is spread
across all shards. Query blocks are replicated to every shard, and each shard emits only its local top k per query.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import ParameterError
from tallyhouse.frames import checkpoint_with_metrics, materialize_as_parquet
from tallyhouse.llm.multiprobe import (
    LshHasher,
    LshConfig,
    LshIndex,
    calibrate_slot_width,
)

NEIGHBOURS = 10
SUCCESS_PROBABILITY = 0.95
SAMPLE_QUERIES = 32

# Per-task memory budgets for vectors and queries, independent of their dimension.
SHARD_BYTES = 32 << 20
BLOCK_BYTES = 128 << 20

# Per-row overhead beyond the embedding: a vector's hash table entries, or a query's results.
_ROW_BYTES = 1024

# Shards are made smaller to give every core one, but not below this size.
_MIN_SHARD_BYTES = 1 << 20

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a shard's vectors and returns a function that maps a query to its candidate row indices.
IndexBuilder = Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    config: LshConfig = LshConfig(),
    success_prob: float = SUCCESS_PROBABILITY,
    sample_size: int = SAMPLE_QUERIES,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id, rank, vec_id, score``, scored by exact distance.

    Both inputs need ``vec_id`` and ``embedding``, and every row is indexed. The slot width is calibrated by exact
    search on ``sample_size`` queries, so that for 90% of them even the k-th neighbour would be found with probability
    ``success_prob``. A query whose probes yield fewer than ``k`` rows in total falls back to exact search.

    A query never matches its own id, and ties go to the smaller id. A row is dropped if its id is null, or its vector
    is null, zero or has a null or non-finite component. Ids are deduplicated by keeping the minimum vector. Vectors of
    different dimensions are never neighbours. Other columns are dropped, and empty input gives an empty result.
    """
    if not 0 < success_prob < 1:
        raise ParameterError(
            f"the probability of success must lie between 0 and 1, got {success_prob}"
        )
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    sample = materialize_as_parquet(
        queries.orderBy(F.xxhash64("vec_id")).limit(sample_size)
    )
    radii = (
        _search(vectors, sample, k, _build_brute_force_index)
        .groupBy("query_id")
        .agg(F.max("score").alias("reach"))
    )
    radius = radii.filter("reach > 0").agg(F.percentile("reach", 0.9)).first()[0] or 1.0
    width = calibrate_slot_width(
        config, sample.agg(F.max("dimension")).first()[0] or 1, radius, success_prob
    )

    def build_lsh_index(shard: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        return LshIndex(LshHasher(config, shard.shape[1], width), shard).candidates

    results = materialize_as_parquet(_search(vectors, queries, k, build_lsh_index))
    complete = results.filter(F.col("rank") == k).select("query_id")
    incomplete, metrics = checkpoint_with_metrics(
        queries.join(complete.toDF("vec_id"), "vec_id", "anti"), n=F.count("*")
    )
    if not metrics["n"]:
        return results
    return results.join(complete, "query_id", "semi").union(
        _search(vectors, incomplete, k, _build_brute_force_index)
    )


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Run the brute-force equivalent of ``nearest_neighbours``, giving the ground truth for ``recall``."""
    return _search(
        _prepare_vectors(vectors),
        _prepare_vectors(queries),
        k,
        _build_brute_force_index,
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or None if ``exact`` is empty."""
    joined = exact.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(F.try_divide(F.count("hit"), F.count("*"))).first()[0]


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = rows.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduped = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return materialize_as_parquet(deduped.withColumn("dimension", F.size("embedding")))


def _build_brute_force_index(shard: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    return lambda query: np.arange(len(shard))


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, index: IndexBuilder
) -> DataFrame:
    if k < 1:
        raise ParameterError(f"ask for at least one neighbour, got {k}")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOUR_SCHEMA.empty_table()
        (ids, points), (query_ids, query_points) = _to_numpy_arrays(
            shard
        ), _to_numpy_arrays(block)
        get_candidates, nearest = index(points), []
        for query_id, query in zip(query_ids, query_points):
            candidates = get_candidates(query)
            nearest.append(
                _rerank_candidates(
                    points, candidates[ids[candidates] != query_id], query, k
                )
            )
        rows, scores = zip(*nearest)
        result_query_ids = np.repeat(query_ids, [len(indices) for indices in rows])
        return pa.table(
            [result_query_ids, ids[np.concatenate(rows)], np.concatenate(scores)],
            schema=_NEIGHBOUR_SCHEMA,
        )

    size_bytes = _estimate_memory_bytes(vectors)
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        size_bytes // SHARD_BYTES + 1, min(size_bytes // _MIN_SHARD_BYTES, num_cores)
    )
    counts = {
        "shard": num_shards,
        "block": _estimate_memory_bytes(queries) // BLOCK_BYTES + 1,
    }

    def partition_and_replicate(rows: DataFrame, partition_col: str, replica_col: str):
        assigned = rows.withColumn(
            partition_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(counts[partition_col])).cast("int"),
        )
        replicated = assigned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(counts[replica_col] - 1)))
        )
        return replicated.groupBy("dimension", "shard", "block")

    cogrouped = partition_and_replicate(vectors, "shard", "block").cogroup(
        partition_and_replicate(queries, "block", "shard")
    )
    shard_top_k = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _estimate_memory_bytes(rows: DataFrame) -> int:
    return (
        rows.agg(
            F.sum(F.col("dimension") * np.float64().itemsize + _ROW_BYTES)
        ).first()[0]
        or 0
    )


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ordered = rows.sort_by("vec_id")
    values = ordered["embedding"].combine_chunks().flatten().to_numpy()
    return ordered["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        len(rows), -1
    )


def _rerank_candidates(
    points: np.ndarray, rows: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest of ``rows`` (ascending indices) and their distances. Ties keep their input order."""
    differences = points[rows]
    differences -= query
    distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
    shortlist = (
        np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
        if len(rows) > k
        else np.arange(len(rows))
    )
    top_k = shortlist[np.argsort(distances[shortlist], kind="stable")[:k]]
    return rows[top_k], distances[top_k]
