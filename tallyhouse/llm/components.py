"""Connected components of a graph with bigint node ids, computed by iterative contraction."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import checkpoint_with_metrics, create_local_dataframe
from tallyhouse.joins import Lookup

EDGE_SCHEMA = "a bigint, b bigint"


def connected_components(edges: DataFrame) -> Lookup:
    """Return ``node, label`` for each node connected to another node. A component's label is one of its node ids.

    Each iteration relabels every node with the minimum of itself and its neighbours. Iterations alternate between
    ordering by id, which collapses stars in one step, and a new random order, which shrinks any graph by a constant
    factor (Bögeholz, Brand and Todor, 2020). High-degree nodes are aggregated map-side and salted in joins.
    """
    label_maps = []
    for iteration in count():
        distinct_edges = (
            edges.filter("a != b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        edges, metrics = checkpoint_with_metrics(
            distinct_edges.mapInArrow(_compute_star_edge_batches, EDGE_SCHEMA),
            n=F.count("*"),
        )
        if not metrics["n"]:
            break
        candidate_labels = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, label)"
        )
        sort_key = (
            F.xxhash64("label", F.lit(iteration)) if iteration % 2 else F.col("label")
        )
        label_maps.append(
            Lookup.of(
                candidate_labels.groupBy("node").agg(
                    F.min_by("label", sort_key).alias("label")
                )
            )
        )
        edges = _relabel_endpoint(
            _relabel_endpoint(edges, "a", label_maps[-1]), "b", label_maps[-1]
        )

    labels = (
        label_maps.pop()
        if label_maps
        else Lookup(
            create_local_dataframe(edges.sparkSession, [], "node long, label long"), 0
        )
    )
    for label_map in reversed(label_maps):
        labels = Lookup.of(
            _relabel_endpoint(label_map.table.toDF("a", "b"), "b", labels).toDF(
                "node", "label"
            )
        )
    return labels


def compute_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``(a, b)`` to a minimal set that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[leaves], nodes[roots[leaves]]


def _compute_star_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(compute_star_edges(batch["a"].to_numpy(), batch["b"].to_numpy())),
            ["a", "b"],
        )


def _relabel_endpoint(edges: DataFrame, endpoint_col: str, labels: Lookup) -> DataFrame:
    labelled = labels.join_onto(
        edges.withColumnRenamed(endpoint_col, "node"), ["node"], "left"
    )
    return labelled.withColumn(endpoint_col, F.coalesce("label", "node")).select(
        "a", "b"
    )
