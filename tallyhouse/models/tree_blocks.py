"""Batched tree ensemble traversal that avoids replicating each row per tree.

Rows are serialized into blocks and trees into tree groups (the ``grove`` column), both of bounded size. Each task
loads one block and streams the tree groups, so no data passes through the driver and only aggregates are shuffled
afterwards.

Training rows are clustered by feature values. Each block therefore reaches only a subset of the nodes, and in most
runs (short sequences of adjacent rows) every row follows the same decision path.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import cached, checkpoint, prevent_inlining
from tallyhouse.session import limit_arrow_batches

ROWS_PER_BLOCK = 250_000

# Target tree group size. Trees are never split, so a group holds at least one tree regardless of its size.
NODES_PER_GROVE = 250_000

# Adjacent training rows pre-aggregated into a run, which is processed as one row unless a threshold splits it.
ROWS_PER_RUN = 32

# Rows per traversal batch, small enough to keep the working arrays in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 16_384

Arrays = dict[str, np.ndarray]

# For indices known to be valid, wrap mode is faster than bounds checking.
_take = partial(np.ndarray.take, mode="wrap")


@dataclass(frozen=True)
class FeatureLayout:
    """Compact layout with one column per input: a numeric value, or a categorical's active one-hot index."""

    number_count: int
    text_sizes: tuple[int, ...]

    @property
    def names(self) -> list[str]:
        return [f"_x{i}" for i in range(self.number_count + len(self.text_sizes))]

    @property
    def numbers(self) -> list[str]:
        return self.names[: self.number_count]

    @property
    def texts(self) -> list[str]:
        return self.names[self.number_count :]

    @property
    def feature_columns(self) -> np.ndarray:
        """Mapping from each feature vector index to its column's index in ``names``."""
        return np.repeat(
            np.arange(len(self.names)), [1] * self.number_count + list(self.text_sizes)
        )

    def added_to(self, df: DataFrame) -> DataFrame:
        """Add the columns in ``names``, derived from the ``features`` array."""
        offsets = accumulate(self.text_sizes, initial=self.number_count)
        exprs = [f"features[{i}]" for i in range(self.number_count)]
        for offset, size in zip(offsets, self.text_sizes):
            exprs.append(
                f"{offset - 1} + array_position(slice(features, {offset + 1}, {size}), 1D)"
            )
        columns = {
            name: F.expr(f"float({expr})")
            for name, expr in zip(self.names, exprs, strict=True)
        }
        return prevent_inlining(df.withColumns(columns), self.names)


def pack_rows(rows: DataFrame) -> DataFrame:
    """Serialize ``rows`` into evenly sized blocks, with the same number of blocks per core."""
    with cached(rows):
        return _serialize_partitions(rows.repartition(_block_count(rows)), "block")


def pack_examples(examples: DataFrame, inputs: FeatureLayout) -> DataFrame:
    """Serialize distinct ``examples``, with target ``y`` and count ``n``, into blocks clustered by feature values."""
    sort_cols = [*inputs.texts, *inputs.numbers, "y"]
    sorted_df = examples.repartitionByRange(
        _block_count(examples), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return _serialize_partitions(
        sorted_df, "block", partial(_sort_into_tiles, inputs=inputs)
    )


def _block_count(rows: DataFrame) -> int:
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(rows.count() / num_cores / ROWS_PER_BLOCK))


def _sort_into_tiles(rows: pa.Table, inputs: FeatureLayout) -> pa.Table:
    """Sort progressively smaller tiles of presorted ``rows`` by each remaining numeric feature.

    This gives each run a narrow value range in every numeric feature.
    """
    num_runs = len(rows) / ROWS_PER_RUN
    num_numeric = inputs.number_count
    for num_sorted, col in enumerate(inputs.numbers[1:], start=1):
        tile_ids = np.arange(len(rows)) // (
            ROWS_PER_RUN * math.ceil(num_runs ** (1 - num_sorted / num_numeric))
        )
        rows = rows.take(
            np.lexsort(
                [*(rows[name].to_numpy() for name in (col, *inputs.texts)), tile_ids]
            )
        )
    return rows


def pack_trees(nodes: DataFrame, node_count: int, trees: int) -> DataFrame:
    """Serialize ``nodes`` into groups of consecutive trees."""
    num_groups = min(trees, node_count // NODES_PER_GROVE + 1)
    with_root_df = nodes.withColumn("root", F.expr("shiftright(node, depth)")).fillna(
        {"feature": 0}
    )
    partitioned_df = with_root_df.repartitionById(
        num_groups, F.expr(f"int((root - {trees}) * {num_groups} DIV {trees})")
    )
    return _serialize_partitions(
        partitioned_df.sortWithinPartitions("root", "node"), "grove"
    )


def node_sums(
    blocks: DataFrame, tree_groups: DataFrame, inputs: FeatureLayout, depth: int
) -> DataFrame:
    """Compute row count ``n``, ``y_sum`` and min/max values per block, ``node`` at ``depth`` and category combination.

    ``<feature>_n`` and ``<feature>_sum`` are the count and target sum of the rows whose numeric feature is at or
    below the node's ``<feature>_cut``.
    """
    keys = {"node": "bigint", **dict.fromkeys(inputs.texts, "float")}
    agg_fields = {
        "n bigint": "sum",
        **{f"y_{agg} double": agg for agg in ("sum", "min", "max")},
    }
    for x in inputs.numbers:
        agg_fields |= {
            f"{x}_min float": "min",
            f"{x}_max float": "max",
            f"{x}_n bigint": "sum",
            f"{x}_sum double": "sum",
        }
    aggs = {field.split()[0]: agg for field, agg in agg_fields.items()}

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows, trees in _iter_blocks_with_trees(batches):
            for stats in _partial_stats_at_depth(depth, rows, trees, inputs):
                for x in inputs.numbers:
                    is_left = stats[f"{x}_max"] <= stats[f"{x}_cut"]
                    stats |= {
                        f"{x}_n": is_left * stats["n"],
                        f"{x}_sum": is_left * stats["y_sum"],
                    }
                aggregated = (
                    pa.table(stats)
                    .group_by(list(keys), use_threads=False)
                    .aggregate(list(aggs.items()))
                )
                yield from aggregated.rename_columns([*keys, *aggs]).to_batches()

    return _cross_join_tree_groups(blocks, tree_groups).mapInArrow(
        aggregate_batches, ", ".join([*map(" ".join, keys.items()), *agg_fields])
    )


def predict_leaves(
    blocks: DataFrame, tree_groups: DataFrame, inputs: FeatureLayout
) -> DataFrame:
    """Return the predicted ``leaf`` and its ``value`` for each row and tree."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, tree, leaf_indices in _traverse_trees(batches, inputs):
            yield pa.record_batch(
                {
                    **rows,
                    "leaf": tree["node"][leaf_indices],
                    "value": tree["value"][leaf_indices],
                }
            )

    return _cross_join_tree_groups(blocks, tree_groups).mapInArrow(
        predict_batches, f"{_fields(inputs)}, leaf bigint, value double"
    )


def sum_leaf_values(
    blocks: DataFrame, tree_groups: DataFrame, inputs: FeatureLayout
) -> DataFrame:
    """Return the ``total`` of each row's leaf values (see ``predict_leaves``).

    Each task pre-aggregates over the trees it processes. Rows must be distinct.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, traversals in groupby(_traverse_trees(batches, inputs), itemgetter(0)):
            total = 0.0
            for _, rows, tree, leaf_indices in traversals:
                total += tree["value"][leaf_indices]
            yield pa.record_batch({**rows, "total": total})

    totals_df = _cross_join_tree_groups(blocks, tree_groups).mapInArrow(
        sum_batches, f"{_fields(inputs)}, total double"
    )
    return totals_df.groupBy(*inputs.names).agg(F.sum("total").alias("total"))


def _fields(inputs: FeatureLayout) -> str:
    return ", ".join(f"{name} float" for name in inputs.names)


def _serialize_partitions(
    df: DataFrame,
    name: str,
    reorder: Callable[[pa.Table], pa.Table] = lambda table: table,
) -> DataFrame:
    """Checkpoint each partition as one row: its partition ID in ``<name>_no`` and an Arrow IPC stream in ``name``.

    Spark passes binary values to Python as is, whereas it would convert arrays element by element for every
    joined pair.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            table = reorder(pa.Table.from_batches(buffered)).combine_chunks()
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, table.schema) as writer:
                writer.write_table(table)
            yield pa.record_batch({name: [stream.getvalue().to_pybytes()]})

    serialized_df = df.mapInArrow(serialize_partition, f"{name} binary")
    return checkpoint(serialized_df.withColumn(f"{name}_no", F.spark_partition_id()))


def _cross_join_tree_groups(blocks: DataFrame, tree_groups: DataFrame) -> DataFrame:
    """Cross join blocks with tree groups, using one task per block. There are never more groups than trees."""
    limit_arrow_batches(blocks.sparkSession)
    return tree_groups.coalesce(1).crossJoin(blocks.hint("shuffle_replicate_nl"))


def _iter_blocks_with_trees(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Arrays, Iterator[Arrays]]]:
    """Yield each block's ID, its rows, and an iterator over the trees joined to it."""
    pairs = chain.from_iterable(
        zip(batch["block_no"].to_pylist(), batch["block"], batch["grove"])
        for batch in batches
    )
    for block_id, block_pairs in groupby(pairs, itemgetter(0)):
        _, block, first_group = next(block_pairs)
        tree_groups = chain([first_group], map(itemgetter(2), block_pairs))
        yield block_id, _deserialize_arrays(block), chain.from_iterable(
            map(_iter_trees, tree_groups)
        )


def _iter_trees(grove: pa.BinaryScalar) -> Iterator[Arrays]:
    nodes = _deserialize_arrays(grove)
    for start, end in pairwise([*np.flatnonzero(nodes["depth"] == 0), None]):
        yield {name: column[start:end] for name, column in nodes.items()}


def _deserialize_arrays(payload: pa.BinaryScalar) -> Arrays:
    table = pa.ipc.open_stream(payload.as_buffer()).read_all()
    return {name: table[name].to_numpy() for name in table.column_names}


def _traverse_trees(
    batches: Iterator[pa.RecordBatch], inputs: FeatureLayout
) -> Iterator[tuple[int, Arrays, Arrays, np.ndarray]]:
    """For each block and tree, yield the block ID, the rows, the tree's nodes and each row's leaf index."""
    for block_id, rows, trees in _iter_blocks_with_trees(batches):
        features = np.column_stack([rows[name] for name in inputs.names])
        for tree in trees:
            yield block_id, rows, tree, _build_tree_traverser(tree, inputs)(features)


def _partial_stats_at_depth(
    depth: int, rows: Arrays, trees: Iterator[Arrays], inputs: FeatureLayout
) -> Iterator[Arrays]:
    """Yield per-tree statistics for the intact runs and individual rows that reach a ``node`` at ``depth``.

    The output includes the node's cut points. If a run's minimum and maximum values follow the same decision path,
    so does every row between them. All other runs are traversed row by row.
    """
    row_count = len(rows["y"])
    stats = _compute_row_and_run_stats(rows, inputs)
    features, run_mins = np.split(
        np.column_stack([stats[f"{x}_min"] for x in inputs.names]), [row_count]
    )
    run_maxes = np.column_stack([stats[f"{x}_max"][row_count:] for x in inputs.names])
    is_bounded = (run_mins <= run_maxes).all(axis=1) & (run_mins == run_maxes)[
        :, inputs.number_count :
    ].all(axis=1)
    for tree in trees:
        traverse, cut_cols = _build_tree_traverser(tree, inputs), [
            f"{x}_cut" for x in inputs.numbers
        ]
        run_leaves = traverse(run_mins)
        is_intact = is_bounded & (run_leaves == traverse(run_maxes))
        for low, high, cut in zip(
            run_mins.T, run_maxes.T, (tree[name][run_leaves] for name in cut_cols)
        ):
            is_intact &= (low <= cut) == (high <= cut)
        fallback_rows = np.flatnonzero(np.repeat(~is_intact, ROWS_PER_RUN)[:row_count])
        leaves = np.concatenate(
            [traverse(_take(features, fallback_rows, axis=0)), run_leaves[is_intact]]
        )
        at_depth = _take(tree["depth"], leaves) == depth
        stat_indices, leaves = (
            np.concatenate([fallback_rows, row_count + np.flatnonzero(is_intact)])[
                at_depth
            ],
            leaves[at_depth],
        )
        partial_stats = {
            name: _take(column, stat_indices) for name, column in stats.items()
        }
        partial_stats |= {x: partial_stats[f"{x}_min"] for x in inputs.texts}
        yield partial_stats | {
            name: _take(tree[name], leaves) for name in ("node", *cut_cols)
        }


def _compute_row_and_run_stats(rows: Arrays, inputs: FeatureLayout) -> Arrays:
    """Compute ``n``, ``y_sum`` and each column's min/max. Each array holds per-row entries, then per-run entries."""
    aggs = {"n": (rows["n"], np.add), "y_sum": (rows["n"] * rows["y"], np.add)}
    for x in ("y", *inputs.names):
        aggs |= {f"{x}_min": (rows[x], np.minimum), f"{x}_max": (rows[x], np.maximum)}
    run_starts = np.arange(0, len(rows["y"]), ROWS_PER_RUN)
    return {
        name: np.concatenate([values, op.reduceat(values, run_starts)])
        for name, (values, op) in aggs.items()
    }


def _build_tree_traverser(
    tree: Arrays, inputs: FeatureLayout
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps each feature row to the index in ``tree`` of the last node it reaches.

    Every split is evaluated as a range check: a match goes left for numeric features and right for categorical
    ones. If the selected child does not exist, the row stays at its current node.
    """
    node_ids, feature = tree["node"], tree["feature"]
    split_cols = inputs.feature_columns[feature]
    is_numeric = feature < inputs.number_count
    low = np.where(is_numeric, -np.inf, feature).astype(np.float32)
    high = np.where(is_numeric, tree["threshold"], feature).astype(np.float32)
    child_ids = np.column_stack(
        [2 * node_ids + is_numeric, 2 * node_ids + ~is_numeric]
    ).ravel()
    child_idx = np.searchsorted(node_ids, child_ids)
    next_idx = np.where(
        node_ids.take(child_idx, mode="clip") == child_ids,
        child_idx,
        np.arange(len(child_ids)) // 2,
    )

    def traverse(features: np.ndarray) -> np.ndarray:
        leaf_indices = np.empty(len(features), np.intp)
        for start in range(0, len(features), _TRAVERSAL_BATCH_SIZE):
            batch = features[start : start + _TRAVERSAL_BATCH_SIZE]
            row_offsets = np.arange(0, batch.size, batch.shape[1])
            idx = np.zeros(len(batch), np.intp)
            for _ in range(tree["depth"][-1]):
                value = _take(batch, row_offsets + _take(split_cols, idx))
                idx = _take(
                    next_idx,
                    idx
                    + idx
                    + ((_take(low, idx) <= value) & (value <= _take(high, idx))),
                )
            leaf_indices[start : start + _TRAVERSAL_BATCH_SIZE] = idx
        return leaf_indices

    return traverse
