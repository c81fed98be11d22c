"""Pack tokenized documents into training sequences using bulk-synchronous best-fit bin packing.

Each round range-sorts the pending chunks and the gaps (free space in open sequences) by descending size. Assignment is
then bracket matching: a gap opens a bracket and a chunk closes one, so each chunk gets the smallest gap that fits it
and that no earlier chunk has taken. Matching brackets have the same depth, so each task sweeps its partition from a
starting depth given by a prefix sum, and a shuffle by depth pairs them up. Gaps are then updated for the next round.
"""

from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import DataError, ParameterError
from tallyhouse.frames import (
    checkpoint,
    checkpoint_with_metrics,
    create_local_dataframe,
    union_by_name,
    materialize_as_parquet,
)
from tallyhouse.joins import Lookup
from tallyhouse.llm.bpe import ID_TYPE, token_count
from tallyhouse.llm.corpus import unpack_doc_struct, as_doc_struct

CAPACITY = 2048

# Chunks that fit into a sequence more than this many times are small enough to be packed in larger batches.
_FEW_SEATS = 4


def split_into_chunks(
    encoded: DataFrame, capacity: int = CAPACITY, separator: int = 0
) -> DataFrame:
    """Append ``separator`` to each document's ``ids`` and split only those that then exceed ``capacity``.

    Returns one row per chunk: ``doc_id, piece, start, length, ids``. All chunks but a document's first are full. Null
    or empty ids give one chunk containing only the separator. Null and duplicate ``doc_id`` values pass through.
    """
    if capacity < 1:
        raise ParameterError(f"a sequence must have room for a token, got {capacity}")
    terminated_ids = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(np.array(separator, ID_TYPE).tobytes())
    )
    last_index = token_count(F.col("ids")) - 1
    chunk_index = F.col("piece")
    length = F.when(chunk_index == 0, last_index % capacity + 1).otherwise(capacity)
    start = last_index % capacity + 1 + chunk_index.cast("bigint") * capacity - length
    ids = F.substring(
        "ids",
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    return (
        encoded.select("doc_id", terminated_ids.alias("ids"))
        .withColumn(
            "piece",
            F.explode(F.sequence(F.lit(0), F.floor(last_index / capacity).cast("int"))),
        )
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            length.alias("length"),
            ids.alias("ids"),
        )
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset``, with at most ``capacity`` tokens per sequence.

    The number of sequences depends only on the lengths. Duplicate rows are separate chunks, and empty input gives an
    empty result. Other columns are preserved unless they share a name with the two new ones. Raises ``DataError`` if
    a ``length`` is null or outside 1 to ``capacity``.
    """
    size = F.col("size")
    row_id = F.monotonically_increasing_id().alias("id")
    length = F.col("length").cast("bigint").alias("size")
    # Materialize as Parquet so that column pruning keeps the rounds from reading the chunks' tokens.
    indexed = materialize_as_parquet(
        chunks.select(row_id, length, as_doc_struct(chunks))
    )
    metrics = indexed.agg(
        F.coalesce(F.max("id"), F.lit(0)).alias("last_id"),
        (F.count("*") - F.count_if(size.between(1, capacity))).alias("unfit"),
        F.min(F.when(2 * size <= capacity, size)).alias("smallest"),
    ).first()
    if metrics["unfit"]:
        raise DataError(
            f"{metrics['unfit']} pieces have no length from 1 to {capacity}"
        )

    # No two chunks larger than half the capacity fit together, so each gets its own sequence up front.
    matched = indexed.select(
        "id", "size", F.when(2 * size > capacity, F.col("id")).alias("sequence_id")
    )
    free_space = matched.filter("sequence_id IS NOT NULL").select(
        "id", F.lit(capacity).alias("size")
    )
    rounds = [matched]
    min_size = metrics["smallest"]
    next_id = metrics["last_id"] + 1
    while min_size is not None:
        ordered = _sort_for_sweep(matched, free_space, min_size)
        assignments, num_opened = _sweep(ordered, capacity, next_id)
        matched, metrics = checkpoint_with_metrics(
            assignments, smallest=F.min(F.when(F.isnull("sequence_id"), size))
        )
        new_sequences = chunks.sparkSession.range(
            next_id, next_id + num_opened
        ).withColumn("size", F.lit(capacity))
        free_space = ordered.filter("is_gap").select("id", "size").union(new_sequences)
        rounds = [*rounds, matched]
        min_size = metrics["smallest"]
        next_id = next_id + num_opened

    end_offset = F.sum(size).over(
        Window.partitionBy("sequence_id").orderBy(size.desc(), "id")
    )
    offsets = (
        union_by_name(rounds)
        .filter("sequence_id IS NOT NULL")
        .select("id", "sequence_id", (end_offset - size).alias("offset"))
    )
    joined = Lookup.of(offsets).join_onto(indexed, ["id"])
    return unpack_doc_struct(
        joined, chunks.columns, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    ).alias("ids")
    grouped = packed.groupBy("sequence_id").agg(chunks)
    return grouped.select(
        "sequence_id",
        ids,
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.offset AS offsets"),
    )


class _Run(NamedTuple):
    """A run of same-size gaps or chunks in one partition. There are at most 2 * capacity more runs than partitions."""

    first_serial: int
    part: int
    size: int
    is_gap: bool
    rows: int


def _sort_for_sweep(
    matched: DataFrame, free_space: DataFrame, min_size: int
) -> DataFrame:
    """Return the pending chunks and the remaining gaps of at least ``min_size``, sorted in sweep order."""
    used_space = matched.filter("sequence_id IS NOT NULL").selectExpr(
        "sequence_id AS id", "-size AS size"
    )
    gaps = (
        free_space.union(used_space)
        .groupBy("id")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    pending = matched.filter("sequence_id IS NULL").selectExpr(
        "id", "size", "false AS is_gap"
    )
    ordered = pending.union(gaps.withColumn("is_gap", F.lit(True))).orderBy(
        F.desc("size"), F.desc("is_gap"), "id"
    )
    return checkpoint(
        ordered.selectExpr(
            "*", "spark_partition_id() part", "monotonically_increasing_id() serial"
        )
    )


def _sweep(ordered: DataFrame, capacity: int, next_id: int) -> tuple[DataFrame, int]:
    """Return each chunk's ``sequence_id`` (null if pending) and the number of sequences opened from ``next_id`` on."""
    run_key = ["part", "size", "is_gap"]
    summary = ordered.groupBy(run_key).agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("rows")
    )
    runs = sorted(_Run(**row.asDict()) for row in summary.collect())

    # A gap that fits the largest chunk several times opens that many brackets.
    max_size = max(run.size for run in runs if not run.is_gap)
    steps = [max(run.size // max_size, 1) if run.is_gap else -1 for run in runs]
    depths = list(
        accumulate((step * run.rows for step, run in zip(steps, runs)), initial=0)
    )
    suffix_mins = list(accumulate(reversed(depths[1:]), min))[::-1]
    run_states = create_local_dataframe(
        ordered.sparkSession,
        [(*run, *state) for run, *state in zip(runs, steps, depths, suffix_mins)],
        "first_serial long, part int, size long, is_gap boolean, rows long, step long, depth long, low long",
    )

    depth_before = F.col("depth") + (F.col("serial") - F.col("first_serial")) * F.col(
        "step"
    )
    depth_after = depth_before + F.col("step")
    # Skip brackets that no chunk will close.
    gap_levels = F.when(
        depth_after > F.col("low"),
        F.sequence(F.greatest(depth_before, "low") + 1, depth_after),
    )
    levels = F.when(F.col("is_gap"), gap_levels).otherwise(F.array(depth_before))
    with_levels = ordered.join(F.broadcast(run_states), run_key).withColumn(
        "level", F.explode(levels)
    )

    # A level holds at most two rows per size. Unmatched chunks come first on levels 0, -1, -2 and so on.
    num_opened, num_slots = _plan_new_sequences(runs, depths, capacity)
    gap_id = F.lag("id").over(Window.partitionBy("level").orderBy("serial"))
    new_sequence_id = F.when(
        -F.col("level") < num_opened * num_slots,
        next_id + F.expr(f"-level DIV {num_slots}"),
    )
    matched = with_levels.withColumn("sequence_id", F.coalesce(gap_id, new_sequence_id))
    return matched.filter("NOT is_gap").select("id", "size", "sequence_id"), num_opened


def _plan_new_sequences(
    runs: list[_Run], depths: list[int], capacity: int
) -> tuple[int, int]:
    """Return the number of sequences to open for unmatched chunks, and how many chunks each takes this round.

    As in sequential best fit, all chunks that fit a sequence as many times as the largest one get a slot. Each round
    thus completes a size class, so the number of rounds is bounded regardless of the chunk count; text needs six to
    eight. For small chunks, the space by which they are certain to exceed the usable gaps is also allocated up front.
    """
    prefix_mins = list(accumulate(depths, min))
    unmatched = [
        (run.size, before - after)
        for run, before, after in zip(runs, prefix_mins, prefix_mins[1:])
        if after < before
    ]
    if not unmatched:
        return 0, 1
    num_slots = capacity // unmatched[0][0]
    num_in_class = sum(
        count for size, count in unmatched if capacity // size == num_slots
    )
    excess = max(
        accumulate(run.size * (-run.rows if run.is_gap else run.rows) for run in runs)
    )
    return (
        max(
            -(-num_in_class // num_slots),
            -(-excess // capacity) if num_slots > _FEW_SEATS else 0,
        ),
        num_slots,
    )
