"""Duplicate candidate detection with two Bloom filters: hashes seen at least once, and at least twice.

Both filters are arrays of 64-bit words, and a hash sets one bit in each 16-bit segment of a single word. The filters
grow with the input, so no task holds them in full: each keeps only the words it updates, which are merged per shard.
"""

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.joins import Lookup
from tallyhouse.llm.corpus import shuffle_partitions
from tallyhouse.llm.texts import run_starts

# Sixteen bits per hash keeps the false positive rate below 1%.
HASHES_PER_WORD = 4

_MAX_WORDS_PER_SHARD = 1 << 20
_HASH_BIT_OFFSETS = (0, 16, 32, 48)


def find_duplicate_candidates(rows: DataFrame) -> DataFrame:
    """Return all rows with a duplicate non-null 64-bit ``hash``, plus false positives. Scans ``rows`` three times."""
    n_words = rows.count() // HASHES_PER_WORD + 1
    n_shards = max(
        4 * shuffle_partitions(rows.sparkSession), -(-n_words // _MAX_WORDS_PER_SHARD)
    )

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, n_words // n_shards + 1), np.int64)
        for batch in batches:
            word_indices, batch_once, batch_twice = _merge_filter_words(batch)
            local_indices = word_indices // n_shards
            shard = word_indices[0] % n_shards
            twice[local_indices] |= batch_twice | (once[local_indices] & batch_once)
            once[local_indices] |= batch_once
        # A word with an all-zero 16-bit segment cannot match any hash.
        matchable = np.flatnonzero(twice.view(np.uint16).reshape(-1, 4).all(axis=1))
        yield pa.record_batch(
            {"word": matchable * n_shards + shard, "twice": twice[matchable]}
        )

    bit_masks = (
        F.expr(f"shiftleft(1L, {offset} + int(shiftright(hash, {offset // 4}) & 15))")
        for offset in _HASH_BIT_OFFSETS
    )
    probes = rows.withColumns(
        {
            "word": F.shiftrightunsigned("hash", 16) % n_words,
            "bits": reduce(operator.add, bit_masks),
        }
    )
    seen_twice = (
        probes.selectExpr("word", "bits AS once", "0L AS twice")
        .mapInArrow(_build_partial_filters, "word bigint, once bigint, twice bigint")
        .groupBy(F.col("word") % n_shards)
        .applyInArrow(merge_shard, "word bigint, twice bigint")
    )
    return (
        Lookup.of(seen_twice)
        .join_onto(probes, ["word"])
        .filter("twice & bits = bits")
        .select(*rows.columns)
    )


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(list(_merge_filter_words(batch)), batch.schema.names)


def _merge_filter_words(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge rows by ``word``. A ``twice`` bit is set if any row sets it or two rows set that bit in ``once``."""
    order = np.argsort(batch["word"].to_numpy())
    word_indices, once, twice = (
        batch[name].to_numpy()[order] for name in ("word", "once", "twice")
    )
    group_starts = run_starts(word_indices)
    prefix_or, stride = once.copy(), 1
    while (same_word := word_indices[stride:] == word_indices[:-stride]).any():
        prefix_or[stride:] |= prefix_or[:-stride] * same_word
        stride *= 2
    twice[1:] |= once[1:] & (prefix_or[:-1] * (word_indices[1:] == word_indices[:-1]))
    return (
        word_indices[group_starts],
        np.bitwise_or.reduceat(once, group_starts),
        np.bitwise_or.reduceat(twice, group_starts),
    )
