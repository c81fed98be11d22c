"""Substring deduplication: remove repeated passages from a corpus using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full block, its anchor.
Anchors are indexed and probed with the rolling hash at every word position in the corpus. Only an anchor that matches
at another position can be part of a repeat. Matched anchors are extended word by word in both directions, and duplicate
extensions are merged into maximal repeats. Extensions are matched by hash rather than pairwise, so the cost of a widely
shared passage is linear in its number of copies.

Texts are shuffled once into size-bounded buckets, which all three passes read.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ParameterError
from tallyhouse.frames import with_columns_once
from tallyhouse.llm.corpus import key_columns, join_document_results
from tallyhouse.llm.hashing import window_hashes, word_hashes
from tallyhouse.llm.key_exchange import (
    PACKET_SCHEMA,
    resolve_lookup_requests,
    build_lookup_requests,
    decode_duplicate_positions,
)
from tallyhouse.llm.texts import (
    WORD_PATTERN,
    TokenizedTexts,
    concat_ranges,
    run_starts,
    split_words,
)

WINDOW_WORDS = 35

# Target bytes of text per bucket, and bytes of text covered by each shard of the hash index.
BUCKET_BYTES = 2 << 20
SHARD_BYTES = 8 << 20

# Per-row overhead added to the text size, so that buckets of empty texts are also bounded.
_ROW_BYTES = 16

_ANCHOR_SEED = 1
_EXTENSION_SEEDS = (2, 3)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at another position in any document.

    Returns one row per document: ``doc_id, n_words, n_removed``, the maximal ``repeats`` as word ranges (end
    exclusive), and ``text`` with the remaining words joined by spaces. Repeats are detected on the original input, and
    all occurrences are removed. Sequences are treated as equal if their hashes match, comparing more than 96 bits.

    Null texts have no words. Duplicate rows count as repeats of each other, and null ids pass through. Other columns
    are dropped, and empty input gives empty output. Copies of a text are distributed across buckets by id. Rows with
    the same id and text that would overflow a bucket are replaced by one representative for matching. Task memory
    therefore scales with the bucket size or the longest text, whichever is larger.
    """
    if window < 1:
        raise ParameterError(f"a window has at least one word, got {window}")
    rows = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text", "false AS is_stand_in"
    )
    row_bytes = F.octet_length("text") + _ROW_BYTES
    key_stats = rows.groupBy(*key_columns()).agg(
        F.count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
    )
    is_skewed = (F.col("copies") > 1) & (F.col("bytes") > BUCKET_BYTES)
    size, n_skewed_keys = key_stats.agg(F.sum("bytes"), F.count_if(is_skewed)).first()
    if not n_skewed_keys:
        return _deduplicate_by_anchors(rows, window, size or 0)

    joined = join_document_results(rows, key_stats.filter(is_skewed))
    skewed_rows, regular_rows = (
        joined.filter(predicate("copies")).select("doc.*")
        for predicate in (F.isnotnull, F.isnull)
    )
    representatives = skewed_rows.distinct().withColumn("is_stand_in", F.lit(True))
    return _deduplicate_by_anchors(
        regular_rows.union(representatives), window, size
    ).unionByName(_deduplicate_exact_copies(skewed_rows, window))


def _deduplicate_exact_copies(rows: DataFrame, window: int) -> DataFrame:
    """Build results for known duplicate rows, removing all words from texts with at least ``window`` words."""
    n_words = F.size("words").cast("bigint")
    zero = F.lit(0).cast("bigint")
    has_window = n_words >= window
    full_span = F.struct(zero.alias("start"), n_words.alias("end"))
    return with_columns_once(
        rows, {"words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)}
    ).select(
        "doc_id",
        n_words.alias("n_words"),
        F.when(has_window, n_words).otherwise(zero).alias("n_removed"),
        F.when(has_window, F.array(full_span)).otherwise(F.array()).alias("repeats"),
        F.when(has_window, "").otherwise(F.concat_ws(" ", "words")).alias("text"),
    )


def _deduplicate_by_anchors(docs: DataFrame, window: int, size: int) -> DataFrame:
    """Remove repeats from ``docs`` totalling ``size`` bytes. ``is_stand_in`` rows are matched but not returned."""
    block_size = (window + 1) // 2
    # Every bucket sends a packet to every shard, so use only as many of each as the data size requires.
    n_buckets = size // BUCKET_BYTES + 1
    n_shards = size // SHARD_BYTES + 1

    def probe_anchors(rows: pa.Table) -> pa.Table:
        words = _sort_and_tokenize(rows)[1]
        positions = words.windows(block_size)
        is_anchor = (
            positions - np.repeat(words.firsts[:-1], words.counts)[positions]
        ) % block_size == 0
        hashes = window_hashes(
            word_hashes(words, _ANCHOR_SEED), positions, block_size, _ANCHOR_SEED
        )
        return build_lookup_requests(
            rows["bucket"][0].as_py(), n_shards, [hashes], positions, is_anchor
        )

    def extend_anchors(rows: pa.Table, anchor_hits: pa.Table) -> pa.Table:
        words = _sort_and_tokenize(rows)[1]
        anchors = decode_duplicate_positions(anchor_hits)
        next_text = np.searchsorted(words.firsts, anchors, side="right")
        min_starts = np.maximum(anchors - block_size + 1, words.firsts[next_text - 1])
        max_starts = np.minimum(anchors, words.firsts[next_text] - window)
        positions = concat_ranges(
            min_starts, np.maximum(max_starts - min_starts + 1, 0)
        )
        hashes = [
            window_hashes(word_hashes(words, seed), positions, window, seed)
            for seed in _EXTENSION_SEEDS
        ]
        return build_lookup_requests(
            rows["bucket"][0].as_py(),
            n_shards,
            hashes,
            positions,
            np.ones(len(positions), bool),
        )

    def remove_duplicate_windows(rows: pa.Table, window_hits: pa.Table) -> pa.Table:
        sorted_rows, words = _sort_and_tokenize(rows)
        result = _remove_windows(
            sorted_rows["doc_id"],
            words,
            decode_duplicate_positions(window_hits),
            window,
        )
        return result.filter(pc.invert(sorted_rows["is_stand_in"]))

    bucket = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_buckets))
        .cast("int")
        .alias("bucket")
    )
    buckets = docs.select(bucket, "*").groupBy("bucket")
    anchor_hits = resolve_lookup_requests(
        buckets.applyInArrow(probe_anchors, PACKET_SCHEMA), 1
    )
    window_hits = resolve_lookup_requests(
        buckets.cogroup(anchor_hits.groupBy("receiver")).applyInArrow(
            extend_anchors, PACKET_SCHEMA
        ),
        len(_EXTENSION_SEEDS),
    )
    return buckets.cogroup(window_hits.groupBy("receiver")).applyInArrow(
        remove_duplicate_windows, _RESULT_SCHEMA
    )


def _sort_and_tokenize(rows: pa.Table) -> tuple[pa.Table, TokenizedTexts]:
    """Sort and tokenize a bucket so word positions are stable across passes and retries, regardless of row order."""
    sorted_rows = rows.sort_by("text")
    return sorted_rows, split_words(sorted_rows["text"])


def _remove_windows(
    doc_ids: pa.ChunkedArray, words: TokenizedTexts, positions: np.ndarray, window: int
) -> pa.Table:
    coverage_deltas = np.bincount(positions, minlength=len(words.starts)) - np.bincount(
        positions + window, minlength=len(words.starts)
    )
    is_removed = np.cumsum(coverage_deltas)[:-1] > 0
    removed_positions = np.flatnonzero(is_removed)
    text_indices = np.searchsorted(words.firsts, removed_positions, side="right") - 1

    # Gaps and islands: within a repeat, position minus rank among removed words is constant, as is the text index.
    run_offsets = run_starts(
        removed_positions - np.arange(len(removed_positions)) + text_indices
    )
    starts = removed_positions[run_offsets] - words.firsts[text_indices[run_offsets]]
    repeats = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_offsets, append=len(removed_positions))],
        ["start", "end"],
    )
    repeat_offsets = np.searchsorted(
        text_indices[run_offsets], np.arange(len(doc_ids) + 1)
    ).astype(np.int32)

    word_sizes = np.diff(words.starts)
    retained_bytes = np.frombuffer(words.data, np.uint8)[
        np.repeat(~is_removed, word_sizes)
    ].tobytes()
    text_offsets = np.append(0, np.cumsum(word_sizes * ~is_removed))[words.firsts]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.counts,
            "n_removed": np.bincount(text_indices, minlength=len(doc_ids)),
            "repeats": pa.ListArray.from_arrays(repeat_offsets, repeats),
            "text": pa.array(
                [
                    retained_bytes[start:end][:-1]
                    for start, end in pairwise(text_offsets.tolist())
                ],
                pa.string(),
            ),
        }
    )
