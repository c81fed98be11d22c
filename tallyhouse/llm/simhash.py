"""SimHash near-duplicate detection: documents match if their 64-bit fingerprints have a small Hamming distance.

The search has no false negatives. Close fingerprints agree on several bit segments, so they share a bucket in at least
one of a few hash tables (Manku, Jain and Das Sarma, 2007). Within a bucket they are compared using bit planes.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat
from operator import getitem

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ParameterError
from tallyhouse.frames import checkpoint_with_metrics, materialize_as_parquet
from tallyhouse.joins import Lookup
from tallyhouse.llm.bit_slices import MAX_RADIUS, find_close_pairs
from tallyhouse.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    key_columns,
    map_texts,
    join_document_results,
)
from tallyhouse.llm.texts import LOWERCASE_TABLE, concat_ranges, run_starts, split_words

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42

# Hash tables are added until buckets of unrelated fingerprints shrink to about this size.
TARGET_BUCKET_SIZE = 256

# To limit skew, larger buckets are split into tiles of about this size. Each pair of tiles is compared in its own cell.
TILE_SIZE = 4096

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a bigint: the bits set in more than half of the XXH64 hashes of the text's word shingles.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and a null or blank text gives 0.
    """
    if shingle_words < 1:
        raise ParameterError(f"a shingle has at least one word, got {shingle_words}")
    return map_texts(
        lambda chunks: (
            _compute_fingerprints(texts, shingle_words) for texts in chunks
        ),
        "bigint",
        text,
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, text_hash, fingerprint, component_id, is_first`` per document.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. ``component_id`` is the smallest id
    in the connected component, and ``is_first`` marks the document with that id. Null ids sort last, and duplicate rows
    get identical results. Null and blank texts are matched like any other. Other columns are dropped, and empty input
    gives empty output.
    """
    fingerprints = materialize_as_parquet(
        docs.select(
            *key_columns(), fingerprint(F.col("text"), shingle_words).alias("node")
        )
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints.select("node"), radius)
    )
    labelled = components.join_onto(fingerprints, ["node"], "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_last"), *DOCUMENT_KEY)
    component_stats = labelled.groupBy("label").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    first_key = F.coalesce("first", sort_key)
    joined = Lookup.of(component_stats.filter("n > 1").drop("n")).join_onto(
        labelled, ["label"], "left"
    )
    return joined.select(
        *DOCUMENT_KEY,
        F.col("node").alias("fingerprint"),
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep only the first row of each ``near_duplicates`` component, unchanged. Exact duplicates are dropped too."""
    row_counts = (
        near_duplicates(docs, shingle_words, radius)
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
    )
    is_repeated_first = F.col("is_first") & (F.col("count") > 1)
    duplicates, metrics = checkpoint_with_metrics(
        row_counts.filter(~F.col("is_first") | is_repeated_first),
        n=F.count_if("is_first"),
    )
    joined = join_document_results(docs, duplicates)
    deduplicated = joined.filter("is_first IS NULL")
    if metrics["n"]:
        deduplicated = deduplicated.union(
            joined.filter("is_first").dropDuplicates(list(DOCUMENT_KEY))
        )
    return deduplicated.select("doc.*")


def build_fingerprint_edges(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Build edges ``a, b`` with the same connected components as the graph of all pairs within ``radius`` bits.

    The input is a single bigint column, which is deduplicated first. Each cell emits fewer edges than it has values.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ParameterError(
            f"the radius must be from 0 to {MAX_RADIUS} bits, got {radius}"
        )
    nodes, metrics = checkpoint_with_metrics(
        fingerprints.toDF("node").distinct(), n=F.count("*")
    )
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask))
        for mask in _table_masks(metrics["n"], radius)
    ]
    entries = nodes.withColumn("bucket", F.explode(F.array(*bucket_keys)))
    skewed_buckets = (
        entries.groupBy("bucket")
        .agg(F.ceil(F.count("*") / TILE_SIZE).alias("tiles"))
        .filter("tiles > 1")
    )

    tile = F.pmod(F.xxhash64("node"), "tiles")
    other_tiles = F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), tile)
    tile_pair_keys = F.transform(
        other_tiles,
        lambda other: F.xxhash64(
            "bucket", F.least(tile, other), F.greatest(tile, other)
        ),
    )
    cell = F.explode(
        F.when(F.isnull("tiles"), F.array("bucket")).otherwise(tile_pair_keys)
    ).alias("cell")
    cells = (
        Lookup.of(skewed_buckets)
        .join_onto(entries, ["bucket"], "left")
        .select(cell, "node")
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, values in _rebatch_by_cell(batches):
            bounds = np.append(run_starts(cell_ids), len(values))
            a = b = values[:0]
            for left_indices, right_indices in find_close_pairs(
                values, np.repeat(bounds[1:], np.diff(bounds)), radius
            ):
                a, b = compute_star_edges(
                    np.append(a, values[left_indices]),
                    np.append(b, values[right_indices]),
                )
            yield pa.record_batch({"a": a, "b": b})

    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(generate_edges, EDGE_SCHEMA)
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, LOWERCASE_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingle_starts = concat_ranges(words.firsts[:-1], n_shingles)
    byte_slices = map(
        slice,
        memoryview(words.starts[shingle_starts]),
        memoryview(words.starts[shingle_starts + widths[text_indices]] - 1),
    )
    shingles = map(getitem, repeat(words.data), byte_slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingle_starts)
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
        ).view("<i8")
    )


def _table_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return the key bitmask for each hash table.

    When split into ``radius + n_matching`` segments, close fingerprints agree on at least ``n_matching`` of them.
    """
    n_matching = 1
    while (
        n_matching < 4
        and n_fingerprints >> (64 * n_matching // (radius + n_matching))
        > TARGET_BUCKET_SIZE
    ):
        n_matching += 1
    bounds = [64 * i // (radius + n_matching) for i in range(radius + n_matching + 1)]
    segment_masks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    return (
        np.array(
            [sum(masks) for masks in combinations(segment_masks, n_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by ``cell`` into ``(cell, node)`` column arrays, never splitting a cell across arrays."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        combined = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["node"].to_numpy()]]
        )
        complete, pending = np.hsplit(combined, run_starts(combined[0])[-1:])
        yield complete
    yield pending
