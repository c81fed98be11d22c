"""Packing places each chunk once, without gaps or overflow, using about as few sequences as best-fit decreasing."""

import bisect
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.errors import DataError
from tallyhouse.frames import create_local_dataframe
from tallyhouse.llm import queries
from tallyhouse.llm.packing import assemble_sequences, split_into_chunks, pack
from tests.support import assert_same_rows, collect_rows


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(placements: list[tuple], capacity: int) -> int:
    token_counts = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert all(count <= capacity for count in token_counts.values())
    return len(token_counts)


def count_packed_sequences(spark, lengths: list[int], capacity: int) -> int:
    chunks_df = create_local_dataframe(
        spark, [(length,) for length in lengths], "length int"
    ).repartition(3)
    placements = collect_rows(
        pack(chunks_df, capacity).select("sequence_id", "offset", "length")
    )
    assert sorted(length for *_, length in placements) == sorted(lengths)
    return validate_and_count_sequences(placements, capacity)


@pytest.mark.parametrize(
    "lengths",
    [[], [1] * 1000, [34] * 301, [70, 60, 55, 45, 40, 30], [50] + [1] * 950],
    ids=["nothing", "tiny", "all_tied", "exact_partners", "one_large"],
)
def test_simple_cases_are_optimal(spark, lengths):
    assert count_packed_sequences(spark, lengths, 100) == best_fit_decreasing(
        lengths, 100
    )


def test_packs_skewed_lengths_across_many_ranges(spark, like_a_cluster):
    lengths = random.Random(1).choices(range(1, 41), k=2000) + [7] * 1000
    assert count_packed_sequences(spark, lengths, 40) <= 1.01 * best_fit_decreasing(
        lengths, 40
    )


def test_invalid_chunk_lengths_raise_data_error(spark):
    with pytest.raises(DataError, match="3 pieces"):
        pack(
            create_local_dataframe(spark, [(None,), (0,), (9,), (8,)], "length int"), 8
        )


def test_chunking_and_assembly_preserve_all_tokens(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    encoded_df = create_local_dataframe(
        spark,
        [(1, to_bytes(1, 2, 3, 4, 5)), (2, to_bytes(6, 7, 8)), (None, None)],
        "doc_id long, ids binary",
    )
    chunks_df = split_into_chunks(encoded_df, capacity=4, separator=9)
    expected = [
        (1, 0, 0, 2, to_bytes(1, 2)),
        (1, 1, 2, 4, to_bytes(3, 4, 5, 9)),
        (2, 0, 0, 4, to_bytes(6, 7, 8, 9)),
    ]
    assert_same_rows(chunks_df, [*expected, (None, 0, 0, 1, to_bytes(9))])

    packed_df = pack(
        chunks_df.selectExpr(
            "*", "'mine' AS id", "'mine' AS size", "'stale' AS offset"
        ),
        4,
    )
    assert collect_rows(packed_df.select("id", "size").distinct()) == [("mine", "mine")]
    sequences = [
        (to_bytes(1, 2, 9), [1, None], [0, 2]),
        (to_bytes(3, 4, 5, 9), [1], [0]),
        (to_bytes(6, 7, 8, 9), [2], [0]),
    ]
    assert_same_rows(assemble_sequences(packed_df).drop("sequence_id"), sequences)


def test_packing_matches_reference_on_stored_documents(
    spark, data_dir, stored_texts, tokenizer
):
    expected = []
    for (doc_id, _), encoding in zip(
        stored_texts, tokenizer.encode_batch([text or "" for _, text in stored_texts])
    ):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        ends = range(len(token_ids), 0, -2048)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    rows = collect_rows(queries.best_fit_packing(spark, data_dir))
    assert_same_rows([row[:5] for row in rows], expected)
    sequence_count = validate_and_count_sequences(
        [(*row[5:], row[3]) for row in rows], 2048
    )
    assert (
        sequence_count
        <= 1.003 * best_fit_decreasing([row[3] for row in rows], 2048) + 1
    )
