"""Tests that BPE encoding by tree concatenation matches the tokenizers library and that decoding restores the text."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import ParameterError
from tallyhouse.llm import bpe, queries
from tests.llm.samples import edge_case_rows, documents, random_text, sha256
from tests.support import assert_same_rows, evaluate, collect_rows

FRAGMENTS = [
    "'",
    "s",
    "'re",
    "'ll",
    " ",
    "  ",
    "\n",
    "　",
    "a",
    "ab",
    "0",
    "!",
    "=",
    "é",
    "한",
    "😀",
    "<|endoftext|>",
]


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def random_edge_case_text(rng: random.Random) -> str:
    return "".join(
        rng.choice(FRAGMENTS) * rng.choice([1, 1, 1, 1, 2, 3, 301])
        for _ in range(rng.randint(5, 120))
    )


def test_concatenating_arbitrary_splits_matches_full_text_encoding(tokenizer):
    encoder = bpe.Vocabulary.from_file(bpe.default_vocabulary_path())
    rng = random.Random(1)
    for _ in range(150):
        text = random_edge_case_text(rng)
        offsets = [0, *sorted(rng.choices(range(len(text)), k=6)), len(text)]
        leaves = [
            encoder.encode(text[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        assert (
            encoder.concatenate(leaves).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize(
    ("character", "length"),
    [("a", 5001), ("\n", 1_100_001)],
    ids=["word", "white_space"],
)
def test_retokenization_propagates_from_boundary_to_end_of_text(
    tokenizer, character, length
):
    encoder = bpe.Vocabulary.from_file(bpe.default_vocabulary_path())
    left = character * 101
    right = character * length + "!"
    assert (
        encoder.join(encoder.encode(left), encoder.encode(right)).tolist()
        == tokenizer.encode(left + right).ids
    )


def test_whitespace_runs_match_reference_tokenizer(tokenizer):
    encoder = bpe.Vocabulary.from_file(bpe.default_vocabulary_path())
    for text in (
        "\n" * length + suffix for length in range(200) for suffix in ("", "a", " a")
    ):
        assert encoder.encode(text).tolist() == tokenizer.encode(text).ids


def test_edge_case_rows_round_trip_with_small_leaves(spark, tokenizer, vocabulary):
    rng = random.Random(2)
    rows = edge_case_rows() + [
        (doc_id, random_edge_case_text(rng)) for doc_id in range(10)
    ]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, leaf_bytes=200)
    expected = [
        (doc_id, packed(tokenizer.encode(text or "").ids), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.withColumn("text", bpe.decode(F.col("ids"), vocabulary)), expected
    )
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()


def test_duplicate_long_rows_are_reassembled_across_multiple_tasks(
    spark, like_a_cluster, tokenizer, vocabulary
):
    text = random_text(1, 200)
    encoded_df = bpe.encode(
        documents(spark, [(1, text)] * 60), vocabulary, leaf_bytes=200
    )
    doc_ids, ids, partition_ids = zip(
        *collect_rows(encoded_df.withColumn("task", F.spark_partition_id()))
    )
    assert doc_ids == (1,) * 60 and set(ids) == {packed(tokenizer.encode(text).ids)}
    assert len(set(partition_ids)) > 1


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, tokenizer, vocabulary
):
    rng = random.Random(3)
    id_sequences = [
        [],
        [50256],
        [70_000],
        *(rng.choices(range(300), k=20) for _ in range(30)),
    ]
    decoded = evaluate(
        spark,
        lambda ids: bpe.decode(ids, vocabulary),
        [*map(packed, id_sequences), None],
        "binary",
    )
    assert decoded == [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences),
        None,
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ParameterError, match="byte-level"):
        bpe.Vocabulary.from_file(
            str(Path(bpe.default_vocabulary_path()).with_name("word_bpe_49k.json"))
        )


def test_stored_documents_round_trip(spark, data_dir, stored_texts, tokenizer):
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in stored_texts], add_special_tokens=False
    )
    expected = [
        (doc_id, len(encoding), sha256(packed(encoding.ids)), sha256(text or ""))
        for (doc_id, text), encoding in zip(stored_texts, encodings)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected)
