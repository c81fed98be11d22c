"""Anchor-based substring deduplication removes the same words as a brute-force count of every window."""

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import substring_dedup
from tallyhouse.llm.hashing import word_hashes
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.llm.texts import split_words
from tests.llm.samples import edge_case_rows, documents, random_text, words_of
from tests.support import assert_same_rows


def reference_substring_dedup(rows: list[tuple], window: int):
    def ngrams(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(ngram for _, text in rows for ngram in ngrams(words_of(text)))
    for doc_id, text in rows:
        words = words_of(text)
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams(words))
            if counts[ngram] > 1
            for offset in range(window)
        }
        runs = [
            list(indices)
            for is_removed, indices in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(words), len(removed), spans, " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def test_passages_near_window_size_at_every_alignment(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 30_000)
    rows = edge_case_rows()
    for offset in range(19):
        for length in (34, 35, 36):
            passage = random_text(1000 + 100 * offset + length, length)
            doc_id = 10 * (100 * offset + length)
            rows.append((doc_id, f"{random_text(doc_id + 50_000, offset)}\n{passage}"))
            rows.append(
                (
                    doc_id + 1,
                    f"{random_text(doc_id + 50_001, 7)} {passage.replace(' ', '  ')}\t{random_text(doc_id, 3)}",
                )
            )
    rows += [
        (1, f"{random_text(6, 40)} between {random_text(6, 40)}"),
        (2, "la " * 35),
        (3, "lo " * 36),
        (4, random_text(6, 40).upper()),
    ]
    rows += [
        (100_000 + n, f"{random_text(90_000 + n, n % 23)} {random_text(7, 60)}")
        for n in range(200)
    ]
    assert_same_rows(
        remove_repeats(documents(spark, rows)), reference_substring_dedup(rows, 35)
    )


@pytest.mark.parametrize("window", [1, 10, 11])
def test_two_word_vocabulary_where_every_anchor_matches(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 150)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 200)
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 40))))
        for doc_id in range(60)
    ]
    assert_same_rows(
        remove_repeats(documents(spark, rows), window),
        reference_substring_dedup(rows, window),
    )


def test_duplicate_rows_span_partitions_and_still_match_other_documents(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 1000)
    duplicates = (
        [(1, random_text(1, 50))] * 300
        + [(None, f" {random_text(2, 34)}\n")] * 30
        + [(None, None)] * 90
    )
    rows = [
        *duplicates,
        (1, f"{random_text(3, 5)} {random_text(1, 40)}"),
        (2, random_text(2, 40)),
        (3, random_text(4, 400)),
        (4, ""),
    ]
    result_df = (
        remove_repeats(documents(spark, rows))
        .withColumn("task", F.spark_partition_id())
        .checkpoint()
    )
    assert_same_rows(result_df.drop("task"), reference_substring_dedup(rows, 35))
    assert result_df.filter("n_words = 50").select("task").distinct().count() > 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_words_differing_by_one_byte_have_different_hashes():
    words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(12)
        for char in ("", "b", "\0")
    }
    words = sorted(words - {""})
    hashes = word_hashes(
        split_words(pa.array([" ".join(words), "\n".join(words)])), 1
    ).tolist()
    assert hashes[: len(words)] == hashes[len(words) :] and len(set(hashes)) == len(
        words
    )
