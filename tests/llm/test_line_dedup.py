"""Tests that line dedup matches exact counting and its Bloom filters have no false negatives and few false positives."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import bloom
from tallyhouse.llm.line_dedup import dedup_lines
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    edge_case_rows,
    documents,
    random_text,
)
from tests.support import assert_same_rows


def key_of(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\v\f\r"))


def reference_line_dedup(rows: list[tuple], min_documents: int, keep_first: bool):
    doc_frequency = Counter(
        key for _, text in rows for key in set(map(key_of, (text or "").split("\n")))
    )
    first_occurrence = {}
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for line_no, line in enumerate((row[1] or "").split("\n")):
            first_occurrence.setdefault(key_of(line), (row, line_no))
    for row in rows:
        lines = (row[1] or "").split("\n")
        retained_lines = [
            line
            for line_no, (line, key) in enumerate(zip(lines, map(key_of, lines)))
            if not key
            or doc_frequency[key] < min_documents
            or (keep_first and first_occurrence[key] == (row, line_no))
        ]
        yield row[0], row[1] and "\n".join(
            retained_lines
        ), None, None, *CONFLICTING_COLUMNS, len(lines), len(lines) - len(
            retained_lines
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    shared_lines = [
        "Menu",
        " menu\r",
        "\tMENU\v",
        "",
        "  ",
        "Été",
        "été",
        "menu ",
        *(random_text(n, 4) for n in range(40)),
    ]
    mixed_rows = [
        (n, "\n".join(rng.choices(shared_lines, k=3) + [random_text(100 + n, 5)]))
        for n in range(60)
    ]
    return (
        mixed_rows
        + edge_case_rows()
        + [
            (70, "only here\n" * 12),
            (71, "menu"),
            (None, "menu\nend"),
            (72, "Ö\nö\nÖ "),
        ]
    )


@pytest.mark.parametrize(("min_documents", "keep_first"), [(4, False), (2, True)])
def test_matches_reference_implementation(spark, rows, min_documents, keep_first):
    result = dedup_lines(documents(spark, rows), min_documents, keep_first)
    assert_same_rows(result, reference_line_dedup(rows, min_documents, keep_first))


def test_saturated_bloom_filters_and_salted_joins_do_not_affect_result(
    spark, rows, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(bloom, "HASHES_PER_WORD", 1000)
    assert_same_rows(
        dedup_lines(documents(spark, rows), 4), reference_line_dedup(rows, 4, False)
    )


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    value = (
        F.when(F.col("id") < 2000, F.col("id") % 1000)
        .when(F.col("id") % 3 == 0, 7)
        .otherwise(F.col("id"))
    )
    hashes = spark.range(60_000).select(
        F.xxhash64(value).alias("hash"), (value < 1000).alias("is_repeat")
    )
    candidate_counts = dict(
        bloom.find_duplicate_candidates(hashes.repartition(5))
        .groupBy("is_repeat")
        .count()
        .collect()
    )
    assert candidate_counts[True] == hashes.filter("is_repeat").count()
    assert candidate_counts[False] < 400
