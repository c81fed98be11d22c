"""Tests that code lengths match a reference PPM coder and that the language with the shortest code is predicted."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import ppm, queries
from tallyhouse.llm.language_id import LanguageIdentifier
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    edge_case_rows,
    documents,
    random_text,
)
from tests.support import assert_same_rows, collect_rows

# Two synthetic languages with overlapping alphabets.
LETTERS = {"aa": "abcdeilmn", "zz": "lmnoprstuü"}
LABELLED_ROWS = [
    (doc_id, random_text(doc_id, 80, letters), lang)
    for lang, letters in LETTERS.items()
    for doc_id in range(10)
]


def reference_bits(training_texts: list[str], text: str, order: int = 3) -> float:
    def get_context_byte_pairs(sample: str):
        data = b" " * order + sample.encode() + b" "
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    next_byte_counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for backoff in range(order + 1):
            next_byte_counts[context[backoff:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for backoff in range(order + 1):
            counts = {
                symbol: n
                for symbol, n in next_byte_counts[context[backoff:]].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def identifier(spark):
    ignored_rows = [
        (50, None, "xx"),
        (51, "123", "xx"),
        (52, "qqq", None),
        LABELLED_ROWS[0],
    ]
    return LanguageIdentifier.fit(documents(spark, LABELLED_ROWS + ignored_rows))


def test_next_byte_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    ngrams, counts = np.unique(
        rng.integers(0, 5, (150, 3)) @ [1 << 16, 1 << 8, 1], return_counts=True
    )
    tree = ppm.build_context_tree(ngrams.astype(np.uint64), counts, 2)
    for context in (0x0000, 0x0102, 0x0403, 0x0902, 0x0909):
        continuations = np.arange(256, dtype=np.uint64) + np.uint64(context << 8)
        assert np.exp2(-ppm.code_lengths(tree, continuations)).sum() == pytest.approx(1)


def test_predictions_match_reference_code_lengths(spark, identifier):
    texts = [
        "l",
        "mn lm",
        "nnl m",
        "qué",
        *(random_text(99, 30, letters) for letters in LETTERS.values()),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        bits = {
            lang: reference_bits(
                [row[1] for row in LABELLED_ROWS if row[2] == lang], text
            )
            for lang in LETTERS
        }
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
        )
        expected.append(
            (doc_id, best_lang, score, bits[best_lang] / (len(text.encode()) + 1))
        )
    unnormalized_rows = [
        (doc_id, f"42: {text.upper().replace(' ', '!! ')}")
        for doc_id, text in enumerate(texts)
    ]
    predictions = identifier.predict(
        documents(spark, [*enumerate(texts), *unnormalized_rows])
    )
    assert_same_rows(
        predictions.select("doc_id", "lang_pred", "score", "bits_per_byte"),
        expected * 2,
    )


def test_texts_without_letters_are_undetermined_and_rejected(spark, identifier):
    rows = edge_case_rows() + [(1, "12 + 3 €"), (2, "😀")]
    docs = documents(spark, rows)
    predictions = collect_rows(
        identifier.predict(docs).select("text", "lang_pred", "score")
    )
    assert len(predictions) == len(rows)
    for text, lang, score in predictions:
        assert (
            (lang in LETTERS and score >= 0.5)
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )
    rows_with_letters = [
        (*row, None, None, *CONFLICTING_COLUMNS)
        for row in rows
        if any(map(str.isalpha, row[1] or ""))
    ]
    assert_same_rows(
        identifier.keep_identified(docs, min_score=0, max_bits_per_byte=math.inf),
        rows_with_letters,
    )


def test_rejects_unseen_script_unless_quoted_in_known_language(spark, identifier):
    unseen_text = random_text(1, 10, "абвгде")
    known_text = random_text(99, 60, LETTERS["aa"])
    docs = documents(
        spark, [(1, unseen_text), (2, known_text), (3, f"{known_text} {unseen_text}")]
    )
    assert_same_rows(
        identifier.keep_identified(docs, min_score=0).select("doc_id"), [(2,), (3,)]
    )


def test_ties_are_broken_alphabetically_and_rejected(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    model = LanguageIdentifier.fit(docs, training_bytes=1)
    assert (
        collect_rows(model.predict(docs).select("lang_pred", "score"))
        == [("a", 0.5)] * 2
    )
    assert model.keep_identified(docs).isEmpty()


def test_fit_on_empty_table_learns_no_languages(spark):
    empty_model = LanguageIdentifier.fit(documents(spark, []))
    assert collect_rows(
        empty_model.predict(documents(spark, [(1, "words")])).select("lang_pred")
    ) == [("und",)]
    assert empty_model.predict(documents(spark, [])).isEmpty()
    assert collect_rows(
        empty_model.keep_identified(
            documents(spark, [(1, "words"), (2, "123")])
        ).select("doc_id")
    ) == [(1,)]


def test_held_out_accuracy_on_stored_documents(spark, data_dir, stored_documents):
    predictions = {
        row[0]: row[1:] for row in collect_rows(queries.language_id(spark, data_dir))
    }
    assert len(predictions) == len(stored_documents)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, (held_out, *_) in predictions.items()
    )
    eval_docs = [
        doc
        for doc in stored_documents
        if predictions[doc["doc_id"]][0] and doc["lang"] and doc["text"]
    ]
    assert (
        np.mean([predictions[doc["doc_id"]][1] == doc["lang"] for doc in eval_docs])
        >= 0.97
    )
