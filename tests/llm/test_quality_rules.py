"""Text counts match a pure-Python reference, and quality thresholds are computed per group."""

import random
from collections import Counter

from tallyhouse.llm import queries
from tallyhouse.llm.quality_rules import apply_rules, compute_text_counts
from tests.llm.samples import edge_case_rows, documents, random_text, words_of
from tests.support import assert_same_rows, get_physical_plan, collect_rows

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    rows = edge_case_rows() + [
        (n, "".join(rng.choices("ab#é  \n", k=3 * n))) for n in range(80)
    ]
    rows += [(100, "a a a"), (101, "a a a a"), (102, "ho " * 20_000)]
    rows += [(103, f"{random_text(1, 13)} {random_text(1, 13)} {random_text(2, 26)}")]
    docs = documents(spark, rows)
    assert_same_rows(
        apply_rules(docs).select(COUNT_COLUMNS),
        [reference_counts(*row) for row in rows],
    )
    assert "Python" not in get_physical_plan(compute_text_counts(docs))


def test_thresholds_are_applied_per_group(spark):
    def symbol_heavy_text(seed: int) -> str:
        return random_text(seed, 80).replace(" ", " #", 40)

    rows = [(n, random_text(n, 80), "en", "news") for n in range(150)]
    rows += [(200 + n, symbol_heavy_text(n), "en", None) for n in range(40)]
    rows += [
        (300 + n, random_text(n, 200).replace("a", "aaaaaaaaaaaa"), "de", "news")
        for n in range(40)
    ]
    cases = {
        900: (symbol_heavy_text(0), "en", "news", ["symbols"]),
        901: (symbol_heavy_text(0), "en", "tiny source", ["symbols"]),
        902: (rows[-1][1], "de", "tiny source", []),
        903: (rows[-1][1], "tiny language", "news", ["word_length"]),
        904: (rows[0][1], "de", "news", ["word_length"]),
        905: (random_text(0, 80) + "\nagain" * 3, "en", "news", ["duplicate_lines"]),
        906: (
            f"{random_text(0, 80)} {random_text(0, 20)}",
            "en",
            "news",
            ["repeated_words"],
        ),
    }
    result_df = apply_rules(
        documents(spark, rows + [(doc_id, *row[:3]) for doc_id, row in cases.items()])
    )
    rejected = dict(
        collect_rows(result_df.filter("NOT kept").select("doc_id", "broken_rules"))
    )
    assert rejected == {doc_id: row[3] for doc_id, row in cases.items() if row[3]}


def test_handles_insufficient_data_for_thresholds(spark):
    assert apply_rules(documents(spark, [])).isEmpty()
    assert collect_rows(
        apply_rules(documents(spark, [(1, "too short")])).select("kept")
    ) == [(False,)]


def test_rules_on_stored_documents(spark, data_dir, stored_texts):
    result_df = queries.quality_rules(spark, data_dir)
    assert_same_rows(
        result_df.select(COUNT_COLUMNS),
        [reference_counts(*row) for row in stored_texts],
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        collect_rows(
            labelled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.3
    assert result_df.filter("base_failed AND kept").isEmpty()
