"""Detected spans match a Python regex reference, and secrets are classified by ownership.

All credentials in this module are fake test data.
"""

import re

from tallyhouse.llm import queries
from tallyhouse.llm.secrets import Ownership, redact_secrets, scan_secrets
from tests.llm.samples import CONFLICTING_COLUMNS, edge_case_rows, documents, sha256
from tests.support import assert_same_rows, get_physical_plan, collect_rows

# Secret kind -> (pattern, capture group to measure, minimum length).
BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}

# Fake credentials for testing.
HEX = "0123456789abcdef"
ACCESS = "AKIAMADEUPFORTEST1"
TOKEN = "madeUp_4Test9xYz_7notReal2"
ROWS = [
    (1, f'😀é API_KEY" : "{HEX}" ü {ACCESS}\n{HEX}'),
    (2, f"token=short {HEX[1:]} {ACCESS[:-1]} ſecret=abcdefghijkl Passwd=abcdefghijkl"),
    (3, "token=secret= abcdefghijklmnop"),
    (4, f"{HEX} ß " * 3000),
    (5, f"{ACCESS}{HEX}"),
    (5, f"{ACCESS}{HEX}"),
    (None, f"password='{ACCESS}'"),
]


def find_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_on_edge_cases(spark, like_a_cluster):
    rows = ROWS + edge_case_rows()
    results = collect_rows(scan_secrets(documents(spark, rows)))
    actual = [
        (doc_id, tuple((span["kind"], span["start"], span["end"]) for span in spans))
        for doc_id, spans in results
    ]
    # Two concatenated credentials are also detected as a token.
    overlapping_spans = (("access", 0, 28), ("token", 0, 34), ("hex", 17, 34))
    assert_same_rows(
        actual,
        [
            (doc_id, overlapping_spans if doc_id == 5 else tuple(find_base_spans(text)))
            for doc_id, text in rows
        ],
    )


def test_redaction_replaces_only_secret_values(spark):
    expected_texts = [
        '😀é API_KEY" : "[SECRET]" ü [SECRET]\n[SECRET]',
        ROWS[1][1].replace("Passwd=abcdefghijkl", "Passwd=[SECRET]"),
        ROWS[2][1],
        "[SECRET] ß " * 3000,
        "[SECRET]",
        "[SECRET]",
        "password='[SECRET]'",
    ]
    expected = [
        (row[0], text) for row, text in zip(ROWS, expected_texts)
    ] + edge_case_rows()
    redacted_df = redact_secrets(documents(spark, ROWS + edge_case_rows()))
    assert_same_rows(
        redacted_df, [(*row, None, None, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_ownership_separates_examples_from_live_credentials(spark):
    example_rows = [
        (doc_id, f"{ACCESS} {TOKEN}A", None, f"owner{doc_id % 5}")
        for doc_id in range(10)
    ]
    fork_rows = [
        (doc_id, f"{HEX} {TOKEN}B", None, "owner0") for doc_id in range(10, 30)
    ]
    other_rows = [
        (30, f"{TOKEN}C token={'x' * 12}", None, "owner1"),
        (31, f"{TOKEN}C", None, None),
    ]
    docs = documents(spark, example_rows + fork_rows + other_rows)
    findings = {
        doc_id: [
            (span["kind"], span["verdict"], span["owners"], span["repositories"])
            for span in spans
        ]
        for doc_id, spans in collect_rows(scan_secrets(docs))
    }
    assert findings[0] == [("access", "example", 5, 10)]
    assert findings[10] == [("hex", "live", 1, 20), ("token", "live", 1, 20)]
    assert findings[30] == [("token", "shared", 2, 2), ("assign", "weak", 1, 1)]

    redacted_texts = dict(
        collect_rows(redact_secrets(docs, keep_examples=True).select("doc_id", "text"))
    )
    assert (redacted_texts[0], redacted_texts[10]) == (
        example_rows[0][1],
        "[SECRET] [SECRET]",
    )
    single_repo_findings = dict(
        collect_rows(scan_secrets(docs, Ownership(repository="lang")))
    )
    assert [span["verdict"] for span in single_repo_findings[0]] == ["shared", "shared"]


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )


def test_scan_matches_reference_on_stored_documents(spark, data_dir, stored_texts):
    result_df = queries.secret_scan(spark, data_dir)
    findings = {row[0]: row[1:] for row in collect_rows(result_df)}
    assert len(findings) == len(stored_texts) and "Python" not in get_physical_plan(
        result_df
    )
    for doc_id, text in stored_texts:
        spans = find_base_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_RULES]
        assert findings[doc_id][:4] == (*counts, sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(findings[doc_id][4].split(","))
