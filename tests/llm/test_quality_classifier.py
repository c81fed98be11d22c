"""The classifier is accurate on held-out labels, and site pooling adjusts scores according to each site's evidence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.frames import create_local_dataframe
from tallyhouse.llm import queries
from tallyhouse.llm.quality_classifier import (
    classify_quality,
    pool_by_site,
    extract_host_and_path,
)
from tests.llm.samples import edge_case_rows, documents, random_text
from tests.support import evaluate, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def score_neutral_texts(
    spark, positive_rates: dict[tuple, float], sites: list[tuple]
) -> list[float]:
    """Score a neutral text at each of ``sites``, pooled with 200 unambiguous texts per site in ``positive_rates``."""
    rows = [
        (None, *site, 4.0 if n < 200 * rate else -4.0)
        for site, rate in positive_rates.items()
        for n in range(200)
    ]
    rows += [
        (None, "sparse", "a", -4.0),
        *((doc_id, *site, 0.0) for doc_id, site in enumerate(sites)),
    ]
    pooled_df = pool_by_site(
        create_local_dataframe(
            spark, rows, "doc_id bigint, host string, path string, log_odds double"
        )
    )
    return [
        score
        for _, score in sorted(
            collect_rows(pooled_df.dropna(subset="doc_id").select("doc_id", "score"))
        )
    ]


def test_large_sites_determine_neutral_scores_and_sparse_sites_shrink_to_prior(
    spark, like_a_cluster
):
    rates = {
        ("fine", "a"): 0.95,
        ("fine", "b"): 0.9,
        ("fine", None): 0.4,
        (None, "a"): 0.1,
        (None, "b"): 0.15,
    }
    sites = [
        ("fine", "a"),
        ("fine", None),
        ("fine", "new"),
        (None, "a"),
        ("sparse", "a"),
        ("new", "a"),
    ]
    good_path, bad_path, new_path, bad_host, sparse_host, new_host = (
        score_neutral_texts(spark, rates, sites)
    )
    assert (good_path, bad_path, bad_host, new_host) == pytest.approx(
        (0.93, 0.4, 0.11, 0.5), abs=0.02
    )
    assert new_host < new_path < good_path and bad_host + 0.1 < sparse_host < new_host


def test_sampling_noise_between_sites_does_not_affect_scores(spark):
    rates = {(f"host{i}", "a"): 0.5 + 0.01 * (-1) ** i for i in range(10)}
    assert score_neutral_texts(
        spark, rates, [("host0", "a"), ("sparse", "a")]
    ) == pytest.approx([0.5, 0.5], abs=0.001)


def test_handles_edge_case_rows_and_labels(spark):
    good_rows = [(n, random_text(n, 80)) for n in range(150)]
    junk_rows = [
        (n, random_text(n, 80).upper().replace(" ", "$$$ ")) for n in range(150, 300)
    ]
    labels = [(n, int(n < 150)) for n in range(0, 300, 2)] + [
        (0, 0),
        (0, 1),
        (1, None),
        (3, 7),
        (None, 0),
        (999, 1),
    ]
    docs = documents(spark, good_rows + junk_rows + edge_case_rows())
    site_columns = (F.col("source"), F.col("lang"))
    scored_df = classify_quality(
        docs,
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        *site_columns,
        training_rows=100,
    )
    actual = collect_rows(scored_df.select("doc_id", "kept", "score"))
    assert len(actual) == 300 + len(edge_case_rows()) and all(
        0 < score < 1 for *_, score in actual
    )
    assert all(
        is_kept == (doc_id < 150)
        for doc_id, is_kept, _ in actual
        if doc_id in range(300)
    )


def test_handles_empty_labels_and_documents(spark):
    site_columns = (F.col("source"), F.col("lang"))
    empty_labels_df = create_local_dataframe(spark, [], LABELS_SCHEMA)
    assert collect_rows(
        classify_quality(
            documents(spark, [(1, None)]), empty_labels_df, *site_columns
        ).select("score")
    ) == [(0.5,)]
    assert classify_quality(
        documents(spark, []), empty_labels_df, *site_columns
    ).isEmpty()


def test_extracts_host_and_path_from_urls(spark):
    urls = [
        "https://WWW.Example.org/blog/2024/post?x=1",
        "http://m.example.org/page.html",
        "not a url",
        None,
    ]
    expected = [
        ["example.org", "blog"],
        ["m.example.org", ""],
        [None, None],
        [None, None],
    ]
    assert (
        evaluate(spark, lambda url: F.array(*extract_host_and_path(url)), urls)
        == expected
    )


def test_held_out_accuracy_on_stored_documents(spark, data_dir, stored_texts):
    predictions = dict(
        collect_rows(
            queries.quality_classifier(spark, data_dir).select("doc_id", "kept")
        )
    )
    texts = dict(stored_texts)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = collect_rows(
        labels_df.filter(queries.is_held_out()).select("doc_id", "quality").dropna()
    )
    assert predictions.keys() == texts.keys()
    assert (
        np.mean(
            [
                predictions[doc_id] == quality
                for doc_id, quality in held_out
                if texts[doc_id]
            ]
        )
        >= 0.95
    )
