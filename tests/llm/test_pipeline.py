"""End-to-end tests of the corpus pipeline, with each stage applied to the previous stage's output."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.frames import materialize_as_parquet
from tests.llm.samples import edge_case_rows, documents, random_text
from tests.support import collect_rows


def test_each_stage_removes_its_target_content(spark, tokenizer):
    clean_texts = {doc_id: random_text(100 + doc_id, 150) for doc_id in range(12)}
    rows = [
        (doc_id, f"{text}\nAll Rights Reserved") for doc_id, text in clean_texts.items()
    ]
    # The credential is fake test data.
    rows += [
        (20, "123 456"),
        (21, clean_texts[3].upper()),
        (22, f"{random_text(22, 50)} token=made-up-for-the-test"),
    ]
    docs = documents(spark, [(*row, "en", "site") for row in rows] + edge_case_rows())
    docs = docs.withColumns(
        {
            "n_chars": F.length("text").cast("bigint"),
            "n_lines": F.lit("x"),
            "score": F.lit("x"),
        }
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize_as_parquet(stage(spark, docs, ""))
        assert docs.dtypes == input_docs.dtypes
        assert docs.filter(
            "n_chars != length(text) OR n_lines != 'x' OR score != 'x'"
        ).isEmpty()
        outputs[name] = collect_rows(docs.select("doc_id", "text"))
    assert {20, 1001, 1002, 1003}.isdisjoint(
        dict(outputs["language_id"])
    ) and 21 in dict(outputs["language_id"])
    assert set(clean_texts.items()) <= set(outputs["line_dedup"])
    assert set(outputs["line_dedup"]) - set(outputs["simhash_dedup"]) == {
        (21, clean_texts[3].upper())
    }
    assert len(set(outputs["simhash_dedup"])) == len(outputs["simhash_dedup"])
    assert set(outputs["secret_scan"]) - set(outputs["simhash_dedup"]) == {
        (22, f"{random_text(22, 50)} token=[SECRET]")
    }

    chunks = collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, "").select("doc_id", "length", "ids")
    )
    token_ids = {
        row: [*tokenizer.encode(row[1]).ids, 0] for row in outputs["secret_scan"]
    }
    assert sum(length for _, length, _ in chunks) == sum(map(len, token_ids.values()))
    assert (
        0,
        len(token_ids[0, clean_texts[0]]),
        np.array(token_ids[0, clean_texts[0]], "<u4").tobytes(),
    ) in chunks


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "sequence_id" in result_df.columns


def test_cli_writes_sequences_that_decode_to_documents(spark, tmp_path, tokenizer):
    texts = [random_text(1, 30), random_text(2, 20)]
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts * 2)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main(
        ["--data-dir", str(tmp_path), "--output", str(tmp_path / "sequences")]
    )
    ((token_bytes, doc_ids),) = collect_rows(
        spark.read.parquet(str(tmp_path / "sequences")).select("ids", "doc_ids")
    )
    separator = tokenizer.decode([0])
    assert tokenizer.decode(
        np.frombuffer(token_bytes, "<u4").tolist()
    ) == separator.join([*texts, ""]) and doc_ids == [0, 1]
