"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve their input columns. Each stage's output
is materialized as Parquet in the shared folder before the next stage reads it.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import materialize_as_parquet
from tallyhouse.llm.corpus import read_documents, unpack_doc_struct, as_doc_struct
from tallyhouse.llm.language_id import LanguageIdentifier
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.packing import assemble_sequences, pack
from tallyhouse.llm.queries import is_held_out, tokenize_into_chunks
from tallyhouse.llm.secrets import redact_secrets
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.session import build_session
from tallyhouse.sinks.parquet import write_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labels in ``docs`` and drop documents that clearly match no known language.

    Documents whose text is null or has no letters are always dropped. Without training labels, only those are dropped.
    """
    return LanguageIdentifier.fit(docs.filter(~is_held_out())).keep_identified(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. All rows are kept, even if their text becomes empty."""
    deduped_df = dedup_lines(docs.select("doc_id", "text", as_doc_struct(docs)))
    return _refresh_char_count(
        unpack_doc_struct(deduped_df, docs.columns, text=F.col("text"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group. Empty texts form one group."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder. All rows are kept."""
    return _refresh_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2048-token sequence and its token ``ids``.

    Null text is treated as empty.
    """
    return pack(tokenize_into_chunks(docs)).selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_dedup", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the sequences, as Parquet"
    )
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("tallyhouse corpus")
    write_parquet(assemble_sequences(run(spark, arguments.data_dir)), arguments.output)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
