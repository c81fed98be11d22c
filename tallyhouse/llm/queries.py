"""Queries that run each operator on a full table in a data directory, with digests replacing large texts and ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.corpus import read_corpus_table, read_documents
from tallyhouse.llm.language_id import LanguageIdentifier
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.packing import split_into_chunks, pack
from tallyhouse.llm.quality_classifier import classify_quality
from tallyhouse.llm.quality_rules import apply_rules
from tallyhouse.llm.secrets import HIGH_CONFIDENCE_KINDS, scan_secrets
from tallyhouse.llm.simhash import near_duplicates
from tallyhouse.llm.substring_dedup import remove_repeats


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the third excluded from training for use in evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def tokenize_into_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks of up to 2048 ``ids``, each with a CRC-32 checksum of its ids."""
    chunks = split_into_chunks(
        bpe.encode(docs, bpe.broadcast_vocabulary(docs.sparkSession))
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a 2048-token sequence."""
    return pack(tokenize_into_chunks(read_documents(spark, data_dir)).drop("ids"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return per-document line counts and the remaining text's digest."""
    deduped = dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on those outside the holdout set."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), "lang", "text"
    )
    return (
        LanguageIdentifier.fit(docs.filter("NOT held_out"))
        .predict(docs.drop("lang"))
        .drop("text")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and of the text decoded from them."""
    vocabulary = bpe.broadcast_vocabulary(spark)
    ids = F.col("ids")
    return bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        bpe.token_count(ids).alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans; return per-document word counts and the remaining text's digest."""
    deduped = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place, len(parts) AS n FROM split),
runs AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
              AS run
    FROM words),
starts AS (SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM runs),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, their spans, and how many look live or are copied examples.

    Each source is treated as an owner, and each document as a repository.
    """

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        F.sha2(format_spans(filter_spans("kind", *HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        *(
            F.size(filter_spans("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint in hex and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicates(read_documents(spark, data_dir))
    return clusters.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained on the labels outside the holdout set.

    The documents have no URL, so the source is used as the host and the language as the path.
    """
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = classify_quality(
        read_documents(spark, data_dir), labels, F.col("source"), F.col("lang")
    )
    return scored.select(
        "doc_id", "kept", "score", "text_score", "host_rate", "path_rate"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    violations = F.array_join("broken_rules", ",").alias("broken_rules")
    return apply_rules(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", violations
    )
