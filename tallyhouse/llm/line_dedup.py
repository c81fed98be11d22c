"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices.

Two Bloom filters over the line hashes select duplicate candidates. Only candidates are shuffled as text and counted
exactly, so false positives add processing time but never cause a line to be dropped.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ParameterError
from tallyhouse.frames import with_columns_once, materialize_as_parquet
from tallyhouse.joins import Lookup
from tallyhouse.llm.bloom import find_duplicate_candidates
from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    key_columns,
    unpack_doc_struct,
    join_document_results,
)
from tallyhouse.llm.texts import WHITESPACE

MIN_DOCUMENTS = 10


def dedup_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Drop lines from ``text`` whose key occurs in at least ``min_documents`` rows; add ``n_lines, n_dropped``.

    Text is split on line feeds. A line's key is the line with whitespace trimmed and ASCII letters lowercased. Blank
    lines are always kept. ``keep_first`` also keeps each key's first occurrence in the document with the smallest id
    (nulls last).

    Null or empty text counts as one blank line and is unchanged. Duplicate rows count as separate documents and get
    identical results. Other columns are preserved unless an output column has the same name. Empty input gives empty
    output.
    """
    if min_documents < 2:
        raise ParameterError(
            f"a repeated line is in at least two documents, got {min_documents}"
        )
    candidates = materialize_as_parquet(
        _find_candidate_lines(docs.select("doc_id", "text"))
    )
    position = F.struct(F.isnull("doc_id").alias("is_last"), *DOCUMENT_KEY, "line")
    key_stats = (
        candidates.filter("is_new")
        .groupBy("key")
        .agg(F.count("*").alias("documents"), F.min(position).alias("first"))
    )
    duplicate_keys = key_stats.filter(F.col("documents") >= min_documents).select(
        ["key", "first"] if keep_first else ["key"]
    )
    duplicate_lines = Lookup.of(duplicate_keys).join_onto(candidates, ["key"])
    if keep_first:
        duplicate_lines = duplicate_lines.filter(position != F.col("first"))

    joined = join_document_results(
        docs,
        duplicate_lines.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("line").alias("dropped")
        ),
    )
    lines = F.col("lines")
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped"),
        lambda index: lines[index],
    )
    return unpack_doc_struct(
        with_columns_once(joined, {"lines": _split_lines(F.col("doc.text"))}),
        docs.columns,
        text=F.when(F.isnull("dropped"), F.col("doc.text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        n_lines=F.size(lines).cast("bigint"),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint"),
    )


def _find_candidate_lines(docs: DataFrame) -> DataFrame:
    """Return each candidate's ``line`` index and ``key``; ``is_new`` flags a key's first occurrence in a document."""
    all_lines = docs.select(*key_columns(), "text").select(
        *DOCUMENT_KEY, F.posexplode(_split_lines(F.col("text")))
    )
    non_blank_lines = with_columns_once(
        all_lines, {"col": _strip_line(F.col("col"))}
    ).filter("col != ''")
    # Unicode lowercasing is much faster than ASCII-only lowercasing, and equal keys still get equal hashes.
    hashes = materialize_as_parquet(
        non_blank_lines.select(
            *DOCUMENT_KEY,
            F.col("pos").alias("line"),
            F.xxhash64(F.lower("col")).alias("hash"),
        )
    )
    candidates_by_doc = (
        find_duplicate_candidates(hashes)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("line").alias("suspected"))
    )

    def build_entry(line_index: Column) -> Column:
        key = F.translate(
            _strip_line(F.col("lines")[line_index]),
            string.ascii_uppercase,
            string.ascii_lowercase,
        )
        return F.struct(key.alias("key"), line_index.alias("line"))

    def flag_first_occurrence(entry: Column, index: Column) -> Column:
        return entry.withField(
            "is_new", ~entry["key"].eqNullSafe(F.get("entries", index - 1)["key"])
        )

    entries = with_columns_once(
        join_document_results(docs, candidates_by_doc, "inner"),
        {
            "lines": _split_lines(F.col("doc.text")),
            "entries": F.sort_array(F.transform("suspected", build_entry)),
        },
    )
    return entries.select(
        *DOCUMENT_KEY, F.inline(F.transform("entries", flag_first_occurrence))
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _strip_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))
