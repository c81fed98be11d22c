"""Detect and redact credentials, classifying them by ownership. Runs entirely in the JVM.

A value that appears across many owners and repositories was copied from documentation or a template. A random-looking
value with a single owner is probably live. The scan emits only SHA-256 digests, so intermediate files never contain
plaintext secrets.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import with_columns_once, materialize_as_parquet
from tallyhouse.joins import Lookup
from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    key_columns,
    unpack_doc_struct,
    join_document_results,
)

PLACEHOLDER = "[SECRET]"

# Values with fewer distinct characters than this, such as "xxxxxxxx", are unlikely to be live.
_MIN_VARIETY = 6


class SecretPattern(NamedTuple):
    """A detection rule that finds leftmost non-overlapping matches of an ASCII regex ``pattern``.

    The value captured by ``value_group`` must pass the ``accepts`` predicate. If ``certain`` is false, a match is
    reported only when it is classified as live or shared.
    """

    name: str
    pattern: str
    value_group: int = 0
    accepts: Callable[[Column], Column] = F.isnotnull
    certain: bool = True


def _is_unlabelled_token(value: Column) -> Column:
    return (
        value.rlike("[0-9][A-Za-z]")
        & value.rlike("[A-Za-z][0-9]")
        & ~value.rlike("^(AKIA[A-Z0-9]+|[0-9a-f-]+)$")
    )


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        accepts=lambda value: F.length(value) >= 12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
    SecretPattern(
        "token", "[A-Za-z0-9_-]{24,}", accepts=_is_unlabelled_token, certain=False
    ),
)
HIGH_CONFIDENCE_KINDS = [rule.name for rule in SECRET_PATTERNS if rule.certain]


class Ownership(NamedTuple):
    """The owner and repository columns, and the thresholds for classifying a value as an example.

    Nulls count as a single unknown owner or repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10


def scan_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Return ``doc_id, spans`` for every row, with spans sorted by start offset, then ``SECRET_PATTERNS`` order.

    Each span covers a full match and includes ``start`` and ``end`` (exclusive) in code points, its ``kind``, the
    ``digest`` of its value, and the number of distinct ``owners`` and ``repositories`` with that value across ``docs``.
    The ``verdict`` is the first that applies: ``example`` if the value meets the ownership thresholds, ``weak`` if it
    has too few distinct characters, ``live`` if it has one owner, and ``shared`` otherwise.

    Null or empty texts have no spans. Duplicate rows get identical spans and count once towards ownership. Null ids
    pass through, other columns are dropped, and empty input gives empty output.
    """
    matches = _find_matches(docs, ownership)
    with_spans = Lookup.of(_build_secret_spans(matches, ownership)).join_onto(
        matches.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left", null_safe=True
    )
    return with_spans.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame, ownership: Ownership = Ownership(), keep_examples: bool = False
) -> DataFrame:
    """Replace each secret value that ``scan_secrets`` finds in ``text`` with ``PLACEHOLDER``.

    Overlapping values share one placeholder. Examples are also redacted unless ``keep_examples`` is set, because a
    leaked key can be widely copied. All rows and other columns are preserved, and null texts stay null.
    """
    spans_to_redact = (
        F.filter("spans", lambda span: span["verdict"] != "example")
        if keep_examples
        else F.col("spans")
    )
    value_ranges = _build_secret_spans(
        _find_matches(docs, ownership), ownership
    ).select(*DOCUMENT_KEY, F.inline(spans_to_redact["value_bytes"]))
    preceding_window = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_end = value_ranges.withColumn(
        "resume", F.max("end").over(preceding_window)
    )
    gap_range = F.struct(
        F.coalesce("resume", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    retained_ranges = with_previous_end.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(
            F.collect_list(
                F.when(F.expr("resume IS NULL OR resume < start"), gap_range)
            )
        ).alias("stretches"),
        F.max("end").alias("rest"),
    )

    def extract_retained_segments(text_bytes: Column) -> Column:
        segments = F.transform(
            "stretches",
            lambda gap: F.substring(
                text_bytes, gap["start"] + 1, gap["end"] - gap["start"]
            ),
        )
        return F.array_append(segments, F.substr(text_bytes, F.col("rest") + 1)).cast(
            "array<string>"
        )

    # Bind the bytes once: slicing by code point would rescan the text for every span, and a binary column would be
    # copied for every span.
    retained_segments = F.transform(
        F.array(F.col("doc.text").cast("binary")), extract_retained_segments
    )[0]
    joined = join_document_results(docs, retained_ranges)
    return unpack_doc_struct(
        joined,
        docs.columns,
        text=F.coalesce(F.array_join(retained_segments, PLACEHOLDER), "doc.text"),
    )


def _find_matches(docs: DataFrame, ownership: Ownership) -> DataFrame:
    """Return each document's matches with their lengths and preceding gap lengths. Rejected matches have no digest."""

    def build_match_array(rank: int, rule: SecretPattern) -> Column:
        def build_match_struct(pair: Column) -> Column:
            match, gap = pair["found"], pair["gaps"]
            value = F.regexp_extract(match, rule.pattern, rule.value_group)
            return F.struct(
                F.lit(rank).alias("rank"),
                F.length(gap).alias("gap_chars"),
                F.octet_length(gap).alias("gap_bytes"),
                F.length(match).alias("length"),
                F.length(value).alias("value_length"),
                (F.size(F.array_distinct(F.split(value, ""))) >= _MIN_VARIETY).alias(
                    "is_varied"
                ),
                F.when(rule.accepts(value), F.sha2(value, 256)).alias("digest"),
            )

        raw_matches = F.col(rule.name)
        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(raw_matches))
        pairs = F.arrays_zip(raw_matches.alias("found"), gaps.alias("gaps"))
        return F.when(
            F.size(raw_matches) > 0, F.transform(pairs, build_match_struct)
        ).otherwise(F.array())

    owner_repo = F.struct(
        F.col(ownership.owner).alias("owner"),
        F.col(ownership.repository).alias("repository"),
    )
    with_matches = with_columns_once(
        docs.select(*key_columns(), owner_repo.alias("holder"), "text"),
        {
            rule.name: F.regexp_extract_all("text", F.lit(rule.pattern), 0)
            for rule in SECRET_PATTERNS
        },
    )
    all_matches = F.concat(
        *(build_match_array(rank, rule) for rank, rule in enumerate(SECRET_PATTERNS))
    )
    return materialize_as_parquet(
        with_matches.select(*DOCUMENT_KEY, "holder", all_matches.alias("matches"))
    )


def _build_secret_spans(matches: DataFrame, ownership: Ownership) -> DataFrame:
    """Return the reportable ``spans`` for each ``DOCUMENT_KEY`` that has at least one."""
    digest_owners = (
        matches.select("holder", F.explode("matches.digest").alias("digest"))
        .dropna(subset="digest")
        .distinct()
    )
    repos_per_owner = digest_owners.groupBy("digest", "holder.owner").count()
    ownership_counts = repos_per_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )

    cumulative_window = Window.partitionBy(*DOCUMENT_KEY, "rank").orderBy("pos")
    with_offsets = (
        matches.filter(F.size("matches") > 0)
        .dropDuplicates(list(DOCUMENT_KEY))
        .select(*DOCUMENT_KEY, F.posexplode("matches"))
        .select(*DOCUMENT_KEY, "pos", "col.*")
        .withColumn(
            "end", F.sum(F.col("gap_chars") + F.col("length")).over(cumulative_window)
        )
        .withColumn(
            "byte_end",
            F.sum(F.col("gap_bytes") + F.col("length"))
            .over(cumulative_window)
            .cast("int"),
        )
        .dropna(subset="digest")
    )
    with_counts = Lookup.of(ownership_counts.filter("repositories > 1")).join_onto(
        with_offsets, ["digest"], "left"
    )

    owners = F.col("owners")
    repositories = F.col("repositories")
    verdict = (
        F.when(
            (owners >= ownership.example_owners)
            & (repositories >= ownership.example_repositories),
            "example",
        )
        .when(~F.col("is_varied"), "weak")
        .when(owners == 1, "live")
        .otherwise("shared")
    )
    classified = with_counts.fillna(1, ["owners", "repositories"]).withColumns(
        {
            "start": F.col("end") - F.col("length"),
            "kind": F.lit([rule.name for rule in SECRET_PATTERNS])[F.col("rank")],
            "verdict": verdict,
            "value_bytes": F.expr(
                "struct(byte_end - value_length AS start, byte_end AS end)"
            ),
        }
    )
    reported = classified.filter(
        F.col("kind").isin(HIGH_CONFIDENCE_KINDS)
        | F.col("verdict").isin("live", "shared")
    )
    span = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        "verdict",
        "owners",
        "repositories",
        "digest",
        "value_bytes",
    )
    return reported.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
