"""Rule-based quality filtering with adaptive thresholds per language and source. Runs entirely in the JVM.

A fixed cutoff that suits one language or site discards ordinary pages of another. Here quantile sketches of each signal
are built per task and merged per group, and a document fails if it lies far outside its own group's quartiles.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import with_columns_once, materialize_as_parquet
from tallyhouse.joins import Lookup
from tallyhouse.llm.texts import WORD_PATTERN

GROUP = ("lang", "source")
SYMBOLS = "[#*$%&|<>]"

# Baseline checks that apply to every group.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Smaller groups fall back to their language's thresholds, and smaller languages to the corpus-wide ones.
MIN_GROUP_SIZE = 30

# A sketch's rank error is at most the group size divided by this value.
SKETCH_ACCURACY = 1000

_POSITION_MASK = (1 << 31) - 1


class Rule(NamedTuple):
    """A ``signal``, as SQL over the counts, may lie ``spreads`` interquartile ranges outside its quartiles.

    ``min_margin`` leaves room where nearly all documents of a group have the same value.
    """

    name: str
    signal: str
    min_margin: float
    two_sided: bool = False
    spreads: float = 3.0


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", 2.0, two_sided=True),
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.3),
)


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return ``compute_text_counts`` for each document, with the names of its ``broken_rules`` and a ``kept`` flag.

    A document is kept unless ``base_failed`` is set or it violates a rule; thresholds are inclusive. A null language or
    source is a regular group, and duplicate rows are counted separately. Empty input gives an empty result.
    """
    counts = materialize_as_parquet(compute_text_counts(docs))
    thresholds = Lookup.of(compute_adaptive_thresholds(counts, rules, min_group_size))
    corpus_row = thresholds.table.filter("depth = 0").first()
    joined = counts.withColumn(
        "bounds",
        F.lit(corpus_row and corpus_row["bounds"]).cast("array<array<double>>"),
    )
    for keys in (GROUP[:1], GROUP):
        level_bounds = thresholds.table.filter(F.col("depth") == len(keys)).select(
            *keys, F.col("bounds").alias("finer")
        )
        joined = Lookup(level_bounds, thresholds.size_bytes).join_onto(
            joined, keys, "left", null_safe=True
        )
        joined = joined.withColumn("bounds", F.coalesce("finer", "bounds")).drop(
            "finer"
        )
    bounds = F.col("bounds")
    violations = [
        F.when(~F.expr(rule.signal).between(bounds[i][0], bounds[i][1]), rule.name)
        for i, rule in enumerate(rules)
    ]
    evaluated = joined.select(
        *counts.columns, F.array_compact(F.array(*violations)).alias("broken_rules")
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def compute_adaptive_thresholds(
    counts: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute lower and upper ``bounds`` per rule from all documents that pass the baseline checks.

    ``depth`` is 2 for a language and source, 1 for a language and 0 for the corpus. Small groups are omitted.
    """
    sketches = [
        F.percentile_approx(F.expr(rule.signal), [0.25, 0.75], SKETCH_ACCURACY)
        for rule in rules
    ]
    groups = counts.filter("NOT base_failed").rollup(*GROUP)
    group_stats = groups.agg(
        (len(GROUP) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("documents"),
        F.array(*sketches).alias("quartiles"),
    )

    def compute_bounds(rule: Rule, quartiles: Column) -> Column:
        margin = F.greatest(
            rule.spreads * (quartiles[1] - quartiles[0]), F.lit(rule.min_margin)
        )
        return F.array(
            quartiles[0] - margin if rule.two_sided else F.lit(float("-inf")),
            quartiles[1] + margin,
        )

    rule_bounds = F.array(
        *(compute_bounds(rule, F.col("quartiles")[i]) for i, rule in enumerate(rules))
    )
    eligible_groups = group_stats.filter(
        (F.col("documents") >= min_group_size) | (F.col("depth") == 0)
    )
    return eligible_groups.select(
        *GROUP, "depth", "documents", rule_bounds.alias("bounds")
    )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, lang, source`` and the full-text counts used by the rules. Null text is treated as empty.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines containing a word), ``n_dup_lines``
    (those duplicating an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    ``base_failed`` flags documents that fail the baseline checks. Other columns are dropped.
    """
    tokenized = with_columns_once(
        docs.select("doc_id", *GROUP, F.coalesce("text", F.lit("")).alias("text")),
        {
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            **_repeated_trigram_columns(F.col("words")),
        },
    )
    repeated_positions = F.flatten(
        F.transform("repeated", lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(repeated_positions)),
    }
    with_counts = tokenized.select(
        "doc_id",
        *GROUP,
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return with_counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _repeated_trigram_columns(words: Column) -> dict[str, Column]:
    """Return the columns that derive ``repeated``, the start positions of trigrams that repeat in ``words``.

    Each trigram is packed into an integer, its hash in the high bits and its position in the low bits. Sorting these
    is cheap and makes equal trigrams adjacent. Only entries that share a hash are re-sorted by their text, which rules
    out hash collisions and makes the result exact.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_hash_and_position(pos: Column) -> Column:
        return F.xxhash64(*get_trigram(pos)).bitwiseAND(~_POSITION_MASK) + pos

    def has_duplicate_hash(entry: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            F.shiftright(F.get("hashed", index + offset), 31) for offset in (-1, 1)
        )
        return (prev_hash == F.shiftright(entry, 31)) | (
            next_hash == F.shiftright(entry, 31)
        )

    def to_trigram_struct(entry: Column) -> Column:
        pos = entry.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("triple"), pos.alias("place")
        )

    def has_duplicate_trigram(entry: Column, index: Column) -> Column:
        return entry["triple"].isin(
            [F.get("suspects", index + offset)["triple"] for offset in (-1, 1)]
        )

    positions = F.when(
        F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)
    ).otherwise(F.array())
    return {
        "unsorted": F.transform(positions, pack_hash_and_position),
        "hashed": F.sort_array("unsorted"),
        "suspects": F.sort_array(
            F.transform(F.filter("hashed", has_duplicate_hash), to_trigram_struct)
        ),
        "repeated": F.filter("suspects", has_duplicate_trigram)["place"],
    }
