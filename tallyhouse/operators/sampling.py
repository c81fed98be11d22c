"""Deterministic, exact-size random samples that depend only on the row keys and the seed.

``sample`` and ``randomSplit`` give approximate sizes and vary with the partitioning. This module hashes each
row's key and selects the k smallest hashes. The k-th smallest is found by counting rows by progressively
longer hash prefixes. Sampling is then a filter against a constant: no rows are shuffled, and a retried task
selects the same rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataError, ParameterError

DEFAULT_SEED = 42
SAMPLE_SIZE = 50_000
MIN_SAMPLE_SIZE = 100
TEST_FRACTION = 0.2
TEST_FRACTION_RANGE = (0.05, 0.5)

# Each scan resolves this many bits of the cutoff hash, until few enough candidates are left to sort.
PREFIX_BITS = 12
MAX_CANDIDATES = 100_000


@dataclass(frozen=True)
class Split:
    """A train/test split: labelled ``rows`` with an ``is_test`` column, and the row count of each set."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("is_test"))


def sample_exact(
    df: DataFrame,
    keys: Sequence[str],
    size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or all if there are fewer. ``keys`` must be unique."""
    if size < MIN_SAMPLE_SIZE:
        raise ParameterError(
            f"a sample needs at least {MIN_SAMPLE_SIZE} rows, got {size}"
        )
    is_sampled, _, _ = _build_sample_predicate(
        df, keys, seed, lambda row_count: min(size, row_count)
    )
    return df.filter(is_sampled)


def check_test_fraction(fraction: float) -> None:
    """Raise ``ParameterError`` if ``fraction`` is outside ``TEST_FRACTION_RANGE``."""
    min_fraction, max_fraction = TEST_FRACTION_RANGE
    if not min_fraction <= fraction <= max_fraction:
        raise ParameterError(
            f"the test fraction must be from {min_fraction} to {max_fraction}, got {fraction}"
        )


def split_train_test(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    min_rows: int = 20,
) -> Split:
    """Hold out exactly ``fraction`` of the rows with a non-null ``target``, rounded up. ``keys`` must be unique."""
    check_test_fraction(fraction)

    def compute_test_size(row_count: int) -> int:
        if row_count < min_rows:
            raise DataError(
                f"a split needs at least {min_rows} rows with {target}, found {row_count}"
            )
        # Use exact arithmetic, because 0.07 * 100 is slightly above 7 in floating point.
        return math.ceil(Fraction(str(fraction)) * row_count)

    labelled_df = df.filter(F.isnotnull(target))
    is_test, test_count, row_count = _build_sample_predicate(
        labelled_df, keys, seed, compute_test_size
    )
    return Split(
        labelled_df.withColumn("is_test", is_test), row_count - test_count, test_count
    )


def _build_sample_predicate(
    df: DataFrame, keys: Sequence[str], seed: int, size_fn: Callable[[int], int]
) -> tuple[Column, int, int]:
    """Return a predicate matching exactly ``size_fn(row_count)`` rows, the sample size and the total row count."""
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), *keys)
    shift = 64 - PREFIX_BITS
    prefixes, counts = _count_prefixes(df, F.shiftright(key_hash, shift))
    row_count = int(counts.sum())
    size = size_fn(row_count)
    if size in (0, row_count):
        return F.lit(size > 0), size, row_count

    rank = size
    while True:
        index = int(np.searchsorted(np.cumsum(counts), rank))
        rank -= int(counts[:index].sum())
        candidates_df = df.filter(F.shiftright(key_hash, shift) == int(prefixes[index]))
        if counts[index] <= MAX_CANDIDATES:
            break
        if shift == 0:
            raise DataError(
                f"{', '.join(keys)} must identify a row, but {counts[index]} rows share one value"
            )
        shift = max(shift - PREFIX_BITS, 0)
        prefixes, counts = _count_prefixes(candidates_df, F.shiftright(key_hash, shift))

    # The keys break ties in the rare case of a hash collision.
    sort_key = F.struct(key_hash, *keys)
    sort_keys_df = candidates_df.select(sort_key.alias("ticket"))
    cutoff_row = (
        sort_keys_df.orderBy("ticket").limit(rank).agg(F.max("ticket")).first()[0]
    )
    cutoff = F.struct(*map(F.lit, cutoff_row)).cast(
        sort_keys_df.schema["ticket"].dataType
    )
    return sort_key <= cutoff, size, row_count


def _count_prefixes(df: DataFrame, prefix: Column) -> tuple[np.ndarray, np.ndarray]:
    prefix_counts = (
        df.groupBy(prefix.alias("prefix")).count().toArrow().sort_by("prefix")
    )
    return prefix_counts["prefix"].to_numpy(), prefix_counts["count"].to_numpy()
