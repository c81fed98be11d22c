"""Exact quantiles without a global sort or collecting the data on one node.

Spark's ``percentile`` holds every distinct value of a group in the memory of one task. This module first
builds a histogram with narrow logarithmic buckets, which allows map-side aggregation. The counts identify
the buckets containing the target ranks, and only those are split by the next scan. Two scans handle millions
of rows and three handle a trillion. A value that repeats a billion times is simply a zero-width bucket.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import ParameterError
from tallyhouse.frames import checkpoint_with_metrics
from tallyhouse.joins import Lookup, size_in_bytes

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY. One task merges a group's
# sketches, so they are kept as small as possible while staying safely within a 0.1% error.
SKETCH_ACCURACY = 2_500

# Buckets are 0.4% wide. The full double range needs fewer than 750,000, and monetary values a few thousand.
BANDS_PER_E_FOLD = 256

# Each group has its own buckets, so they are wider to keep map-side aggregation effective.
GROUP_BANDS_PER_E_FOLD = 32

# Maximum sub-buckets per range in one scan. A range with at most this many rows is split by distinct value.
FAN_OUT = 65_536

_RANGES_PER_SCAN = 64

Answer = TypeVar("Answer")


class ValueRange(NamedTuple):
    """A histogram bucket of ``rows`` values with minimum ``low`` and maximum ``high``."""

    low: float
    high: float
    rows: int


class Distribution:
    """A histogram of one column, stored as row counts over sorted, disjoint ranges.

    A query that falls strictly inside a range returns an estimate and marks the range for
    refinement. ``run_exact_rank_query`` repeats the query until no estimate is needed.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, rows: np.ndarray):
        order = np.argsort(low)
        self._low = low[order]
        self._high = high[order]
        self._rows = rows[order]
        self._before = np.concatenate([[0], np.cumsum(self._rows)])
        self._doubts: dict[int, None] = {}
        self.count = int(self._before[-1])

    def value_at(self, rank: int) -> float:
        """Return the value at zero-based position ``rank`` in sorted order."""
        index = int(np.searchsorted(self._before, rank, side="right")) - 1
        low, high, row_count = self._range(index)
        offset = rank - int(self._before[index])
        if offset == 0 or low == high:
            return low
        if offset == row_count - 1:
            return high
        self._doubts[index] = None
        return low + (high - low) * (offset / (row_count - 1))

    def quantile(self, probability: float, ranks: range | None = None) -> float | None:
        """Return the linearly interpolated quantile of all values or those at ``ranks``, or None if empty."""
        ranks = range(self.count) if ranks is None else ranks
        if not ranks:
            return None
        position = probability * (len(ranks) - 1)
        lower = self.value_at(ranks[math.floor(position)])
        upper = self.value_at(ranks[math.ceil(position)])
        return lower + (upper - lower) * (position % 1)

    def ranks_between(self, lower: float, upper: float) -> range:
        """Return the ranks of the values between ``lower`` and ``upper``, inclusive."""
        return range(
            self._count_below(lower), self._count_below(math.nextafter(upper, math.inf))
        )

    def _count_below(self, threshold: float) -> int:
        index = int(np.searchsorted(self._high, threshold))
        if index == len(self._low) or threshold <= self._low[index]:
            return int(self._before[index])
        self._doubts[index] = None
        low, high, row_count = self._range(index)
        return int(self._before[index]) + math.ceil(
            (threshold - low) / (high - low) * (row_count - 1)
        )

    def _range(self, index: int) -> ValueRange:
        return ValueRange(
            float(self._low[index]), float(self._high[index]), int(self._rows[index])
        )

    def doubtful_ranges(self) -> list[ValueRange]:
        """Return the ranges to split in the next scan: the first ones marked for refinement."""
        return [self._range(index) for index in list(self._doubts)[:_RANGES_PER_SCAN]]

    def refined(self, sub_buckets: "Distribution") -> "Distribution":
        """Return a copy with the ranges from ``doubtful_ranges`` replaced by their ``sub_buckets``."""
        keep_mask = ~np.isin(
            self._low, [value_range.low for value_range in self.doubtful_ranges()]
        )
        return Distribution(
            np.concatenate([self._low[keep_mask], sub_buckets._low]),
            np.concatenate([self._high[keep_mask], sub_buckets._high]),
            np.concatenate([self._rows[keep_mask], sub_buckets._rows]),
        )


def run_exact_rank_query(
    df: DataFrame, columns: Sequence[str], query: Callable[[Distribution], Answer]
) -> dict[str, Answer]:
    """Evaluate a rank or value ``query`` exactly for each column, sharing scans across columns.

    Nulls, NaN and infinities are skipped. ``df`` is scanned more than once, so it must be deterministic.
    """
    doubles = F.array(*(F.col(name).cast("double") for name in columns))
    values_df = df.select(F.posexplode(doubles).alias("column_no", "value")).filter(
        _is_finite("value")
    )
    histograms = _collect_bucket_counts(
        values_df, _band("value", BANDS_PER_E_FOLD), len(columns)
    )
    while True:
        results = [query(histogram) for histogram in histograms]
        split_clauses = [
            _range_split_clause(column_index, value_range)
            for column_index, histogram in enumerate(histograms)
            for value_range in histogram.doubtful_ranges()
        ]
        if not split_clauses:
            return dict(zip(columns, results, strict=True))
        refinements = _collect_bucket_counts(
            values_df, F.expr(f"CASE {' '.join(split_clauses)} END"), len(columns)
        )
        histograms = [
            histogram.refined(buckets)
            for histogram, buckets in zip(histograms, refinements, strict=True)
        ]


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles, interpolated at position p(n-1). They are None if it has no values."""
    _check_probabilities(probabilities)
    return run_exact_rank_query(
        df, columns, lambda histogram: [histogram.quantile(p) for p in probabilities]
    )


def _check_probabilities(probabilities: Sequence[float]) -> None:
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ParameterError(f"quantiles run from 0 to 1, got {list(probabilities)}")


def _is_finite(value: str) -> str:
    return f"abs({value}) < double('inf')"


def _band(value: str, buckets_per_e_fold: int) -> Column:
    """Return a log-scale bucket ID, non-decreasing in ``value``. Buckets never mix signs, and zero has its own."""
    shifted_log = f"(ln(abs({value})) + 750)"
    return F.expr(
        f"coalesce(signum({value}) * floor({shifted_log} * {buckets_per_e_fold}), 0)"
    )


def _range_aggregates(value: str) -> list[Column]:
    return [
        F.expr(f"min({value}) AS _low"),
        F.expr(f"max({value}) AS _high"),
        F.expr("count(*) AS _rows"),
    ]


def _range_split_clause(column_index: int, value_range: ValueRange) -> str:
    """Build the SQL WHEN clause that maps each value in a range to the lower bound of its sub-bucket."""
    low, high, width = (
        f"({x!r}D)"
        for x in (value_range.low, value_range.high, value_range.high - value_range.low)
    )
    fraction = f"least(floor((value - {low}) / {width} * {FAN_OUT}), {FAN_OUT - 1}) / {FAN_OUT}"
    bucket = (
        "value"
        if value_range.rows <= FAN_OUT
        else f"if(value = {high}, value, {low} + {fraction} * {width})"
    )
    return f"WHEN column_no = {column_index} AND value >= {low} AND value <= {high} THEN {bucket}"


def _collect_bucket_counts(
    values_df: DataFrame, bucket: Column, columns: int
) -> list[Distribution]:
    bucketed_df = values_df.withColumn("part", bucket).filter("part IS NOT NULL")
    bucket_counts = (
        bucketed_df.groupBy("column_no", "part")
        .agg(*_range_aggregates("value"))
        .drop("part")
        .toArrow()
    )
    column_indices, *stats = (column.to_numpy() for column in bucket_counts.columns)
    return [
        Distribution(*(stat[column_indices == index] for stat in stats))
        for index in range(columns)
    ]


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact quantiles per group, returning ``keys``, ``n`` and a column per name in ``probabilities``.

    The ranges stay in a DataFrame, so the number and size of groups are unbounded. Windows run only over a
    group's buckets or one range's sub-buckets, never over input rows. Null keys form their own groups.
    """
    _check_probabilities(list(probabilities.values()))
    values_df = df.select(*keys, F.col(value).cast("double").alias("_value")).filter(
        _is_finite("_value")
    )
    values_df = values_df.withColumn("_band", _band("_value", GROUP_BANDS_PER_E_FOLD))
    positions = {
        name: f"((n - 1) * {float(probability)!r}D)"
        for name, probability in probabilities.items()
    }
    has_target_rank = " OR ".join(
        _contains_rank_sql(f"{fn}{pos}")
        for pos in positions.values()
        for fn in ("floor", "ceil")
    )

    ranges_df = (
        values_df.groupBy(*keys, "_band")
        .agg(*_range_aggregates("_value"))
        .withColumns(
            {
                "n": F.sum("_rows").over(Window.partitionBy(*keys)),
                "_before": _preceding_row_count(keys),
            }
        )
        .filter(has_target_rank)
    )
    max_range_rows = math.inf
    while max_range_rows > FAN_OUT:
        ranges_df, metrics = checkpoint_with_metrics(
            ranges_df,
            size=size_in_bytes(ranges_df),
            largest=F.expr("max(if(_low < _high, _rows, 0))"),
        )
        max_range_rows = metrics["largest"]
        if not max_range_rows:
            break
        refined_df = _split_group_ranges(
            values_df, Lookup(ranges_df.filter("_low < _high"), metrics["size"]), keys
        )
        ranges_df = ranges_df.filter("_low = _high").unionByName(
            refined_df.filter(has_target_rank)
        )

    def interpolate(pos: str) -> Column:
        lower, upper = (
            f"max(if({_contains_rank_sql(f'{fn}{pos}')}, _low, NULL))"
            for fn in ("floor", "ceil")
        )
        return F.expr(f"{lower} + ({upper} - {lower}) * ({pos} % 1)")

    return ranges_df.groupBy(*keys, "n").agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )


def _contains_rank_sql(rank: str) -> str:
    """Build a SQL predicate that checks whether a group's range contains ``rank``."""
    return f"({rank} >= _before AND {rank} < _before + _rows)"


def _preceding_row_count(partition_keys: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_rows").over(window) - F.col("_rows")


def _split_group_ranges(
    values_df: DataFrame, range_lookup: Lookup, keys: Sequence[str]
) -> DataFrame:
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    bucket_index = F.floor(F.try_divide(value - low, high - low) * FAN_OUT)
    bucket = F.when(F.col("_rows") <= FAN_OUT, value).otherwise(bucket_index)
    return (
        range_lookup.join_onto(values_df, [*keys, "_band"], null_safe=True)
        .filter(value.between(low, high))
        .groupBy(*keys, "_band", "n", "_before", bucket.alias("_part"))
        .agg(*_range_aggregates("_value"))
        .withColumn(
            "_before", F.col("_before") + _preceding_row_count([*keys, "_before"])
        )
        .drop("_part")
    )


def estimated_quantiles(
    value: str | Column, probabilities: Mapping[str, float] = QUARTILES
) -> list[Column]:
    """Return one named aggregate per approximate quantile, all sharing a mergeable sketch of bounded size."""
    sketch = F.percentile_approx(value, list(probabilities.values()), SKETCH_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]
