"""Compute chart data for histograms, density curves, box plots and correlation matrices."""

import math
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ParameterError
from tallyhouse.joins import Lookup
from tallyhouse.operators.cleaning import drop_nulls
from tallyhouse.operators.outliers import IqrBounds
from tallyhouse.operators.quantiles import (
    QUARTILES,
    estimated_quantiles,
    group_quantiles,
)

HISTOGRAM_BINS = 50
CURVE_POINTS = 200

# Beyond this many bandwidths from its center, a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39

# Every value is within 1/64 bandwidth of a node, so each kernel can be expanded as a short power series around
# that node. Within the cutoff, 17 terms give a relative error of 1e-18; 3 terms give under 0.1% wherever the
# kernel contributes meaningfully to the curve. An odd number of terms keeps the series positive.
_NODES_PER_BANDWIDTH = 32
_EXACT_TERMS = 17
_ROUGH_TERMS = 3


class DistributionStats(NamedTuple):
    """Column statistics that determine histogram bin edges and kernel density bandwidth."""

    n: int
    low: float | None
    high: float | None
    bandwidth: float | None


def _distribution_aggregates(value: str) -> list[Column]:
    scott_bandwidth = F.stddev_samp(value) * F.pow(F.count(value), -0.2)
    return [
        F.count(value).alias("n"),
        F.min(value).cast("double").alias("low"),
        F.max(value).cast("double").alias("high"),
        scott_bandwidth.alias("bandwidth"),
    ]


def compute_distribution_stats(df: DataFrame, value: str) -> DistributionStats:
    """Compute ``DistributionStats`` for column ``value`` in a single scan."""
    return DistributionStats(*df.agg(*_distribution_aggregates(value)).first())


def _grid_point(
    low: float | Column, high: float | Column, steps: int, index: Column
) -> Column:
    """Return point ``index`` on a grid of ``steps`` equal intervals. The last point is exactly ``high``."""
    return F.when(index == steps, high).otherwise(index * ((high - low) / steps) + low)


def histogram(
    df: DataFrame,
    value: str,
    bins: int = HISTOGRAM_BINS,
    extent: DistributionStats | None = None,
) -> DataFrame:
    """Count values in equal-width bins over their range, keeping empty bins. The last bin includes its right edge."""
    if bins < 1:
        raise ParameterError(f"a histogram needs at least one bin, got {bins}")
    extent = extent or compute_distribution_stats(df, value)
    low, high = (extent.low, extent.high) if extent.n else (0.0, 0.0)
    if low == high:
        low, high = low - 0.5, high + 0.5
    x, index = F.col(value), F.col("index")
    start = _grid_point(low, high, bins, index)
    end = _grid_point(low, high, bins, index + 1)
    # Floating-point division can put an edge value one bin off, so correct the index against the reported edges.
    corrected_index = F.least(
        index - (x < start).cast("int") + (x >= end).cast("int"), F.lit(bins - 1)
    )
    binned = (
        drop_nulls(df, [value])
        .select(value, F.floor((x - low) / (high - low) * bins).alias("index"))
        .select(corrected_index.alias("index"), F.lit(1).alias("n"))
    )
    empty_bins = df.sparkSession.range(0, bins if extent.n else 0, 1, 1).select(
        "id", F.lit(0)
    )
    return (
        binned.union(empty_bins)
        .groupBy("index")
        .agg(F.sum("n").alias("n"))
        .select(
            (index + 1).cast("int").alias("bin_no"),
            start.alias("bin_start"),
            end.alias("bin_end"),
            "n",
        )
    )


def density_curve(
    df: DataFrame,
    value: str,
    num_points: int = CURVE_POINTS,
    bins: int = HISTOGRAM_BINS,
    extent: DistributionStats | None = None,
) -> DataFrame:
    """Evaluate the Gaussian KDE at evenly spaced points, with counts scaled to a histogram of ``bins`` bins.

    Results are accurate to double precision. Returns no rows if there are fewer than two distinct values.
    """
    extent = extent or compute_distribution_stats(df, value)
    stat_cols = {
        name: F.lit(stat).cast("double") for name, stat in extent._asdict().items()
    }
    values = (
        drop_nulls(df, [value])
        .filter(F.lit(extent.low != extent.high))
        .select(F.col(value).alias("value"))
    )
    curve = _sum_gaussian_kernels(
        values, [], lambda frame: frame.withColumns(stat_cols), num_points, _EXACT_TERMS
    )
    return curve.selectExpr(
        "point_no",
        "x",
        "density",
        f"density * n * ((high - low) / {bins}) AS scaled_count",
    )


def estimated_density_curves(
    df: DataFrame, key: str, value: str, num_points: int = CURVE_POINTS
) -> DataFrame:
    """Approximate the KDE per non-null ``key`` with at least two distinct values, to well within 1% of its peak."""
    values = drop_nulls(df, [key, value]).select(key, F.col(value).alias("value"))
    stats = Lookup.of(
        values.groupBy(key).agg(*_distribution_aggregates("value")).filter("low < high")
    )
    curves = _sum_gaussian_kernels(
        values,
        [key],
        lambda frame: stats.join_onto(frame, [key]),
        num_points,
        _ROUGH_TERMS,
    )
    return curves.select(key, "point_no", "n", "bandwidth", "x", "density")


def _sum_gaussian_kernels(
    df: DataFrame,
    keys: Sequence[str],
    with_stats: Callable[[DataFrame], DataFrame],
    num_points: int,
    num_terms: int,
) -> DataFrame:
    """Evaluate each density curve on its grid without cross joining values and grid points.

    Let u be a value's offset from its node and z a grid point's offset from that node, both in bandwidths.
    The kernel is exp(-z^2/2) exp(-u^2/2) exp(zu), and the power series of the last factor separates u from z.
    Rows can therefore be pre-aggregated into a few moments per node, and only the nodes are paired with grid
    points (the fast Gauss transform; Greengard and Strain, 1991).
    """
    if num_points < 2:
        raise ParameterError(f"a curve needs at least two points, got {num_points}")
    last_index = num_points - 1
    moments = (
        with_stats(df)
        .selectExpr(*keys, "(value - low) / bandwidth AS place")
        .selectExpr(
            "*",
            f"rint(place * {_NODES_PER_BANDWIDTH}) / {_NODES_PER_BANDWIDTH} AS node",
        )
        .selectExpr("*", "place - node AS u")
        .selectExpr("*", "exp(u * u / -2) AS weight")
        .groupBy(*keys, "node")
        .agg(
            *(
                F.expr(f"sum(weight{' * u' * power}) AS m{power}")
                for power in range(num_terms)
            )
        )
    )
    series = " + ".join(
        f"m{power} * pow(z, {power}) / {math.factorial(power)}"
        for power in range(num_terms)
    )
    start, stop = (
        f"(node {sign} {_KERNEL_CUTOFF}) * bandwidth / (high - low) * {last_index}"
        for sign in "-+"
    )
    # Node 0 (the minimum value) covers the whole grid, so points beyond every kernel's cutoff still get a row.
    indices = f"sequence(greatest(floor({start}), 0), if(node = 0, {last_index}, least(ceil({stop}), {last_index})))"
    return (
        with_stats(moments)
        .selectExpr("*", f"explode({indices}) AS index")
        .withColumn(
            "x", _grid_point(F.col("low"), F.col("high"), last_index, F.col("index"))
        )
        .selectExpr(
            "*", "int(index + 1) AS point_no", "(x - low) / bandwidth - node AS z"
        )
        .groupBy(*keys, *DistributionStats._fields, "point_no", "x")
        .agg(
            F.expr(
                f"sum(exp(z * z / -2) * ({series})) / (n * bandwidth * sqrt(2 * pi())) AS density"
            )
        )
    )


def box_plots(df: DataFrame, key: str, value: str, exact: bool = True) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count for each non-null ``key``.

    Whiskers extend to the most extreme values within the group's IQR bounds. If ``exact`` is false, the
    quartiles are approximated with a sketch; the other statistics are exact given those quartiles.
    """
    values = drop_nulls(df.select(key, F.col(value).cast("double")), [key, value])
    if exact:
        quartiles = group_quantiles(values, [key], value)
    else:
        quartiles = values.groupBy(key).agg(
            F.count("*").alias("n"), *estimated_quantiles(value)
        )
    in_bounds = IqrBounds(F.col("q1"), F.col("q3")).contains(value)
    return (
        Lookup.of(quartiles)
        .join_onto(values, [key])
        .groupBy(key, "n", *QUARTILES)
        .agg(
            F.least(F.min(F.when(in_bounds, F.col(value))), "q1").alias("whisker_low"),
            F.greatest(F.max(F.when(in_bounds, F.col(value))), "q3").alias(
                "whisker_high"
            ),
            F.count_if(~in_bounds).alias("outliers"),
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of ``columns``, using rows where both are non-null.

    The result is null if either column is constant over those rows, whereas Spark's ``corr`` would raise.
    """
    cells = []
    for a, b in combinations_with_replacement(columns, 2):
        # Merging partial aggregates introduces rounding error, so detect constant columns using min and max.
        paired_a = F.when(F.isnotnull(b), F.col(a))
        paired_b = F.when(F.isnotnull(a), F.col(b))
        both_vary = (F.min(paired_a) < F.max(paired_a)) & (
            F.min(paired_b) < F.max(paired_b)
        )
        denominator = F.when(both_vary, F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))
        stats = F.regr_count(a, b).alias("n"), F.try_divide(
            F.regr_sxy(a, b), denominator
        ).alias("correlation")
        for first, second in dict.fromkeys([(a, b), (b, a)]):
            cells.append(
                F.struct(
                    F.lit(first).alias("column_a"),
                    F.lit(second).alias("column_b"),
                    *stats,
                )
            )
    matrix = df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    r = F.col("correlation")
    is_perfect = (F.col("column_a") == F.col("column_b")) | (F.abs(r) > 1)
    return matrix.withColumn(
        "correlation", F.when(is_perfect, F.signum(r)).otherwise(r)
    )
