"""Tukey's fence: values more than 1.5 interquartile ranges beyond the quartiles are outliers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataError
from tallyhouse.frames import create_local_dataframe
from tallyhouse.joins import Lookup
from tallyhouse.operators.quantiles import (
    Distribution,
    run_exact_rank_query,
    estimated_quantiles,
    exact_quantiles,
    group_quantiles,
)
from tallyhouse.session import run_concurrently

IQR_MULTIPLIER = 1.5
IQR_BOUNDS_SCHEMA = (
    "q1 double, q3 double, iqr double, lower_bound double, upper_bound double"
)

_IQR_QUARTILES = {"q1": 0.25, "q3": 0.75}


@dataclass(frozen=True)
class IqrBounds:
    """Outlier bounds derived from Q1 and Q3: scalars for global bounds, or columns for per-group bounds.

    Global bounds appear in the query plan as two literals, so the filter needs no join and, on a numeric
    column, is pushed down to the file scan.
    """

    q1: float | Column
    q3: float | Column

    @property
    def iqr(self) -> float | Column:
        return self.q3 - self.q1

    @property
    def lower(self) -> float | Column:
        return self.q1 - IQR_MULTIPLIER * self.iqr

    @property
    def upper(self) -> float | Column:
        return self.q3 + IQR_MULTIPLIER * self.iqr

    def contains(self, value: str) -> Column:
        """Return whether column ``value`` is within the bounds (inclusive), or null for null input."""
        return F.col(value).between(self.lower, self.upper)

    def figures(self) -> tuple:
        """Return the quartiles, IQR and bounds in ``IQR_BOUNDS_SCHEMA`` order."""
        return self.q1, self.q3, self.iqr, self.lower, self.upper


def exact_fence(df: DataFrame, value: str) -> IqrBounds:
    """Compute IQR bounds from the exact quartiles of ``value``. Raise if there are no values or the IQR is 0."""
    return build_iqr_bounds(
        value, *exact_quantiles(df, [value], list(_IQR_QUARTILES.values()))[value]
    )


def estimated_fence(df: DataFrame, value: str) -> IqrBounds:
    """Approximate ``exact_fence`` in a single scan, using quartiles with a small rank error."""
    return build_iqr_bounds(
        value, *df.agg(*estimated_quantiles(value, _IQR_QUARTILES)).first()
    )


def build_iqr_bounds(value: str, q1: float | None, q3: float | None) -> IqrBounds:
    """Build IQR bounds from precomputed quartiles of ``value``. Raise if there are no values or the IQR is 0."""
    if q1 is None:
        raise DataError(f"{value} holds no numbers, so it has no quartiles")
    if q1 == q3:
        raise DataError(
            f"the interquartile range of {value} is 0, so it gives no fence"
        )
    return IqrBounds(q1, q3)


def remove_outliers(df: DataFrame, value: str) -> DataFrame:
    """Drop rows where ``value`` is null or outside its exact IQR bounds. The filter is applied only once."""
    return df.filter(exact_fence(df, value).contains(value))


def audit_outliers(df: DataFrame, value: str, bounds: IqrBounds) -> DataFrame:
    """Return one row with the IQR bounds and the total, null, outlier and retained row counts."""
    names = ("q1", "q3", "iqr", "lower_bound", "upper_bound")
    return df.agg(
        *(
            F.lit(stat).alias(name)
            for name, stat in zip(names, bounds.figures(), strict=True)
        ),
        F.count("*").alias("rows_before"),
        F.count_if(F.col(value).isNull()).alias("null_amounts"),
        F.count_if(~bounds.contains(value)).alias("outliers"),
        F.count_if(bounds.contains(value)).alias("rows_after"),
    )


def audit_group_outliers(df: DataFrame, key: str, value: str) -> DataFrame:
    """Compute IQR bounds per ``key`` and count values outside the group bounds, the global bounds, and both."""
    values = df.select(key, value).filter(F.col(value).isNotNull())
    global_quartiles, quartile_lookup = run_concurrently(
        df.sparkSession,
        lambda: exact_quantiles(values, [value], list(_IQR_QUARTILES.values()))[value],
        lambda: Lookup.of(group_quantiles(values, [key], value, _IQR_QUARTILES)),
    )
    group_bounds = IqrBounds(F.col("q1"), F.col("q3"))
    global_bounds = IqrBounds(
        *(F.lit(quartile).cast("double") for quartile in global_quartiles)
    )
    return (
        quartile_lookup.join_onto(values, [key], null_safe=True)
        .groupBy(
            key,
            "n",
            group_bounds.lower.alias("lower_bound"),
            group_bounds.upper.alias("upper_bound"),
        )
        .agg(
            F.count_if(~group_bounds.contains(value)).alias("own_outliers"),
            F.count_if(~global_bounds.contains(value)).alias("global_outliers"),
            F.count_if(
                ~group_bounds.contains(value) & ~global_bounds.contains(value)
            ).alias("both_outliers"),
        )
    )


def trim_until_stable(df: DataFrame, value: str) -> DataFrame:
    """Recompute IQR bounds and trim outliers until none remain, returning one summary row per iteration.

    The retained values always form a contiguous range of ranks, so all iterations query the same
    distribution and share a few scans instead of each filtering the table again.
    """

    def run_iterations(distribution: Distribution) -> list[tuple]:
        history, ranks = [], range(distribution.count)
        while ranks:
            bounds = IqrBounds(
                *(distribution.quantile(p, ranks) for p in _IQR_QUARTILES.values())
            )
            inlier_ranks = distribution.ranks_between(bounds.lower, bounds.upper)
            retained_ranks = range(
                max(ranks.start, inlier_ranks.start), min(ranks.stop, inlier_ranks.stop)
            )
            num_removed = len(ranks) - len(retained_ranks)
            iteration = len(history) + 1
            history.append(
                (
                    iteration,
                    len(ranks),
                    bounds.q1,
                    bounds.q3,
                    bounds.lower,
                    bounds.upper,
                    num_removed,
                )
            )
            if not num_removed:
                break
            ranks = retained_ranks
        return history

    return create_local_dataframe(
        df.sparkSession,
        run_exact_rank_query(df, [value], run_iterations)[value],
        "round_no int, rows_in bigint, q1 double, q3 double, "
        "lower_bound double, upper_bound double, removed bigint",
    )
