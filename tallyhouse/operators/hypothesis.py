"""Welch's t-test and Pearson's chi-square test. Rows are aggregated to moments or cell counts in a single scan."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataError
from tallyhouse.frames import (
    checkpoint_with_metrics,
    create_local_dataframe,
    repartition_if_needed,
)
from tallyhouse.functions.p_values import (
    SIGNIFICANCE_LEVEL,
    chi_square_p_value,
    is_significant,
    student_t_p_value,
)
from tallyhouse.operators.cleaning import cohort, drop_nulls
from tallyhouse.operators.ranking import with_row_number


def welch_test(
    df: DataFrame, key: str, value: str, group_a: str, group_b: str
) -> DataFrame:
    """Compare two group means with a two-sided Welch's t-test (unequal variances), returning one row."""
    samples = cohort(df, key, [group_a, group_b], value)
    a, b = (F.when(F.col(key) == group, F.col(value)) for group in (group_a, group_b))
    moments = samples.agg(*_moment_aggregates(a, "_a"), *_moment_aggregates(b, "_b"))
    stats = moments.first()
    if min(stats.n_a, stats.n_b) < 2:
        raise DataError(
            f"a t test needs two values per group; {group_a} has {stats.n_a}, {group_b} {stats.n_b}"
        )
    prefix = f"At the {SIGNIFICANCE_LEVEL} level, the mean {value} of {group_a} and {group_b}"
    results = _welch_test_from_moments(
        create_local_dataframe(df.sparkSession, [stats], moments.schema), []
    )
    return _with_interpretation(
        results,
        f"{prefix} differs significantly.",
        f"{prefix} does not differ significantly.",
    )


def welch_tests_between_groups(df: DataFrame, key: str, value: str) -> DataFrame:
    """Run pairwise Welch's t-tests between non-null keys with at least two values; ``<key>_a`` sorts first.

    Only per-group aggregates are joined, never raw rows. Each group is exploded to the positions after its
    own and joined on position, so the pairs are distributed across tasks as an ordinary equi-join.
    """
    groups = (
        drop_nulls(df, [key, value])
        .groupBy(key)
        .agg(*_moment_aggregates(F.col(value), ""))
        .filter(F.col("n") > 1)
    )
    numbered = with_row_number(groups.orderBy(key), "position")
    num_groups = numbered.count()
    a, b = (
        numbered.toDF(*(f"{name}_{side}" for name in numbered.columns)) for side in "ab"
    )
    later_positions = F.explode(F.sequence(F.col("position_a") + 1, F.lit(num_groups)))
    left_groups = repartition_if_needed(
        a.filter(F.col("position_a") < num_groups), "position_a"
    )
    pairs = left_groups.withColumn("position_b", later_positions).join(b, "position_b")
    return _welch_test_from_moments(pairs, [f"{key}_a", f"{key}_b"])


def welch_tests_against_rest(df: DataFrame, key: str, value: str) -> DataFrame:
    """Run a one-vs-rest Welch's t-test of each non-null key (a) against all other non-null keys combined (b).

    A key is skipped unless both sides have at least two values. The moments of the rest are the overall
    moments minus the group's. That would cause catastrophic cancellation for a group with nearly all of the
    rows or variance, so the dominant group is aggregated separately and added to the others instead.
    """
    n, mean = F.col("n_a"), F.col("mean_a")
    summaries = (
        drop_nulls(df, [key, value])
        .groupBy(key)
        .agg(*_moment_aggregates(F.col(value), "_a"))
    )
    groups, metrics = checkpoint_with_metrics(
        summaries, n=F.sum(n), mean=F.sum(n * mean) / F.sum(n)
    )
    ss_within = (n - 1) * F.col("var_a")
    total_n = F.lit(metrics["n"])
    grand_mean = F.lit(metrics["mean"])
    ss_contribution = ss_within + (mean - grand_mean) ** 2 * n * F.try_divide(
        total_n, total_n - n
    )
    is_dominant = F.col(key) == F.lit(
        groups.agg(F.max_by(key, ss_contribution)).first()[0]
    )
    other_groups = groups.filter(~is_dominant)
    shift = F.lit(other_groups.agg(F.max_by(mean, n)).first()[0])
    terms = [n * (mean - shift), ss_within + n * (mean - shift) ** 2]
    sums = groups.agg(
        *(
            F.sum(F.when(mask, term))
            for mask in (~is_dominant, is_dominant)
            for term in terms
        )
    ).first()
    rest_sum, rest_sum_sq = (
        F.lit(others_sum)
        + F.when(is_dominant, 0.0).otherwise(F.lit(dominant_sum) - term)
        for term, others_sum, dominant_sum in zip(terms, sums[:2], sums[2:])
    )
    rest_n = total_n - n
    rest_var = F.greatest(
        (rest_sum_sq - rest_sum**2 / rest_n) / (rest_n - 1), F.lit(0.0)
    )
    testable = groups.filter((n > 1) & (rest_n > 1))
    return _welch_test_from_moments(
        testable.withColumns(
            {"n_b": rest_n, "mean_b": shift + rest_sum / rest_n, "var_b": rest_var}
        ),
        [key],
    )


def _moment_aggregates(value: Column, suffix: str) -> list[Column]:
    # Force zero variance for constant groups, since merging partial aggregates can introduce rounding error.
    variance = F.when(F.min(value) < F.max(value), F.var_samp(value)).otherwise(0.0)
    return [
        F.count(value).alias(f"n{suffix}"),
        F.avg(value).alias(f"mean{suffix}"),
        variance.alias(f"var{suffix}"),
    ]


def _welch_test_from_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    n_a, n_b = F.col("n_a"), F.col("n_b")
    se_squared_a = F.col("var_a") / n_a
    se_squared_b = F.col("var_b") / n_b
    se_squared = se_squared_a + se_squared_b
    results = moments.select(
        *keys,
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        F.try_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(se_squared)).alias(
            "t_statistic"
        ),
        F.try_divide(
            se_squared**2, se_squared_a**2 / (n_a - 1) + se_squared_b**2 / (n_b - 1)
        ).alias("dof"),
    )
    return _with_p_value(results, student_t_p_value(F.col("t_statistic"), F.col("dof")))


def _with_p_value(results: DataFrame, p_value: Column) -> DataFrame:
    return results.withColumn("p_value", p_value).withColumn(
        "significant", is_significant(F.col("p_value"))
    )


def _with_interpretation(
    results: DataFrame, if_significant: str, otherwise: str
) -> DataFrame:
    return results.withColumn(
        "interpretation",
        F.when(F.col("significant"), if_significant).otherwise(otherwise),
    )


def contingency_table(df: DataFrame, a: str, b: str) -> DataFrame:
    """Cross-tabulate ``a`` by ``b`` over rows where both are non-null, including zero-count cells.

    Each cell has the ``observed`` count, the marginal totals ``<a>_total`` and ``<b>_total``, the grand total
    ``n``, and the ``expected`` count under independence. The grid is built from the marginals with equi-joins
    on position, so its cost scales with the output size rather than the input row count.
    """
    counts = drop_nulls(df, [a, b]).groupBy(a, b).agg(F.count("*").alias("observed"))
    cells, metrics = checkpoint_with_metrics(counts, n=F.sum("observed"))
    a_totals, b_totals = (
        cells.groupBy(key).agg(F.sum("observed").alias(f"{key}_total"))
        for key in (a, b)
    )
    b_totals = with_row_number(b_totals.orderBy(b), "position")
    positions = F.explode(F.sequence(F.lit(1), F.lit(b_totals.count())))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    grid = (
        a_totals.repartition(num_partitions, a)
        .withColumn("position", positions)
        .join(b_totals, "position")
    )
    n = F.lit(metrics["n"]).cast("bigint")
    return grid.join(cells, [a, b], "left").select(
        a,
        b,
        F.coalesce("observed", F.lit(0)).alias("observed"),
        f"{a}_total",
        f"{b}_total",
        n.alias("n"),
        (F.col(f"{a}_total").cast("double") * F.col(f"{b}_total") / n).alias(
            "expected"
        ),
    )


def _yates_chi_square(
    observed: Column, a_total: Column, b_total: Column, n: Column
) -> Column:
    """Compute Yates' chi-square from one cell, since all cells of a 2x2 table share ``|observed - expected|``."""
    a_total = a_total.cast("double")
    n = n.cast("double")
    deviation = F.greatest(F.abs(observed - a_total * b_total / n) - 0.5, F.lit(0.0))
    return F.try_divide(
        deviation**2 * n**3, a_total * b_total * (n - a_total) * (n - b_total)
    )


def chi_square_cell_tests(df: DataFrame, a: str, b: str) -> DataFrame:
    """Test each cell of ``contingency_table`` against the rest, as a 2x2 table with Yates' correction."""
    chi2 = _yates_chi_square(
        F.col("observed"), F.col(f"{a}_total"), F.col(f"{b}_total"), F.col("n")
    )
    results = contingency_table(df, a, b).select(
        a, b, "observed", "expected", chi2.alias("chi2")
    )
    return _with_p_value(results, chi_square_p_value(F.col("chi2"), F.lit(1)))


def chi_square_tests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Test each pair of ``columns`` for independence, using rows where both are non-null.

    Yates' continuity correction applies only with one degree of freedom. If either column has fewer than two
    levels, the test statistics are null.
    """
    pairs = list(combinations(columns, 2))
    levels = [F.array(*(F.col(name).cast("string") for name in pair)) for pair in pairs]
    paired = df.select(F.posexplode(F.array(*levels)).alias("pair", "levels"))
    paired = drop_nulls(
        paired.selectExpr("pair", "levels[0] AS a", "levels[1] AS b"), ["a", "b"]
    )
    totals = F.array(
        *(
            F.expr(f"sum(if(pair = {pair_index}, observed, 0))")
            for pair_index in range(len(pairs))
        )
    )
    cells, metrics = checkpoint_with_metrics(
        paired.groupBy("pair", "a", "b").agg(F.count("*").alias("observed")), n=totals
    )
    stats = _aggregate_chi_square_stats(
        cells.withColumn("n", F.get(F.lit(metrics["n"]), "pair").cast("bigint"))
    )

    pair_rows = [(pair_index, *pair) for pair_index, pair in enumerate(pairs)]
    column_pairs = create_local_dataframe(
        df.sparkSession, pair_rows, "pair int, column_a string, column_b string"
    )
    dof = F.nullif((F.col("levels_a") - 1) * (F.col("levels_b") - 1), F.lit(0))
    results = column_pairs.join(stats, "pair", "left").select(
        "column_a",
        "column_b",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n", "levels_a", "levels_b")
        ),
        F.when(dof == 1, F.col("yates")).when(dof > 1, F.col("pearson")).alias("chi2"),
        dof.alias("dof"),
        "min_expected",
    )
    return _with_p_value(results, chi_square_p_value(F.col("chi2"), F.col("dof")))


def _aggregate_chi_square_stats(cells: DataFrame) -> DataFrame:
    """Compute table dimensions and chi-square statistics per ``pair``, using only the non-zero cells.

    A zero-count cell contributes its expected count to Pearson's statistic, and those contributions sum to the
    grand total ``n`` minus the expected counts of the non-zero cells. The subtraction uses exact integer
    arithmetic to avoid catastrophic cancellation.
    """
    with_margins = cells
    for side, other in (("a", "b"), ("b", "a")):
        margin_aggs = F.sum("observed").alias(f"{side}_total"), F.min(other).alias(
            f"{side}_first"
        )
        with_margins = with_margins.join(
            cells.groupBy("pair", side).agg(*margin_aggs), ["pair", side]
        )
    observed, a_total, b_total, n = map(F.col, ("observed", "a_total", "b_total", "n"))
    expected = a_total.cast("double") * b_total / n
    decimal_type = "decimal(19, 0)"
    expected_in_empty = (
        n.cast(decimal_type) * n - F.sum(a_total.cast(decimal_type) * b_total)
    ).cast("double") / n
    return with_margins.groupBy("pair", "n").agg(
        # Count distinct levels by counting only the first cell of each.
        F.count_if(F.col("b") == F.col("a_first")).alias("levels_a"),
        F.count_if(F.col("a") == F.col("b_first")).alias("levels_b"),
        (F.sum((observed - expected) ** 2 / expected) + expected_in_empty).alias(
            "pearson"
        ),
        F.max(_yates_chi_square(observed, a_total, b_total, n)).alias("yates"),
        (F.min(a_total).cast("double") * F.min(b_total) / n).alias("min_expected"),
    )


def chi_square_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """Return the ``chi_square_tests`` row for two columns, with an interpretation. Raise if the table is under 2x2."""
    results = chi_square_tests(df, [a, b])
    stats = results.first()
    if stats.dof is None:
        raise DataError(
            f"{a} by {b} is {stats.levels_a} by {stats.levels_b}, but the test needs 2 by 2 or more"
        )
    prefix = f"At the {SIGNIFICANCE_LEVEL} level, {a} and {b}"
    return _with_interpretation(
        create_local_dataframe(df.sparkSession, [stats], results.schema),
        f"{prefix} are significantly associated.",
        f"{prefix} are not significantly associated.",
    )
