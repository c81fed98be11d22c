"""Test profiling, distributions and hypothesis tests on empty input, single values, constants and zero-count cells."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DataError
from tallyhouse.frames import create_local_dataframe, union_by_name
from tallyhouse.models.evaluation import score_by_group
from tallyhouse.operators import distributions, hypothesis, profiling
from tests import tails
from tests.support import assert_same_rows, collect_rows


def values(spark, **groups):
    return create_local_dataframe(
        spark,
        [(key, x) for key, sample in groups.items() for x in sample],
        "key string, x double",
    )


@pytest.mark.parametrize("describe", [profiling.describe, profiling.describe_roughly])
def test_describe_all_null_and_single_value_columns(spark, describe):
    df = create_local_dataframe(
        spark, [(None, 4), (None, None)], "none double, one bigint"
    )
    expected = [("none", 0, *[None] * 7), ("one", 1, 4.0, None, *[4.0] * 5)]
    assert_same_rows(describe(df, df.columns), expected)


def test_profiling_reports_on_empty_dataframe(spark):
    df = create_local_dataframe(spark, [], "name string, size double")
    assert collect_rows(profiling.profile_columns(df)) == [
        ("name", 1, "string", 0, 0, 0),
        ("size", 2, "double", 0, 0, 0),
    ]
    assert collect_rows(profiling.audit_coercion(df, ["name"])) == [
        ("name", 0, 0, 0, None, None, 0)
    ]
    report = collect_rows(profiling.quality_report(df, df.columns, ["size"]))
    assert report == [(0, 2, 0, {"name": 0, "size": 0}, {"size": 0}, {"size": 0})]


def test_duplicate_detection_treats_nulls_as_equal_but_distinct_from_empty_strings(
    spark,
):
    rows = [(1, None, 0), (2, "", 0), (3, None, -0.0), (4, None, 0)]
    df = create_local_dataframe(spark, rows, "id int, name string, x double")
    assert collect_rows(profiling.find_duplicate_groups(df, ["name", "x"], "id")) == [
        (None, 0, 1, 4, 2)
    ]


def test_coercion_audit_breaks_invalid_value_frequency_ties_lexicographically(spark):
    df = create_local_dataframe(
        spark, [(t,) for t in ["b", "a", "b", "a", "NaN", " 2 ", "3", None]], "x string"
    )
    assert collect_rows(profiling.audit_coercion(df, ["x"])) == [
        ("x", 1, 2, 5, 5.0, "a", 2)
    ]


@pytest.mark.parametrize(
    "found", [[tenth / 10 for tenth in range(151)], [3.0, 3.0], [-7.0, 1e6]]
)
def test_histogram_binning_matches_numpy(spark, found):
    counts, edges = np.histogram(found, 50)
    expected = zip(range(1, 51), edges, edges[1:], counts.tolist())
    assert_same_rows(
        distributions.histogram(values(spark, a=[*found, None]), "x"), expected
    )


def test_histogram_and_density_are_empty_with_insufficient_data(spark):
    assert distributions.histogram(values(spark, a=[None]), "x").isEmpty()
    for sample in ([], [2], [2, 2, None]):
        assert distributions.density_curve(values(spark, a=sample), "x").isEmpty()
        assert distributions.estimated_density_curves(
            values(spark, a=sample), "key", "x"
        ).isEmpty()


def test_density_curve_includes_grid_points_far_from_data(spark):
    sample = np.r_[np.linspace(0, 1, 5000), 1e4]
    df = values(spark, a=sample.tolist())
    bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
    distances = (np.linspace(0, 1e4, 200)[:, None] - sample) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
    exact_df = distributions.density_curve(df, "x").select("point_no", "density")
    assert_same_rows(exact_df, enumerate(expected, start=1), near=1e-300)
    approx_df = distributions.estimated_density_curves(df, "key", "x").select(
        "point_no", "density"
    )
    assert_same_rows(
        approx_df, enumerate(expected, start=1), near=0.01 * expected.max()
    )


def test_box_plot_whiskers_are_clamped_to_quartiles(spark, like_a_cluster):
    actual = distributions.box_plots(
        values(spark, lopsided=[0, 100, 100, 100], single=[5, None]), "key", "x"
    )
    assert_same_rows(
        actual,
        [
            ("lopsided", 4, 75.0, 100.0, 100.0, 75.0, 100.0, 1),
            ("single", 1, *[5.0] * 5, 0),
        ],
    )


def test_correlation_is_pairwise_and_null_for_constants(spark):
    rows = [(1, 6, 0.1), (2, 4, 0.1), (3, 2, 0.1), (9, None, 0.1)] * 7
    df = create_local_dataframe(spark, rows, "a int, b int, c double").repartition(5)
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(distributions.correlations(df, df.columns))
    }
    assert actual["a", "b"] == actual["b", "a"] == (21, pytest.approx(-1))
    assert (actual["a", "a"], actual["a", "c"], actual["c", "c"]) == (
        (28, 1),
        (28, None),
        (28, None),
    )


@pytest.mark.parametrize("rows_per_part", [7540, 4999, 1237])
def test_constant_column_correlation_is_null_regardless_of_partitioning(
    spark, rows_per_part
):
    parts = (
        spark.range(start, min(start + rows_per_part, 28_000), 1, 1)
        for start in range(0, 28_000, rows_per_part)
    )
    df = union_by_name(parts).selectExpr(
        "29 AS age", "0.1D AS rate", "nullif(id * id % 1009, 4) AS amount"
    )
    actual = collect_rows(distributions.correlations(df, df.columns))
    assert [row[:2] for row in actual if row[3] is not None] == [("amount", "amount")]


def test_welch_one_vs_rest(spark, like_a_cluster):
    groups = {
        "a": [0.1] * 7,
        "b": [1e9 + 1, 1e9 + 2, 1e9 + 4],
        "c": [1, 2],
        "lone": [1],
    }
    complements = {
        name: [x for other in groups if other != name for x in groups[other]]
        for name in "abc"
    }
    expected = [
        (name, *tails.welch_t_test(tails.summary(groups[name]), tails.summary(rest)))
        for name, rest in complements.items()
    ]
    assert_same_rows(
        hypothesis.welch_tests_against_rest(values(spark, **groups), "key", "x"),
        expected,
        rel=1e-6,
    )
    zero_variance_result = hypothesis.welch_tests_against_rest(
        values(spark, a=[0.1] * 7, b=[0.3] * 3), "key", "x"
    )
    assert [row[5:] for row in collect_rows(zero_variance_result)] == [
        (None, None, None, False)
    ] * 2
    assert hypothesis.welch_tests_against_rest(
        values(spark, a=[1, 2], b=[3]), "key", "x"
    ).isEmpty()


def test_welch_test_of_degenerate_groups(spark, like_a_cluster):
    df = values(spark, a=[0.1] * 7, b=[0.3] * 3, c=[1, 2, 4], lone=[1, None])
    assert collect_rows(hypothesis.welch_test(df, "key", "x", "a", "b"))[0][4:8] == (
        None,
        None,
        None,
        False,
    )
    with pytest.raises(DataError):
        hypothesis.welch_test(df, "key", "x", "a", "lone")
    a = (7, 0.1, 0)
    b = (3, 0.3, 0)
    c = tails.summary([1, 2, 4])
    expected = [
        ("a", "b", *tails.welch_t_test(a, b)),
        ("a", "c", *tails.welch_t_test(a, c)),
        ("b", "c", *tails.welch_t_test(b, c)),
    ]
    assert_same_rows(hypothesis.welch_tests_between_groups(df, "key", "x"), expected)
    assert hypothesis.welch_tests_between_groups(
        values(spark, a=[1, 2]), "key", "x"
    ).isEmpty()


def make_observations_df(spark, counts):
    rows = [
        (f"r{i}", f"c{j}")
        for (i, j), count in np.ndenumerate(counts)
        for _ in range(count)
    ]
    return create_local_dataframe(
        spark, [*rows, (None, "c0"), ("only_with_null", None)], "a string, b string"
    )


@pytest.mark.parametrize(
    ("counts", "statistic"),
    [
        ([[10, 20], [20, 10]], 5.4),
        ([[20, 40], [20, 40]], 0),
        ([[5, 0], [0, 5]], 6.4),
        ([[4, 0, 0], [0, 3, 1]], 8),
    ],
)
def test_chi_square_includes_zero_cells_and_applies_yates_correction_only_to_2x2(
    spark, counts, statistic
):
    result = hypothesis.chi_square_test(
        make_observations_df(spark, counts), "a", "b"
    ).first()
    assert result.chi2 == pytest.approx(statistic)
    expected = tails.chi_square(np.array(counts))
    assert (
        result.chi2,
        result.dof,
        result.p_value,
        result.min_expected,
    ) == pytest.approx(expected)


def test_chi_square_on_tables_smaller_than_2x2(spark):
    df = make_observations_df(spark, [[3, 4]]).withColumn(
        "c", F.lit(None).cast("string")
    )
    with pytest.raises(DataError):
        hypothesis.chi_square_test(df, "a", "b")
    null_stats = (None, None, None, False)
    expected = [
        ("a", "b", 7, 1, 2, *null_stats),
        ("a", "c", 0, 0, 0, *null_stats),
        ("b", "c", 0, 0, 0, *null_stats),
    ]
    assert_same_rows(
        hypothesis.chi_square_tests(df, ["a", "b", "c"]).drop("min_expected"), expected
    )
    assert {
        row[-3:] for row in collect_rows(hypothesis.chi_square_cell_tests(df, "a", "b"))
    } == {(None, None, False)}
    assert hypothesis.contingency_table(df, "a", "c").isEmpty()


def test_contingency_table_includes_zero_cells(spark, like_a_cluster):
    contingency_df = hypothesis.contingency_table(
        make_observations_df(spark, [[3, 0], [1, 4]]), "a", "b"
    )
    expected = [
        ("r0", "c0", 3, 1.5),
        ("r0", "c1", 0, 1.5),
        ("r1", "c0", 1, 2.5),
        ("r1", "c1", 4, 2.5),
    ]
    assert_same_rows(contingency_df.select("a", "b", "observed", "expected"), expected)


def test_score_by_group_handles_constant_targets_and_null_predictions(spark):
    df = create_local_dataframe(
        spark,
        [(None, 2, 1), (None, 2, 5), ("k", 3, None)],
        "key string, y double, p double",
    )
    expected = [(scope, None, 2, None, 2.0, 5**0.5) for scope in ("all", "key")]
    assert_same_rows(score_by_group(df, "y", "p", "key"), expected)
    assert collect_rows(score_by_group(df.filter("key = 'k'"), "y", "p", "key")) == [
        ("all", None, 0, None, None, None)
    ]
