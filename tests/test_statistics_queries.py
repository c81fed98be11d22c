"""Check order queries with no SQL equivalent against brute-force results or their stated error bounds."""

import math
from itertools import combinations, product
from operator import itemgetter

import numpy as np
import pytest

from tallyhouse.queries import districts, orders, statistics
from tallyhouse.sources.districts import MEASURES
from tallyhouse.sources.orders import TEXT_FEATURES
from tests import plain, tails
from tests.support import assert_same_rows, collect_rows

AMOUNT = itemgetter("amount")


def group_amounts(key, rows):
    groups = plain.group_by(rows, itemgetter(key), AMOUNT)
    return {
        name: np.array(amounts) for name, amounts in groups.items() if name is not None
    }


def test_iqr_trim_until_stable(spark, data_dir, feeds):
    values = np.array([*map(AMOUNT, feeds.priced)])
    expected = []
    while not expected or expected[-1][-1]:
        q1, q3, lower, upper = plain.fence(values)
        inliers = values[(values >= lower) & (values <= upper)]
        expected.append(
            (
                len(expected) + 1,
                len(values),
                q1,
                q3,
                lower,
                upper,
                len(values) - len(inliers),
            )
        )
        values = inliers
    assert_same_rows(orders.iqr_trim_until_stable(spark, data_dir), expected)


def test_head_rows(spark, data_dir, feeds):
    ranked = plain.ranked_totals(feeds.kept)
    result = collect_rows(orders.head_rows(spark, data_dir))
    assert_same_rows(
        result, [(*row, len(ranked)) for row in ranked[:15]], rel=0, near=0.005001
    )
    assert all(value == round(value, 2) for row in result for value in row[2:4])


def test_sink_csv_report(spark, data_dir, feeds):
    cleaned = [
        order | {key: order[key] or None for key in ("region", "category")}
        for order in feeds.orders
    ]
    assert_same_rows(
        orders.sink_csv_report(spark, data_dir),
        plain.ranked_totals(cleaned),
        rel=0,
        near=0.005001,
    )


def test_approx_iqr_aggregate(spark, data_dir, feeds):
    result = collect_rows(orders.approx_iqr_aggregate(spark, data_dir))
    (q1, q3), amounts = result[0][2:4], [*map(AMOUNT, feeds.priced)]
    assert plain.is_fair_estimate(q1, amounts, 0.25) and plain.is_fair_estimate(
        q3, amounts, 0.75
    )
    inliers = [
        order
        for order in feeds.priced
        if q1 - 1.5 * (q3 - q1) <= order["amount"] <= q3 + 1.5 * (q3 - q1)
    ]
    assert_same_rows(
        result, [(*row[:2], q1, q3, *row[2:5]) for row in plain.ranked_totals(inliers)]
    )


def test_approx_describe_numeric(spark, data_dir, feeds):
    result = {
        row[0]: row[1:]
        for row in collect_rows(districts.approx_describe_numeric(spark, data_dir))
    }
    assert set(result) == set(MEASURES)
    for name, (n, mean, stddev, min_value, *quartiles, max_value) in result.items():
        numbers = (plain.number(row[name]) for row in feeds.rows("district_sales"))
        values = np.array([value for value in numbers if value is not None])
        exact = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            values.min(),
            values.max(),
        )
        assert (n, mean, stddev, min_value, max_value) == pytest.approx(exact, rel=1e-9)
        assert all(
            map(plain.is_fair_estimate, quartiles, [values] * 3, (0.25, 0.5, 0.75))
        )


def test_approx_boxplot_stats(spark, data_dir, feeds):
    regions = group_amounts("region", feeds.priced)
    result = collect_rows(statistics.approx_boxplot_stats(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(regions)
    for region, n, q1, median, q3, *rest in result:
        values = regions[region]
        assert all(
            map(
                plain.is_fair_estimate,
                (q1, median, q3),
                [values] * 3,
                (0.25, 0.5, 0.75),
            )
        )
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        ]
        assert (n, *rest) == (
            len(values),
            min(q1, *inliers),
            max(q3, *inliers),
            len(values) - len(inliers),
        )


def test_approx_kernel_density(spark, data_dir, feeds):
    categories = {
        name: values
        for name, values in group_amounts("category", feeds.kept).items()
        if np.ptp(values)
    }
    curves = plain.group_by(
        sorted(collect_rows(statistics.approx_kernel_density(spark, data_dir))),
        itemgetter(0),
    )
    assert curves.keys() == categories.keys()
    for name, values in categories.items():
        bandwidth, xs = values.std(ddof=1) * len(values) ** -0.2, np.linspace(
            values.min(), values.max(), 200
        )
        exact = [
            np.exp(-(((x - values) / bandwidth) ** 2) / 2).mean()
            / bandwidth
            / math.sqrt(math.tau)
            for x in xs
        ]
        grid = [
            (name, index, len(values), bandwidth, x)
            for index, x in enumerate(xs, start=1)
        ]
        assert_same_rows([row[:-1] for row in curves[name]], grid, near=1e-6)
        assert [row[-1] for row in curves[name]] == pytest.approx(
            exact, abs=0.01 * max(exact)
        )


def test_sample_exact(spark, data_dir, feeds):
    inliers = {
        itemgetter("row_id", "region", "category", "amount")(order)
        for order in feeds.kept
    }
    for size in (50_000, 1000):
        sample = collect_rows(statistics.sample_exact(spark, data_dir, size))
        assert len(sample) == len(set(sample) & inliers) == min(size, len(inliers))


def test_welch_t_test(spark, data_dir, feeds):
    regions = group_amounts("region", feeds.kept)
    ((*stats, conclusion),) = collect_rows(statistics.welch_t_test(spark, data_dir))
    expected = tails.welch_t_test(
        tails.summary(regions["서울"]), tails.summary(regions["부산"])
    )
    assert_same_rows([stats], [expected], rel=1e-8, near=0)
    assert ("not" in conclusion) != stats[-1]


def test_welch_region_pairs(spark, data_dir, feeds):
    amounts = group_amounts("region", feeds.kept)
    regions = {
        name: tails.summary(values)
        for name, values in amounts.items()
        if len(values) > 1
    }
    expected = [
        (a, b, *tails.welch_t_test(regions[a], regions[b]))
        for a, b in combinations(sorted(regions), 2)
    ]
    assert_same_rows(
        statistics.welch_region_pairs(spark, data_dir), expected, rel=1e-7, near=0
    )


def test_welch_region_against_rest(spark, data_dir, feeds):
    amounts = group_amounts("region", feeds.kept)
    expected = []
    for name, region_amounts in amounts.items():
        if len(region_amounts) > 1:
            rest = [
                amount
                for other, values in amounts.items()
                if other != name
                for amount in values
            ]
            expected.append(
                (
                    name,
                    *tails.welch_t_test(
                        tails.summary(region_amounts), tails.summary(rest)
                    ),
                )
            )
    assert_same_rows(
        statistics.welch_region_against_rest(spark, data_dir),
        expected,
        rel=1e-6,
        near=0,
    )


def test_chi_square_independence(spark, data_dir, feeds):
    _, _, table = tails.contingency_table(feeds.kept, "region", "category")
    statistic, dof, p, min_expected = tails.chi_square(table)
    ((*stats, conclusion),) = collect_rows(
        statistics.chi_square_independence(spark, data_dir)
    )
    assert_same_rows(
        [stats],
        [(*table.shape, statistic, dof, p, min_expected, p < 0.05)],
        rel=1e-8,
        near=0,
    )
    assert ("not" in conclusion) != stats[-1]


def test_chi_square_feature_pairs(spark, data_dir, feeds):
    expected = []
    for a, b in combinations(sorted(TEXT_FEATURES), 2):
        _, _, table = tails.contingency_table(feeds.kept, a, b)
        statistic, dof, p, _ = tails.chi_square(table)
        expected.append(
            (a, b, int(table.sum()), *table.shape, statistic, dof, p, p < 0.05)
        )
    assert_same_rows(
        statistics.chi_square_feature_pairs(spark, data_dir), expected, rel=1e-8, near=0
    )


def test_chi_square_cell_tests(spark, data_dir, feeds):
    regions, categories, table = tails.contingency_table(
        feeds.kept, "region", "category"
    )
    expected, n = [], table.sum()
    for (i, region), (j, category) in product(
        enumerate(regions), enumerate(categories)
    ):
        cell = table[i, j]
        row_total = table[i].sum()
        col_total = table[:, j].sum()
        two_by_two = np.array(
            [
                [cell, row_total - cell],
                [col_total - cell, n - row_total - col_total + cell],
            ]
        )
        statistic, _, p, _ = tails.chi_square(two_by_two)
        expected.append(
            (
                region,
                category,
                int(cell),
                row_total * col_total / n,
                statistic,
                p,
                p < 0.05,
            )
        )
    assert_same_rows(
        statistics.chi_square_cell_tests(spark, data_dir), expected, rel=1e-6, near=0
    )
