"""Test exact quantiles and IQR outlier bounds on distributions that a single histogram cannot resolve."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DataError, ParameterError
from tallyhouse.frames import create_local_dataframe
from tallyhouse.operators import outliers, quantiles
from tallyhouse.operators.ranking import rank_by_total
from tallyhouse.plans.iqr_aggregate import aggregate_within_bounds
from tests.support import assert_same_rows, get_physical_plan, collect_rows

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]

_rng = np.random.default_rng(5)
DISTRIBUTIONS = {
    "single": [3.0],
    "four": [1.0, 2.0, 3.0, 4.0],
    "constant": [7.0] * 300,
    "around_zero": [-1.0, -0.0, 0.0, 0.0, 5e-324, 1e-300, -1e-300] * 9,
    "extreme": [-1.7e308, -1e300, 1e300, 1.6e308, 1.7e308],
    "one_narrow_band": 1e9 + _rng.random(900),
    "neighbouring_doubles": 1 + _rng.integers(0, 6, 500) * 2.0**-52,
    "hot_value": np.r_[[1000.0] * 400, 1000 + _rng.normal(size=500)],
    "long_tail": _rng.lognormal(5, 4, 801) * _rng.choice([-1, 1, 1], 801),
}


@pytest.fixture(params=[quantiles.FAN_OUT, 8], ids=["usual", "many_scans"])
def shapes(request, spark, monkeypatch):
    monkeypatch.setattr(quantiles, "FAN_OUT", request.param)
    rows = [
        (name, float(value))
        for name, values in DISTRIBUTIONS.items()
        for value in values
    ]
    rows += [("four", None), ("four", np.nan), ("four", np.inf), ("nothing", None)]
    return create_local_dataframe(spark, rows, "shape string, x double")


def test_column_quantiles_match_numpy(shapes):
    names = [*DISTRIBUTIONS, "nothing"]
    wide_df = shapes.select(
        *(F.when(F.col("shape") == name, F.col("x")).alias(name) for name in names)
    )
    actual = quantiles.exact_quantiles(wide_df, names, PROBABILITIES)
    assert actual.pop("nothing") == [None] * len(PROBABILITIES)
    assert actual == {
        name: pytest.approx(np.quantile(x, PROBABILITIES), rel=1e-15, abs=0)
        for name, x in DISTRIBUTIONS.items()
    }


def test_group_quantiles_match_numpy(shapes):
    df = shapes.withColumn("shape", F.nullif("shape", F.lit("hot_value")))
    actual = quantiles.group_quantiles(
        df, ["shape"], "x", {f"p{i}": p for i, p in enumerate(PROBABILITIES)}
    )
    values_by_key = {
        None if name == "hot_value" else name: values
        for name, values in DISTRIBUTIONS.items()
    }
    expected = [
        (key, len(values), *np.quantile(values, PROBABILITIES))
        for key, values in values_by_key.items()
    ]
    assert_same_rows(actual, expected, rel=1e-15, near=0)


def test_rejects_probability_above_one(spark):
    with pytest.raises(ParameterError):
        quantiles.exact_quantiles(spark.range(3), ["id"], [1.5])


def make_amounts_df(spark, *values):
    return create_local_dataframe(
        spark, [(value,) for value in values], "amount double"
    )


def test_outliers_and_nulls_are_removed_before_ranking(spark):
    groups = {
        ("부산", "전자"): [130, 135, 138],
        ("부산", "식품"): [120, 125, 128],
        ("서울", "전자"): [110, 115, 118],
        ("서울", "식품"): [100, 105, 108, 10_000],
        (None, "전자"): [None],
    }
    rows = [(*key, amount) for key, values in groups.items() for amount in values]
    orders_df = create_local_dataframe(
        spark, rows, "region string, category string, amount double"
    )
    bounds = outliers.exact_fence(orders_df, "amount")
    assert collect_rows(outliers.audit_outliers(orders_df, "amount", bounds)) == [
        (110, 130, 20, 80, 160, 14, 1, 1, 12)
    ]
    ranked_df = rank_by_total(
        aggregate_within_bounds(orders_df, bounds), ["region", "category"]
    )
    assert collect_rows(ranked_df.select("total", "place")) == [
        (403, 1),
        (373, 2),
        (343, 3),
        (313, 4),
    ]


def test_iqr_bounds_are_inclusive(spark):
    assert (
        outliers.remove_outliers(
            make_amounts_df(spark, -5, 10, 15, 20, 35), "amount"
        ).count()
        == 5
    )
    assert (
        outliers.remove_outliers(
            make_amounts_df(spark, -5.001, 10, 15, 20, 35.001), "amount"
        ).count()
        == 3
    )


@pytest.mark.parametrize("find_fence", [outliers.exact_fence, outliers.estimated_fence])
@pytest.mark.parametrize("values", [(), (None,), (5, 5, 5, 5, 9)])
def test_iqr_bounds_raise_on_no_values_or_zero_iqr(spark, find_fence, values):
    with pytest.raises(DataError):
        find_fence(make_amounts_df(spark, *values), "amount")


def test_iqr_filter_on_numeric_column_is_pushed_down(spark, tmp_path):
    make_amounts_df(spark, 1, 2, 3, 4, 5).write.parquet(str(tmp_path / "t"))
    filtered_df = outliers.remove_outliers(
        spark.read.parquet(str(tmp_path / "t")), "amount"
    )
    assert (
        "GreaterThanOrEqual(amount,-1.0), LessThanOrEqual(amount,7.0)"
        in get_physical_plan(filtered_df)
    )


def test_iterative_trimming_handles_zero_iqr_and_all_null_input(spark):
    history = collect_rows(
        outliers.trim_until_stable(
            make_amounts_df(spark, 5, 5, 5, 5, 9, None), "amount"
        )
    )
    assert history == [(1, 5, 5, 5, 5, 5, 1), (2, 4, 5, 5, 5, 5, 0)]
    assert outliers.trim_until_stable(make_amounts_df(spark, None), "amount").isEmpty()


def test_outlier_audit_handles_single_row_and_all_null_groups(spark):
    df = create_local_dataframe(
        spark,
        [("a", 1)] * 4 + [(None, 50), ("b", None)],
        "product string, amount double",
    )
    expected = [("a", 4, 1.0, 1.0, 0, 0, 0), (None, 1, 50.0, 50.0, 0, 1, 0)]
    assert_same_rows(outliers.audit_group_outliers(df, "product", "amount"), expected)
    assert outliers.audit_group_outliers(
        df.filter("product = 'b'"), "product", "amount"
    ).isEmpty()
