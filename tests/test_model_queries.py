"""Validate model queries against the closed-form ridge solution or by evaluating them on the test set."""

import math

import numpy as np
import pytest

from tallyhouse.queries import jobs, models, streams
from tallyhouse.sources.orders import TEXT_FEATURES
from tests import plain, tails
from tests.plain_ridge import ReferenceRidge
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def ridge(feeds):
    model = ReferenceRidge(feeds.kept)
    return model, model.solve()


def test_train_test_split(spark, data_dir, feeds):
    result = collect_rows(models.train_test_split(spark, data_dir))
    test_count = math.ceil(len(feeds.priced) / 5)
    assert sorted(row[0] for row in result) == sorted(
        order["row_id"] for order in feeds.priced
    )
    assert {row[2:] for row in result} == {(len(result) - test_count, test_count)}
    is_test = dict(row[:2] for row in result)
    assert sum(is_test.values()) == test_count
    for key in (lambda order: order["region"], lambda order: order["row_id"] // 500):
        for flags in plain.group_by(
            feeds.priced, key, lambda order: is_test[order["row_id"]]
        ).values():
            assert abs(np.mean(flags) - 0.2) <= 2 / math.sqrt(len(flags))


def test_ridge_regression(spark, data_dir, ridge):
    model, weights = ridge
    expected = [(*term, weight) for term, weight in zip(model.terms, weights)]
    assert_same_rows(models.ridge_regression(spark, data_dir), expected, near=1e-3)


def test_ridge_sparse_iterative_converges_to_zero_gradient(
    spark, data_dir, feeds, tmp_path
):
    model = ReferenceRidge(feeds.kept, text=("product_name", *TEXT_FEATURES))
    result = collect_rows(models.ridge_sparse_iterative(spark, data_dir, str(tmp_path)))
    assert len(result) == len(model.terms)
    by_term = {row[:2]: row[2:] for row in result}
    support, weights = np.array([by_term[term] for term in model.terms]).T
    assert support.tolist() == np.bincount(model.design(feeds.kept)[0].ravel()).tolist()
    residual_correlation = model.correlate(
        model.target - model.predict(feeds.kept, weights)
    )
    assert residual_correlation == pytest.approx(
        np.r_[0, weights[1:]], abs=1e-5 * model.target.std()
    )
    (report,) = spark.read.json(str(tmp_path)).collect()
    loss = np.sum((model.target - model.predict(feeds.kept, weights)) ** 2) + np.sum(
        weights[1:] ** 2
    )
    assert (report.training_rows, report.loss) == (
        len(feeds.kept),
        pytest.approx(loss),
    ) and report.iterations > 1


def test_predict_rows_and_job_sales_model(spark, data_dir, feeds):
    result = collect_rows(models.predict_rows(spark, data_dir))
    is_test = dict(row[:2] for row in result)
    test_mask = np.array([is_test[order["row_id"]] for order in feeds.kept])
    assert test_mask.sum() == math.ceil(len(feeds.kept) / 5)
    model = ReferenceRidge(
        [order for order in feeds.kept if not is_test[order["row_id"]]]
    )
    predictions = model.predict(feeds.kept, model.solve())
    expected = [
        (o["row_id"], is_test[o["row_id"]], o["amount"], p)
        for o, p in zip(feeds.kept, predictions)
    ]
    assert_same_rows(result, expected, near=1e-3)

    amounts = np.array([order["amount"] for order in feeds.kept])[test_mask]
    errors = amounts - predictions[test_mask]
    r2 = 1 - np.mean(errors**2) / amounts.var()
    samples = (
        [o["amount"] for o in feeds.kept if o["region"] == region]
        for region in ("서울", "부산")
    )
    t_stat, _, t_p_value, _ = tails.welch_t_test(*map(tails.summary, samples))[4:]
    chi_square = tails.chi_square(
        tails.contingency_table(feeds.kept, "region", "category")[2]
    )[:3]
    metrics = (
        len(model.training),
        len(errors),
        r2,
        r2,
        np.mean(abs(errors)),
        math.sqrt(np.mean(errors**2)),
        True,
    )
    summary = (
        len(feeds.orders),
        len(feeds.kept),
        t_stat,
        t_p_value,
        *chi_square,
        *metrics,
    )
    assert_same_rows(jobs.job_sales_model(spark, data_dir), [summary], rel=1e-7, near=0)
    assert r2 > 0.6


def test_model_save_reload(spark, data_dir, feeds, ridge):
    model, weights = ridge
    train_ids = {order["row_id"] for order in feeds.kept}
    scored = zip(
        (order["row_id"] for order in feeds.orders),
        model.predict(feeds.orders, weights),
    )
    expected = [
        (row_id, row_id in train_ids, prediction, prediction, True)
        for row_id, prediction in scored
    ]
    assert_same_rows(models.model_save_reload(spark, data_dir), expected, near=1e-3)


def test_stream_model_scoring(spark, data_dir, feeds, ridge):
    model, weights = ridge
    residuals = dict(
        zip(
            (order["row_id"] for order in feeds.kept),
            model.target - model.predict(feeds.kept, weights),
        )
    )
    expected = []
    for day, ids in plain.group_by(
        feeds.orders, lambda o: o["loaded_at"].date(), lambda o: o["row_id"]
    ).items():
        errors = np.array([residuals[row_id] for row_id in ids if row_id in residuals])
        metrics = (
            (np.mean(abs(errors)), math.sqrt(np.mean(errors**2)))
            if len(errors)
            else (None, None)
        )
        expected.append((day, len(ids), len(errors), *metrics))
    assert_same_rows(streams.stream_model_scoring(spark, data_dir), expected, near=1e-3)


def test_tree_ensemble_regression(spark, data_dir, feeds):
    result = collect_rows(models.tree_ensemble_regression(spark, data_dir))
    sales = [
        (row["row_id"], plain.number(row["monthly_sales"]))
        for row in feeds.rows("district_sales")
    ]
    assert_same_rows(
        [(row[0], row[2]) for row in result],
        [row for row in sales if row[1] is not None],
    )
    _, is_test, actual, predicted = map(np.array, zip(*result))
    assert is_test.sum() == math.ceil(len(result) / 5)
    train_targets = actual[~is_test]
    assert (
        train_targets.min() <= predicted.min()
        and predicted.max() <= train_targets.max()
    )
    assert (
        abs(actual - predicted)[is_test].mean()
        < 0.6 * abs(actual[is_test] - train_targets.mean()).mean()
    )
