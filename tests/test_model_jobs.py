"""Test regularization tuning and batch scoring with plain Python references and small synthetic order datasets."""

from statistics import fmean

import numpy as np
import pytest

from tallyhouse.cli import main
from tallyhouse.errors import DataError, ParameterError
from tallyhouse.plans import model_selection, order_scoring
from tallyhouse.queries import jobs
from tallyhouse.sinks.runs import is_finished
from tallyhouse.sources.orders import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from tests import plain
from tests.plain_ridge import ReferenceRidge
from tests.support import (
    assert_same_rows,
    read_csv_output,
    feed,
    read_json_output,
    make_landed_files,
)


def make_orders(count):
    text_features = {"category": "A", "payment_method": "card", "customer_gender": "F"}
    return [
        {
            "region": "서부"[n % 2],
            **text_features,
            "quantity": n % 5,
            "unit_price": n,
            "customer_age": 30,
            "amount": 3.0 * n,
        }
        for n in range(count)
    ]


def as_csv(orders, columns):
    lines = [columns, *([order[name] for name in columns] for order in orders)]
    return "".join(",".join(map(str, line)) + "\n" for line in lines)


def test_cross_validation_matches_reference(spark, data_dir, feeds):
    inliers = sorted(feeds.kept, key=lambda row: row["row_id"])
    alphas = [10.0**n for n in range(-1, 5)]
    expected = []
    for fold in range(5):
        train_rows, validation_rows = [
            row for i, row in enumerate(inliers) if i % 5 != fold
        ], inliers[fold::5]
        ridge = ReferenceRidge(train_rows)
        amounts = np.array([row["amount"] for row in validation_rows])
        for alpha in alphas:
            errors = amounts - ridge.predict(validation_rows, ridge.solve(alpha))
            scores = (
                1 - np.mean(errors**2) / amounts.var(),
                np.abs(errors).mean(),
                np.mean(errors**2) ** 0.5,
            )
            expected.append(
                (
                    alpha,
                    fold + 1,
                    len(train_rows),
                    len(validation_rows),
                    *map(float, scores),
                )
            )
    best_alpha = min(
        alphas, key=lambda alpha: fmean(row[-1] for row in expected if row[0] == alpha)
    )
    assert_same_rows(
        jobs.job_model_selection(spark, data_dir),
        [(*row, row[0] == best_alpha) for row in expected],
        rel=1e-7,
    )


def test_order_scoring_matches_reference(spark, data_dir, feeds):
    records = list(plain.iter_valid_records(feeds.rows("order_csv_files"), FEATURES))
    orders = [
        {
            name: (
                plain.number(raw_row.get(name))
                if name in NUMERIC_FEATURES
                else raw_row.get(name)
            )
            for name in FEATURES
        }
        for _, _, raw_row in records
    ]
    ridge = ReferenceRidge(feeds.kept)
    known_terms = set(ridge.terms)

    def count_missing_and_unseen(order):
        unseen = sum(
            order[name] is not None and (name, order[name]) not in known_terms
            for name in TEXT_FEATURES
        )
        return sum(value is None for value in order.values()), unseen

    predictions = ridge.predict(orders, ridge.solve()).tolist()
    expected = [
        (*record[:2], amount, *count_missing_and_unseen(order))
        for record, amount, order in zip(records, predictions, orders)
    ]
    assert_same_rows(jobs.job_score_order_files(spark, data_dir), expected, near=1e-3)


def test_selected_model_matches_model_trained_on_same_files(spark, tmp_path):
    train_rows = [
        order | {"unit_price": order["unit_price"] + 0.99} for order in make_orders(30)
    ]
    new_orders = [
        train_rows[3],
        train_rows[4] | {"region": "제주", "quantity": None, "category": None},
    ]
    (tmp_path / "training.csv").write_text(
        as_csv(train_rows, [*FEATURES, "amount"]), encoding="utf-8"
    )
    source = str(tmp_path / "training.csv")
    selection_dir = tmp_path / "selected"
    scoring_dir = tmp_path / "scored"

    search_args = ["--penalties", "1000", "1", "1", "--folds", "2"]
    assert (
        main(
            [
                "select-model",
                "--files",
                source,
                "--output",
                str(selection_dir),
                *search_args,
            ]
        )
        == 0
    )
    chosen = {
        row["alpha"]: row["chosen"]
        for row in read_csv_output(selection_dir / "stability")
    }
    assert (
        chosen == {"1.0": "true", "1000.0": "false"}
        and len(read_csv_output(selection_dir / "scores")) == 4
    )

    ridge = ReferenceRidge(train_rows)
    files = make_landed_files(
        spark, as_csv(new_orders, FEATURES), as_csv(new_orders, FEATURES[:-2])
    )
    first, second = ridge.predict(new_orders, ridge.solve()).tolist()
    saved_model_kwargs = {"saved_model": str(selection_dir / "model")}
    for model_kwargs in (saved_model_kwargs, {"training": source}):
        scored_df = order_scoring.run(spark, files, str(scoring_dir), **model_kwargs)
        assert_same_rows(
            scored_df, [(1, 2, first, 0, 0), (1, 3, second, 2, 1)], near=1e-6
        )
    assert [row["detail"] for row in read_json_output(scoring_dir / "refused")] == [
        "customer_age, unit_price"
    ]
    with pytest.raises(DataError, match="customer_age, unit_price"):
        order_scoring.run(
            spark, files, str(scoring_dir), strict=True, **saved_model_kwargs
        )
    assert not is_finished(spark, str(scoring_dir))


@pytest.mark.parametrize(
    ("orders", "reason"),
    [
        (make_orders(19), "at least 20 rows"),
        ([order | {"amount": 5} for order in make_orders(30)], "interquartile range"),
        (
            [
                order | {"customer_age": None if n else 30}
                for n, order in enumerate(make_orders(30))
            ],
            "customer_age",
        ),
    ],
)
def test_cross_validation_rejects_unusable_training_data(
    spark, tmp_path, orders, reason
):
    orders_df = feed(
        spark,
        "sale_orders",
        [order | {"amount": str(order["amount"])} for order in orders],
    )
    with pytest.raises(DataError, match=reason):
        model_selection.run(spark, orders_df, str(tmp_path), folds=2)
    assert not is_finished(spark, str(tmp_path))


def test_invalid_parameters_fail_before_writing_output(spark, tmp_path):
    for settings in ({"folds": 1}, {"penalties": []}, {"penalties": [1, 0]}):
        with pytest.raises(ParameterError):
            model_selection.run(
                spark, make_landed_files(spark), str(tmp_path), **settings
            )
    with pytest.raises(ParameterError, match="either"):
        order_scoring.run(spark, make_landed_files(spark), str(tmp_path))
    assert not list(tmp_path.iterdir())
