"""Test preprocessing, ridge and forest models on synthetic data with nulls, constants and collinear features."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import CheckError, DataError, ParameterError
from tallyhouse.frames import create_local_dataframe
from tallyhouse.models import forest, normal_equations, preparation, tree_blocks
from tallyhouse.models.ridge import RidgeModel, fit_ridge
from tests.plain_ridge import ReferenceRidge
from tests.support import (
    assert_same_rows,
    measure_stored_bytes,
    get_physical_plan,
    collect_rows,
)

NUMERIC = ["size", "constant"]
TEXT = ["colour", "twin", "same"]


def test_preprocessor_fits_on_training_rows_only(spark):
    rows = [
        (1, "b", True),
        (2, "a", True),
        (3, None, True),
        (4, None, True),
        (None, None, True),
        (99, "new", False),
    ]
    df = create_local_dataframe(spark, rows, "x int, kind string, training boolean")
    preprocessor = preparation.fit_preprocessor(df.filter("training"), ["x"], ["kind"])
    assert preprocessor.scales["x"] == pytest.approx((2.5, 2.5, 1.0))
    assert_same_rows(
        preprocessor.vocabulary.levels, [("kind", "a", 0, 4), ("kind", "b", 1, 1)]
    )
    features = dict(
        collect_rows(preprocessor.with_features(df).select("x", "features"))
    )
    assert (features[1], features[None], features[99]) == (
        [-1.5, 0, 1],
        [0, 1, 0],
        [96.5, 0, 0],
    )


def test_preprocessing_all_null_columns(spark):
    df = create_local_dataframe(spark, [(None, None)], "x double, kind string")
    fill_values = preparation.fit_medians(df, ["x"]) | preparation.fit_modes(
        df, ["kind"]
    )
    assert collect_rows(preparation.fill_nulls(df, fill_values)) == [(None, None)]
    assert collect_rows(
        df.select(preparation.fit_scales(df, ["x"])["x"].apply("x"))
    ) == [(None,)]
    for train_df in (df, df.limit(0)):
        assert collect_rows(
            preparation.fit_vocabulary(train_df, ["kind"]).look_up(df)
        ) == [(None, None, None)]
    with pytest.raises(DataError, match="x, kind"):
        preparation.fit_preprocessor(df, ["x"], ["kind"])


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(6)
    rows = []
    for row_id in range(2000):
        size = float(rng.lognormal(2, 1))
        colour = int(rng.integers(3))
        features = (
            size if row_id % 40 else None,
            0.1,
            f"c{colour}" if row_id % 50 else None,
            f"t{colour}",
            "",
        )
        amount = 10 * size + 40 * colour + float(rng.normal())
        rows.append(
            {"id": row_id, **dict(zip(NUMERIC + TEXT, features)), "amount": amount}
        )
    return rows


@pytest.fixture
def table(spark, examples):
    schema = "id bigint, size double, constant double, colour string, twin string, same string, amount double"
    return create_local_dataframe(spark, [row.values() for row in examples], schema)


def closed_form_coefficients(examples, numeric=NUMERIC, text=TEXT):
    reference = ReferenceRidge(examples, numeric, text)
    return [(*term, weight) for term, weight in zip(reference.terms, reference.solve())]


@pytest.mark.parametrize(
    ("numeric", "text"), [(NUMERIC, TEXT), (NUMERIC, []), ([], ["colour"])]
)
def test_ridge_matches_closed_form(table, examples, numeric, text):
    model = fit_ridge(table, "amount", numeric, text)
    expected = closed_form_coefficients(examples, numeric, text)
    assert_same_rows(model.weights().drop("support"), expected, near=1e-6)
    sse = (
        model.predict(table)
        .agg(F.sum((F.col("amount") - F.col("prediction")) ** 2))
        .first()[0]
    )
    assert model.loss == pytest.approx(
        sse + sum(weight**2 for *_, weight in expected[1:])
    )


def test_distributed_ridge_matches_closed_form(
    table, examples, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(normal_equations, "MAX_LOCAL_PAIRS", 0)
    model = fit_ridge(table, "amount", NUMERIC, TEXT)
    assert_same_rows(
        model.weights().drop("support"), closed_form_coefficients(examples), near=1e-6
    )
    assert get_physical_plan(model.predict(table)).count("SortMergeJoin") == len(TEXT)


def test_ridge_raises_on_too_few_rows_or_non_convergence(table):
    with pytest.raises(DataError, match="20 rows"):
        fit_ridge(table.filter("id < 19"), "amount", NUMERIC, TEXT)
    with pytest.raises(CheckError, match="not converged"):
        fit_ridge(table, "amount", NUMERIC, TEXT, max_iterations=1)


def test_ridge_save_overwrites_existing_model_and_round_trips(spark, table, tmp_path):
    model = fit_ridge(table, "amount", NUMERIC, TEXT)
    replace(model, intercept=0.0).save(str(tmp_path))
    model.save(str(tmp_path))
    unseen_df = table.withColumn("twin", F.lit("never seen"))
    reloaded = RidgeModel.load(spark, str(tmp_path))
    assert_same_rows(
        reloaded.predict(unseen_df),
        collect_rows(model.predict(unseen_df)),
        rel=0,
        near=0,
    )


SMALL_FOREST = forest.ForestSettings(trees=6, max_depth=9, min_leaf=3)


def fit_trees(df):
    return forest.fit_forest(df, "amount", ["size"], ["twin"], settings=SMALL_FOREST)


def test_forest_respects_limits_and_leaves_store_target_means(table):
    # A third of the rows have identical features, so their leaf stays large regardless of depth.
    is_hot = F.col("id") % 3 == 0
    overrides = {
        "size": F.lit(5.0),
        "twin": F.lit("t0"),
        "amount": F.col("id") % 7 + 47.0,
    }
    skewed_df = table.withColumns(
        {c: F.when(is_hot, value).otherwise(F.col(c)) for c, value in overrides.items()}
    )
    train_df = skewed_df.filter("id % 5 > 0")
    test_df = skewed_df.filter("id % 5 = 0 AND size IS NOT NULL")
    model = fit_trees(train_df)

    features_df = model.preparation.with_features(train_df)
    by_leaf = features_df.join(model.leaves_of(features_df), "features").groupBy(
        "leaf", "value"
    )
    leaves, values, sizes, means = np.array(
        collect_rows(by_leaf.agg(F.count("*"), F.avg("amount")))
    ).T
    assert model.nodes.agg(F.max("depth")).first()[0] == SMALL_FOREST.max_depth
    assert len(leaves) == model.nodes.filter("feature IS NULL").count()
    assert (
        sizes.min() >= SMALL_FOREST.min_leaf
        and sizes.sum() == SMALL_FOREST.trees * train_df.count()
    )
    assert values == pytest.approx(means)

    actual, predicted = np.array(
        collect_rows(model.predict(test_df).select("amount", "prediction"))
    ).T
    assert (
        abs(actual - predicted).mean()
        < 0.2 * abs(actual - train_df.agg(F.avg("amount")).first()[0]).mean()
    )
    assert_same_rows(
        fit_trees(train_df.repartition(3)).nodes, collect_rows(model.nodes)
    )


def test_forest_save_and_load_preserves_predictions(spark, table, tmp_path):
    model = fit_trees(table)
    model.save(str(tmp_path))
    reloaded = forest.ForestModel.load(spark, str(tmp_path))
    assert reloaded.settings == SMALL_FOREST
    assert_same_rows(
        reloaded.predict(table), collect_rows(model.predict(table)), rel=0, near=0
    )


def test_forest_predicts_constant_target(table):
    constant_df = table.withColumn("amount", F.lit(0.1))
    assert collect_rows(
        fit_trees(constant_df).predict(constant_df).select("prediction").distinct()
    ) == [(0.1,)]


def test_forest_rejects_depth_that_overflows_node_ids():
    with pytest.raises(ParameterError):
        forest.ForestSettings(trees=50, max_depth=60)


def test_forest_predictions_match_with_broadcast_disabled(table, request):
    def fit_and_predict():
        model = forest.fit_forest(
            table,
            "amount",
            ["size"],
            [],
            settings=forest.ForestSettings(trees=2, max_depth=2),
        )
        return collect_rows(model.predict(table).select("id", "prediction"))

    broadcast_predictions = fit_and_predict()
    request.getfixturevalue("like_a_cluster")
    assert_same_rows(fit_and_predict(), broadcast_predictions)


def test_training_rows_are_not_stored_once_per_tree(spark):
    row_count = 50_000
    settings = forest.ForestSettings(trees=40, max_depth=4)
    df = spark.range(row_count).selectExpr(
        "sin(id) AS size", "sin(id) + cos(id) AS amount"
    )
    stored_bytes = measure_stored_bytes(
        spark, lambda: forest.fit_forest(df, "amount", ["size"], [], settings=settings)
    )
    assert stored_bytes < row_count * settings.trees


def test_forest_is_independent_of_row_and_tree_batch_sizes(table, monkeypatch):
    def collect_nodes_and_predictions():
        settings = forest.ForestSettings(trees=3, max_depth=3)
        model = forest.fit_forest(table, "amount", NUMERIC, TEXT, settings=settings)
        return collect_rows(model.nodes), collect_rows(
            model.predict(table).select("id", "prediction")
        )

    single_batch_results = collect_nodes_and_predictions()
    monkeypatch.setattr(tree_blocks, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(tree_blocks, "NODES_PER_GROVE", 12)
    for actual, expected in zip(collect_nodes_and_predictions(), single_batch_results):
        assert_same_rows(actual, expected)


def test_forest_predictions_match_manual_tree_traversal(table):
    model = forest.fit_forest(
        table,
        "amount",
        NUMERIC,
        TEXT,
        settings=forest.ForestSettings(trees=3, max_depth=4),
    )
    nodes = {row.node: row for row in model.nodes.collect()}

    def predict_tree(features, node_id):
        while (node := nodes[node_id]).feature is not None:
            node_id = 2 * node_id + int(
                np.float32(features[node.feature]) > node.threshold
            )
        return node.value

    df = table.withColumn("twin", F.expr("if(id % 4 = 0, 'never seen', twin)"))
    feature_rows = collect_rows(
        model.preparation.with_features(df).select("id", "features")
    )
    expected = [
        (key, sum(predict_tree(features, root) for root in (3, 4, 5)) / 3)
        for key, features in feature_rows
    ]
    assert_same_rows(model.predict(df).select("id", "prediction"), expected)
    assert model.predict(df.limit(0)).count() == 0


def test_forest_splits_on_rare_feature_value(spark):
    df = (
        spark.range(400_000)
        .selectExpr("double(id % 100000 = 7) AS rare")
        .selectExpr("rare", "rare * 1e6 AS amount")
    )
    model = forest.fit_forest(
        df, "amount", ["rare"], [], settings=forest.ForestSettings(trees=16)
    )
    assert_same_rows(model.predict(df.distinct()), [(0.0, 0.0, 0.0), (1.0, 1e6, 1e6)])
