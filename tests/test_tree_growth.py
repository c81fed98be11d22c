"""Check that tree training cost does not multiply by the row block count and that optimizations preserve nodes."""

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.models import forest, tree_blocks
from tests.support import assert_same_rows, collect_rows


def test_node_sums_shuffle_size_is_bounded(spark, monkeypatch):
    shuffle_row_counts = []

    def node_sums_spy(*args):
        sums_df = tree_blocks.node_sums(*args)
        shuffle_row_counts.append(sums_df.count())
        return sums_df

    monkeypatch.setattr(forest, "node_sums", node_sums_spy)
    monkeypatch.setattr(tree_blocks, "ROWS_PER_BLOCK", 1000)
    df = spark.range(8000).selectExpr("sin(id) AS size", "sin(id) + cos(id) AS amount")
    model = forest.fit_forest(
        df, "amount", ["size"], [], settings=forest.ForestSettings(trees=3, max_depth=4)
    )
    max_blocks = 8 + spark.sparkContext.defaultParallelism
    assert (
        model.level_sizes[-1]
        <= shuffle_row_counts[-1]
        < model.level_sizes[-1] + 3 * max_blocks
    )


def test_trees_are_independent_of_rows_per_run(spark, monkeypatch):
    # Numeric features with skew and nulls, three categories, and 1,000 duplicate rows.
    keys_df = spark.range(21_000).selectExpr("id % 20000 AS key")
    exprs = ["exp(4 * sin(key)) AS size", "if(key % 9 = 0, NULL, cos(7 * key)) AS age"]
    df = keys_df.selectExpr(*exprs, "string(key % 3) AS kind").withColumn(
        "amount", F.expr("size + 20 * int(kind)")
    )

    def fit_and_collect_nodes():
        settings = forest.ForestSettings(trees=4, max_depth=3)
        return collect_rows(
            forest.fit_forest(
                df, "amount", ["size", "age"], ["kind"], settings=settings
            ).nodes
        )

    nodes = fit_and_collect_nodes()
    assert np.allclose(
        [node[2] for node in nodes if node[0] == 0],
        df.agg(F.avg("amount")).first()[0],
        rtol=1e-9,
    )
    monkeypatch.setattr(tree_blocks, "ROWS_PER_RUN", 1)
    assert_same_rows(nodes, fit_and_collect_nodes())
