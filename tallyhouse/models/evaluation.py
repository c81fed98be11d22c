"""Evaluate predictions and verify that a saved and reloaded model predicts the same values as the original."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_local_dataframe
from tallyhouse.functions.numbers import is_close
from tallyhouse.models.forest import ForestModel
from tallyhouse.models.ridge import RidgeModel
from tallyhouse.operators.sampling import Split

RELOAD_ABSOLUTE_TOLERANCE = 1e-8
RELOAD_RELATIVE_TOLERANCE = 1e-10


class ModelReport(NamedTuple):
    """Test set metrics for a model, before and after saving and reloading it."""

    train_rows: int
    test_rows: int
    r2: float | None
    reloaded_r2: float | None
    mae: float
    rmse: float
    reload_match: bool

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a single-row DataFrame."""
        return create_local_dataframe(spark, [self], MODEL_REPORT_SCHEMA)


MODEL_REPORT_SCHEMA = (
    "train_rows bigint, test_rows bigint, r2 double, reloaded_r2 double, "
    "mae double, rmse double, reload_match boolean"
)


def regression_metrics(label_col: str, prediction_col: str) -> dict[str, Column]:
    """Return aggregate expressions for ``n``, ``r2``, ``mae`` and ``rmse`` over rows where both columns are non-null.

    R-squared is null when all labels are equal.
    """
    error = F.col(label_col) - F.col(prediction_col)
    scored_label = F.when(error.isNotNull(), F.col(label_col))
    mse = F.avg(error * error)
    return {
        "n": F.count(error),
        "r2": F.when(
            F.min(scored_label) < F.max(scored_label),
            1 - F.try_divide(mse, F.var_pop(scored_label)),
        ),
        "mae": F.avg(F.abs(error)),
        "rmse": F.sqrt(mse),
    }


def score_by_group(
    df: DataFrame, label_col: str, prediction_col: str, group_col: str
) -> DataFrame:
    """Compute ``regression_metrics`` overall and per ``group_col`` in a single scan.

    ``scope`` is ``all`` for the overall row and the grouping column's name for the per-group rows.
    """
    non_null_rows = df.select(group_col, label_col, prediction_col).filter(
        F.isnotnull(label_col) & F.isnotnull(prediction_col)
    )
    scopes = F.explode(F.array(F.lit("all"), F.lit(group_col))).alias("scope")
    scoped = non_null_rows.select(scopes, "*").withColumn(
        group_col, F.when(F.col("scope") == group_col, F.col(group_col))
    )
    # A placeholder with null values ensures the overall row is returned even when there is nothing to score.
    placeholder_row = create_local_dataframe(
        df.sparkSession, [("all",)], "scope string"
    )
    metrics = (
        metric.alias(name)
        for name, metric in regression_metrics(label_col, prediction_col).items()
    )
    return (
        scoped.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("scope", group_col)
        .agg(*metrics)
    )


def predict_with_reloaded(
    model: RidgeModel | ForestModel, df: DataFrame, path: str
) -> DataFrame:
    """Save and reload ``model``, then add ``prediction``, ``reloaded_prediction`` and a ``matches`` flag to ``df``."""
    model.save(path)
    reloaded_model = type(model).load(df.sparkSession, path)
    predictions = reloaded_model.predict(model.predict(df), "reloaded_prediction")
    tolerances = RELOAD_ABSOLUTE_TOLERANCE, RELOAD_RELATIVE_TOLERANCE
    return predictions.withColumn(
        "matches",
        is_close(F.col("reloaded_prediction"), F.col("prediction"), *tolerances),
    )


def evaluate_and_save(
    model: RidgeModel | ForestModel, split: Split, target: str, path: str
) -> ModelReport:
    """Save ``model`` to ``path`` and evaluate the original and reloaded models on the test set of ``split``."""
    fitted_metrics = regression_metrics(target, "prediction")
    reloaded_metrics = regression_metrics(target, "reloaded_prediction")
    metrics: Sequence[Column] = (
        fitted_metrics["r2"],
        reloaded_metrics["r2"],
        fitted_metrics["mae"],
        fitted_metrics["rmse"],
        F.bool_and("matches"),
    )
    scores = predict_with_reloaded(model, split.test, path).agg(*metrics).first()
    return ModelReport(split.train_rows, split.test_rows, *scores)
