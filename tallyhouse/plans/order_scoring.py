"""Predict amounts for newly landed order CSV files with a saved ridge model, auditing missing and unseen features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ParameterError
from tallyhouse.frames import cached, repartition_if_needed
from tallyhouse.models.ridge import RidgeModel
from tallyhouse.operators.outliers import remove_outliers
from tallyhouse.plans.sales_model import fit_amount_model
from tallyhouse.sinks.json import write_json
from tallyhouse.sinks.parquet import write_parquet
from tallyhouse.sinks.runs import recorded_run
from tallyhouse.sources.csv_pieces import read_landed_csv_files
from tallyhouse.sources.files import Files, loaded, report_refused
from tallyhouse.sources.orders import (
    DECIMAL_FEATURES,
    FEATURES,
    load_model_orders,
    order_rows,
    parse_order_files,
)


def run(
    spark: SparkSession,
    source: Files,
    output: str,
    training: Files | None = None,
    saved_model: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return each record's ``prediction``, with counts of features imputed (``filled``) or ``unseen`` in training.

    Pass either a ``saved_model`` directory or ``training`` orders (a table with a unique ``row_id``, or CSV files).
    With ``training``, a model is fitted after outlier removal, saved as ``model`` under ``output`` and reloaded.
    The ``source`` files need all seven features but no amount, and never affect the model. If ``strict``, an invalid
    file fails the run. Also writes ``predictions``, ``scored_with``, ``refused`` and, when training from files,
    ``refused_training``.
    """
    if (training is None) == (saved_model is None):
        raise ParameterError("give either training orders or a saved model")
    with recorded_run(spark, output):
        model_path = (
            saved_model if training is None else _train(spark, training, output, strict)
        )
        model = RidgeModel.load(spark, model_path)
        parsed = parse_order_files(read_landed_csv_files(spark, source), FEATURES)
        with loaded(
            parsed, partial(order_rows, columns=FEATURES, **DECIMAL_FEATURES)
        ) as (orders, files_without_rows):
            report_refused(files_without_rows, strict, f"{output}/refused")
            scored = model.predict(orders, audit=True).drop(*FEATURES)
            write_parquet(scored, f"{output}/predictions")
        write_json(
            model.fit_report().withColumn("model_path", F.lit(model_path)),
            f"{output}/scored_with",
        )
    return spark.read.schema(scored.schema).parquet(f"{output}/predictions")


def _train(spark: SparkSession, training: Files, output: str, strict: bool) -> str:
    """Fit and save the model, and return its path."""
    with (
        load_model_orders(
            spark, training, [*FEATURES, "amount"], f"{output}/refused_training", strict
        ) as (orders, keys),
        cached(
            repartition_if_needed(remove_outliers(orders, "amount"), keys[-1])
        ) as inliers,
    ):
        fit_amount_model(inliers).save(f"{output}/model")
    return f"{output}/model"
