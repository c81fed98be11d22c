"""Cross-validate the ridge model of the order amount over several penalties, then refit and save the best."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import CheckError
from tallyhouse.models.evaluation import predict_with_reloaded
from tallyhouse.models.selection import (
    FOLDS,
    PENALTIES,
    validate_search_params,
    select_penalty,
)
from tallyhouse.operators.outliers import remove_outliers
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.csv import write_csv
from tallyhouse.sinks.runs import recorded_run
from tallyhouse.sources.files import Files
from tallyhouse.sources.orders import (
    FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    load_model_orders,
)


def run(
    spark: SparkSession,
    source: Files,
    output: str,
    penalties: Sequence[float] = PENALTIES,
    folds: int = FOLDS,
    strict: bool = False,
) -> DataFrame:
    """Return scores per penalty and fold after outlier removal, with the best penalty flagged as ``chosen``.

    ``source`` is an orders table with a unique ``row_id``, or order CSV files. If ``strict``, an invalid file fails
    the run. Writes under ``output``: ``scores``, ``stability`` (score mean and spread per penalty) and ``model``.
    Fails if any prediction from the reloaded model differs from the fitted model's.
    """
    validate_search_params(penalties, folds)
    orders_context = load_model_orders(
        spark, source, [*FEATURES, "amount"], f"{output}/refused", strict
    )
    with recorded_run(spark, output), orders_context as (orders, keys):
        inliers = remove_outliers(orders, "amount")
        selection = select_penalty(
            inliers, keys, "amount", NUMERIC_FEATURES, TEXT_FEATURES, penalties, folds
        )
        mismatch_count, *_ = run_concurrently(
            spark,
            lambda: predict_with_reloaded(selection.model, inliers, f"{output}/model")
            .filter("NOT matches")
            .count(),
            lambda: write_csv(
                selection.scores.orderBy("alpha", "fold"), f"{output}/scores"
            ),
            lambda: write_csv(selection.stability(), f"{output}/stability"),
        )
        if mismatch_count:
            raise CheckError(
                f"the reloaded model predicts {mismatch_count} order(s) differently from the fitted one"
            )
    return selection.scores
