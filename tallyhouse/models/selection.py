"""Ridge penalty selection using k-fold cross-validation.

Each fold's training set is aggregated once and its validation set is scored in one scan, for any number of penalties.
"""

from collections.abc import Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.errors import DataError, ParameterError
from tallyhouse.frames import cached, create_local_dataframe
from tallyhouse.models.evaluation import regression_metrics
from tallyhouse.models.ridge import MIN_ROWS, RidgeModel, RidgeProblem, validate_penalty
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.session import run_concurrently

PENALTIES = (0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0)
FOLDS = 5

_METRICS = ("r2", "mae", "rmse")
_SCORE_SCHEMA = "alpha double, fold int, train_rows bigint, test_rows bigint, r2 double, mae double, rmse double"


class SelectionResult(NamedTuple):
    """Validation ``scores`` per penalty and fold, and the ``model`` refitted on all rows with the best penalty."""

    scores: DataFrame
    model: RidgeModel

    def stability(self) -> DataFrame:
        """Return the mean and sample standard deviation of each metric across folds, per penalty."""
        agg_exprs = (
            F.expr(f"{stat}({name}) AS {name}_{stat}")
            for name in _METRICS
            for stat in ("mean", "stddev")
        )
        return self.scores.groupBy("alpha", "chosen").agg(*agg_exprs).orderBy("alpha")


def validate_search_params(penalties: Sequence[float], num_folds: int) -> None:
    """Require at least one penalty and two folds, and validate each penalty."""
    if not penalties or num_folds < 2:
        raise ParameterError(
            f"cross-validation needs a penalty and two folds, got {list(penalties)} and {num_folds}"
        )
    for alpha in penalties:
        validate_penalty(alpha)


def select_penalty(
    df: DataFrame,
    order_by: Sequence[str],
    target: str,
    numeric: Sequence[str],
    text: Sequence[str],
    penalties: Sequence[float] = PENALTIES,
    num_folds: int = FOLDS,
) -> SelectionResult:
    """Select the penalty with the lowest mean RMSE across folds. Ties resolve to the smallest penalty.

    Rows with a non-null ``target`` are sorted by ``order_by``, which must be a unique key, and assigned to folds
    round-robin. A held-out fold never leaks into the imputation, scaling, vocabulary or weights used to score it.
    """
    validate_search_params(penalties, num_folds)
    spark = df.sparkSession
    alphas = sorted(set(map(float, penalties)))
    labelled_df = df.select(*order_by, target, *numeric, *text).filter(
        F.isnotnull(target)
    )
    indexed_df = with_row_number(labelled_df.orderBy(*order_by), "_turn", start=0)
    with cached(
        indexed_df.select(
            target, *numeric, *text, (F.col("_turn") % num_folds + 1).alias("_fold")
        )
    ) as cv_df:
        if (row_count := cv_df.count()) < max(MIN_ROWS, num_folds):
            raise DataError(
                f"cross-validation needs at least {max(MIN_ROWS, num_folds)} rows, found {row_count}"
            )
        build_problem = partial(
            RidgeProblem.of, target=target, numeric=numeric, text=text, min_rows=1
        )

        def score_fold(fold: int) -> list[Row]:
            is_held_out = F.col("_fold") == fold
            predictions_df = build_problem(cv_df.filter(~is_held_out)).predict_each(
                cv_df.filter(is_held_out), alphas
            )
            metric_exprs = (
                expr.alias(name)
                for name, expr in regression_metrics(target, "prediction").items()
            )
            return (
                predictions_df.groupBy("alpha", F.col("_fold").alias("fold"))
                .agg(*metric_exprs)
                .collect()
            )

        scoring_tasks = (partial(score_fold, fold) for fold in range(1, num_folds + 1))
        full_problem, *scores_by_fold = run_concurrently(
            spark, partial(build_problem, cv_df), *scoring_tasks
        )

    scores = sorted(row for fold_scores in scores_by_fold for row in fold_scores)
    best_alpha = min(
        alphas,
        key=lambda alpha: fmean(row.rmse for row in scores if row.alpha == alpha),
    )
    rows = [
        (
            row.alpha,
            row.fold,
            row_count - row.n,
            row.n,
            *(row[name] for name in _METRICS),
        )
        for row in scores
    ]
    return SelectionResult(
        create_local_dataframe(spark, rows, _SCORE_SCHEMA).withColumn(
            "chosen", F.col("alpha") == best_alpha
        ),
        full_problem.fit(best_alpha),
    )
