"""Ridge regression on standardized numeric features and one-hot encoded categorical features.

The model minimizes the sum of squared errors plus ``alpha`` times the sum of squared weights, with an
unpenalized intercept. Neither fitting nor scoring builds feature vectors: each categorical feature takes one join.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataError, ParameterError
from tallyhouse.frames import create_local_dataframe
from tallyhouse.joins import Lookup
from tallyhouse.models.normal_equations import (
    NormalEquations,
    sum_normal_equations,
    with_weights,
)
from tallyhouse.models.preparation import (
    Preprocessor,
    Vocabulary,
    fit_preprocessor,
    load_model_folder,
    save_model_folder,
)
from tallyhouse.session import run_concurrently

log = logging.getLogger(__name__)

ALPHA = 1.0
MIN_ROWS = 20
MAX_ITERATIONS = 5000

# Allowed distance between the weights and the exact solution, in standard deviations of the target.
WEIGHT_TOLERANCE = 1e-10


@dataclass(frozen=True)
class RidgeModel:
    """A fitted ridge model. Indicator weights are stored as a column of the vocabulary's ``levels`` table."""

    preparation: Preprocessor
    intercept: float
    slopes: dict[str, float]
    training_rows: int
    iterations: int
    loss: float

    def predict(
        self, df: DataFrame, output_col: str = "prediction", audit: bool = False
    ) -> DataFrame:
        """Add predictions as ``output_col``. Levels not seen in training contribute zero.

        With ``audit``, also add per-row counts of imputed features (``filled``) and unseen levels (``unseen``).
        """
        scales = self.preparation.scales
        vocabulary = self.preparation.vocabulary
        weight_cols = [f"{feature}_weight" for feature in vocabulary.fills]
        terms = [
            scales[feature].apply(feature) * slope
            for feature, slope in self.slopes.items()
        ]
        terms += [F.coalesce(weight_col, F.lit(0.0)) for weight_col in weight_cols]
        new_cols = {output_col: sum(terms, F.lit(self.intercept))}
        if audit:
            new_cols |= {
                "filled": _count_nulls(self.preparation.inputs),
                "unseen": _count_nulls(weight_cols),
            }
        return vocabulary.look_up(df, "weight").withColumns(new_cols).drop(*weight_cols)

    def weights(self) -> DataFrame:
        """Return one ``feature, level, support, weight`` row per weight, including the intercept."""
        indicators_df = self.preparation.vocabulary.levels.select(
            "feature", "level", "support", "weight"
        )
        dense_weights = {"intercept": self.intercept, **self.slopes}
        rows = [
            (feature, None, self.training_rows, weight)
            for feature, weight in dense_weights.items()
        ]
        schema = "feature string, level string, support bigint, weight double"
        return create_local_dataframe(indicators_df.sparkSession, rows, schema).union(
            indicators_df
        )

    def fit_report(self) -> DataFrame:
        """Return a single-row summary with the training row count, iteration count and final loss."""
        spark = self.preparation.vocabulary.levels.sparkSession
        summary = self.training_rows, self.iterations, self.loss
        return create_local_dataframe(
            spark, [summary], "training_rows bigint, iterations int, loss double"
        )

    def save(self, path: str) -> None:
        """Save the model and its preprocessor, overwriting any existing model at ``path``."""
        parameters = {
            name: value for name, value in vars(self).items() if name != "preparation"
        }
        save_model_folder(path, self.preparation, parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RidgeModel":
        """Load a saved model from its self-contained directory."""
        preprocessor, parameters = load_model_folder(spark, path)
        return cls(preprocessor, **parameters)


@dataclass(frozen=True)
class RidgeProblem:
    """Sufficient statistics for a ridge fit, reusable across penalties without rescanning the training data."""

    preparation: Preprocessor
    equations: NormalEquations
    rows: int
    target_mean: float
    target_deviation: float

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        target: str,
        numeric: Sequence[str],
        text: Sequence[str],
        min_rows: int = MIN_ROWS,
    ) -> "RidgeProblem":
        """Build the preprocessor and normal equations from rows with a non-null ``target``, using multiple scans."""
        train_df = train_df.filter(F.isnotnull(target))

        def compute_target_stats() -> tuple[int, float, float]:
            row_count, mean, stddev = train_df.agg(
                F.count("*"), F.avg(target), F.stddev_pop(target)
            ).first()
            if row_count < min_rows:
                raise DataError(
                    f"a ridge model needs at least {min_rows} rows, found {row_count}"
                )
            return row_count, mean, stddev

        (row_count, mean, stddev), preprocessor = run_concurrently(
            train_df.sparkSession,
            compute_target_stats,
            lambda: fit_preprocessor(train_df, numeric, text),
        )
        centred_cols = {
            name: scale.apply(name) for name, scale in preprocessor.scales.items()
        }
        centred_cols[target] = F.col(target) - mean
        equations = sum_normal_equations(
            train_df.withColumns(centred_cols), numeric, target, preprocessor.vocabulary
        )
        return cls(preprocessor, equations, row_count, mean, stddev)

    def fit(
        self, alpha: float = ALPHA, max_iterations: int = MAX_ITERATIONS
    ) -> RidgeModel:
        """Fit a model with L2 penalty ``alpha``."""
        weights, iterations, loss = self._solve(alpha, max_iterations)
        (offset,), slopes, indicator_weights = self._parts(weights)
        return RidgeModel(
            preparation=replace(
                self.preparation, vocabulary=self._weighted_levels(indicator_weights)
            ),
            intercept=self.target_mean + float(offset),
            slopes=dict(zip(self.preparation.scales, slopes.tolist(), strict=True)),
            training_rows=self.rows,
            iterations=iterations,
            loss=loss,
        )

    def predict_each(self, df: DataFrame, alphas: Sequence[float]) -> DataFrame:
        """Return each row once per ``alpha`` with that model's ``prediction``. Models share one join per feature."""
        weights = np.column_stack(
            [self._solve(alpha, MAX_ITERATIONS)[0] for alpha in alphas]
        )
        (offsets,), slopes, indicator_weights = self._parts(weights)
        vocabulary = self._weighted_levels(indicator_weights)
        scaled_cols = [
            scale.apply(name) for name, scale in self.preparation.scales.items()
        ]
        weight_cols = [f"{feature}_weight" for feature in vocabulary.fills]

        def build_prediction(model_index: int) -> Column:
            terms = [
                col * slope
                for col, slope in zip(
                    scaled_cols, slopes[:, model_index].tolist(), strict=True
                )
            ]
            terms += [
                F.coalesce(F.get(weight_col, model_index), F.lit(0.0))
                for weight_col in weight_cols
            ]
            prediction = sum(
                terms, F.lit(self.target_mean + float(offsets[model_index]))
            )
            return F.struct(
                F.lit(float(alphas[model_index])).alias("alpha"),
                prediction.alias("prediction"),
            )

        predictions = F.inline(F.array(*map(build_prediction, range(len(alphas)))))
        return (
            vocabulary.look_up(df, "weight").select("*", predictions).drop(*weight_cols)
        )

    def _solve(
        self, alpha: float, max_iterations: int
    ) -> tuple[np.ndarray, int, float]:
        validate_penalty(alpha)
        tolerance = WEIGHT_TOLERANCE * (self.target_deviation or 1.0)
        weights, iterations, loss = self.equations.solve(
            alpha, tolerance, max_iterations
        )
        log.info(
            "ridge fit of %d weights: %d iterations, final loss %.9g",
            len(weights),
            iterations,
            loss,
        )
        return weights, iterations, loss

    def _parts(self, weights: np.ndarray) -> list[np.ndarray]:
        return np.split(weights, [1, 1 + len(self.preparation.scales)])

    def _weighted_levels(self, indicator_weights: np.ndarray) -> Vocabulary:
        lookup = Lookup.of(
            with_weights(self.preparation.vocabulary.levels, indicator_weights)
        )
        return replace(
            self.preparation.vocabulary,
            levels=lookup.table,
            size_bytes=lookup.size_bytes,
        )


def fit_ridge(
    train_df: DataFrame,
    target: str,
    numeric: Sequence[str],
    text: Sequence[str],
    alpha: float = ALPHA,
    min_rows: int = MIN_ROWS,
    max_iterations: int = MAX_ITERATIONS,
) -> RidgeModel:
    """Fit the preprocessor and model on rows with a non-null ``target``. Scans the input multiple times."""
    validate_penalty(alpha)
    return RidgeProblem.of(train_df, target, numeric, text, min_rows).fit(
        alpha, max_iterations
    )


def validate_penalty(alpha: float) -> None:
    """Require a positive, finite ``alpha``; otherwise the weights could be non-unique or NaN."""
    if not 0 < alpha < np.inf:
        raise ParameterError(f"alpha must be above 0 and finite, got {alpha}")


def _count_nulls(columns: Sequence[str]) -> Column:
    return sum((F.isnull(name).cast("int") for name in columns), F.lit(0))
