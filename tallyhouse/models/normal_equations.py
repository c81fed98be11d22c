"""Normal equations for a linear model, aggregated in Spark and solved with the conjugate gradient method.

Each row has a few numeric features and one active indicator per categorical feature, so X'X consists of
per-level sums and pairwise co-occurrence counts. Its size depends on the vocabulary, not on the row count.
The training data is scanned only to compute these aggregates; solver iterations never rescan it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import CheckError, DataError
from tallyhouse.frames import checkpoint_with_metrics, quoted
from tallyhouse.joins import Lookup
from tallyhouse.models.preparation import Vocabulary
from tallyhouse.session import run_concurrently

# Bounds driver memory: the solver stores a few doubles per indicator.
MAX_INDICATORS = 10_000_000

# Maximum level pairs to multiply on the driver. Above this, they stay distributed and each iteration runs a job.
MAX_LOCAL_PAIRS = 5_000_000

MatVec = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NormalEquations:
    """Gram matrix blocks for the dense columns (constant 1, numeric features, target) and the indicators.

    ``dense`` is the dense-by-dense block and ``mixed`` is the indicator-by-dense block. ``co_occurrence``
    multiplies a vector by the co-occurrence counts of distinct indicators. Weights are ordered as intercept,
    numeric features, indicators.
    """

    dense: np.ndarray
    mixed: np.ndarray
    co_occurrence: MatVec

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product of X'X and ``weights``."""
        w_dense, w_indicator = np.split(weights, [len(self.dense) - 1])
        dense = self.dense[:-1, :-1]
        mixed = self.mixed[:, :-1]
        support = self.mixed[:, 0]
        dense_part = dense @ w_dense + w_indicator @ mixed
        return np.concatenate(
            [
                dense_part,
                mixed @ w_dense
                + support * w_indicator
                + self.co_occurrence(w_indicator),
            ]
        )

    def solve(
        self, alpha: float, tolerance: float, max_iterations: int
    ) -> tuple[np.ndarray, int, float]:
        """Solve the ridge system and return the weights, iteration count and loss.

        The penalty makes the loss strongly convex, so a residual norm of ``alpha * tolerance`` puts the weights
        within roughly ``tolerance`` of the exact solution.
        """
        rhs = np.concatenate([self.dense[:-1, -1], self.mixed[:, -1]])
        penalty = np.r_[0.0, np.full(len(rhs) - 1, alpha)]
        diagonal = (
            np.concatenate([self.dense.diagonal()[:-1], self.mixed[:, 0]]) + penalty
        )
        weights, residual = np.zeros_like(rhs), rhs.copy()
        direction = residual / diagonal
        rho, iterations = residual @ direction, 0
        while not np.linalg.norm(residual) <= alpha * tolerance:
            if iterations == max_iterations:
                raise CheckError(
                    f"the ridge fit has not converged after {iterations} iterations"
                )
            product = self.times(direction) + penalty * direction
            step_size = rho / (direction @ product)
            weights += step_size * direction
            residual -= step_size * product
            rho_prev = rho
            rho = residual @ (residual / diagonal)
            direction = residual / diagonal + rho / rho_prev * direction
            iterations += 1
        return weights, iterations, float(self.dense[-1, -1] - weights @ rhs)


def sum_normal_equations(
    training: DataFrame, numbers: Sequence[str], target: str, vocabulary: Vocabulary
) -> NormalEquations:
    """Aggregate the data that ``vocabulary`` was fitted on. ``numbers`` and ``target`` must not contain nulls."""
    num_indicators = vocabulary.width
    slot_cols = [f"{feature}_slot" for feature in vocabulary.fills]
    if num_indicators > MAX_INDICATORS:
        raise DataError(
            f"the text features have {num_indicators} values; a model takes {MAX_INDICATORS} at most"
        )
    encoded_df = vocabulary.look_up(training)
    dense_cols = ["1D", *map(quoted, (*numbers, target))]

    def compute_dense_block() -> np.ndarray:
        upper = np.zeros((len(dense_cols), len(dense_cols)))
        sum_exprs = (
            f"sum({a} * {b})" for a, b in combinations_with_replacement(dense_cols, 2)
        )
        upper[np.triu_indices_from(upper)] = training.selectExpr(*sum_exprs).first()
        return upper + np.triu(upper, 1).T

    def compute_mixed_block() -> np.ndarray:
        by_slot = encoded_df.withColumn(
            "slot", F.explode(F.array(*slot_cols).cast("array<int>"))
        ).groupBy("slot")
        sums = (
            by_slot.agg(*(F.expr(f"sum({column})") for column in dense_cols))
            .toArrow()
            .sort_by("slot")
        )
        return np.column_stack([column.to_numpy() for column in sums.columns[1:]])

    blocks = run_concurrently(
        encoded_df.sparkSession,
        compute_dense_block,
        compute_mixed_block,
        lambda: _build_co_occurrence_matvec(encoded_df, slot_cols, num_indicators),
    )
    return NormalEquations(*blocks)


def _build_co_occurrence_matvec(
    encoded_df: DataFrame, slot_cols: Sequence[str], num_indicators: int
) -> MatVec:
    if len(slot_cols) < 2:
        return np.zeros_like
    # Pack both slots into a single long, the cheapest grouping key for Spark to count.
    pair_keys = ", ".join(
        f"{a} * {num_indicators}L + {b}"
        for a, b in combinations(map(quoted, slot_cols), 2)
    )
    packed_df = (
        encoded_df.selectExpr(f"explode(array({pair_keys})) AS pair")
        .groupBy("pair")
        .count()
    )
    counts = packed_df.selectExpr(
        f"int(pair DIV {num_indicators}) AS a",
        f"int(pair % {num_indicators}) AS b",
        "count",
    )
    counts, metrics = checkpoint_with_metrics(counts, pairs=F.count("*"))
    if metrics["pairs"] > MAX_LOCAL_PAIRS:
        return lambda vector: _multiply_in_spark(counts, vector)
    a, b, freq = (
        column.to_numpy().astype(np.intp) for column in counts.toArrow().columns
    )
    return lambda x: np.bincount(a, freq * x[b], num_indicators) + np.bincount(
        b, freq * x[a], num_indicators
    )


def _multiply_in_spark(counts: DataFrame, vector: np.ndarray) -> np.ndarray:
    symmetric_df = counts.selectExpr("stack(2, a, b, b, a) AS (target, slot)", "count")
    weighted_df = with_weights(symmetric_df, vector)
    sums = (
        weighted_df.groupBy("target")
        .agg(F.expr("sum(count * weight) AS total"))
        .toArrow()
    )
    return np.bincount(sums["target"].to_numpy(), sums["total"].to_numpy(), len(vector))


def with_weights(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``weight`` column holding ``weights[slot]``: a scalar for a vector, or an array for a matrix."""
    values = pa.array(weights.ravel())
    if weights.ndim == 2:
        values = pa.ListArray.from_arrays(
            np.arange(0, weights.size + 1, weights.shape[1]), values
        )
    table = pa.table(
        {"slot": np.arange(len(weights), dtype=np.int32), "weight": values}
    )
    return Lookup(rows.sparkSession.createDataFrame(table), table.nbytes).join_onto(
        rows, ["slot"]
    )
