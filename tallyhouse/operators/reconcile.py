"""Reconcile two aggregates by key and validate results against control totals."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import CheckError, DataError
from tallyhouse.frames import create_local_dataframe
from tallyhouse.functions.numbers import is_close
from tallyhouse.functions.text import first_label
from tallyhouse.joins import join_null_safe
from tallyhouse.operators.cleaning import select_required
from tallyhouse.operators.validation import fail_on_errors

# Floating-point sums depend on the order of addition, so equivalent results may differ by this much.
ABSOLUTE_TOLERANCE = 1e-6
RELATIVE_TOLERANCE = 1e-9

MEASURE_TYPES = {"total": "double", "mean": "double", "count": "bigint"}


def normalize_totals(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cast an aggregate to the common schema: string keys, double total and mean, bigint count."""
    column_types = dict.fromkeys(keys, "string") | MEASURE_TYPES
    casts = {
        name: F.col(name).cast(data_type) for name, data_type in column_types.items()
    }
    return select_required(totals_df, list(column_types)).withColumns(casts)


def reconcile(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], strict: bool = False
) -> DataFrame:
    """Return both sides' measures per key, with a ``verdict`` of left_only, right_only, equal or different.

    Each side must have one row per key. The join is null-safe. If ``strict``, any mismatch raises ``CheckError``.
    """

    def prepare_side(totals_df: DataFrame, side: str) -> DataFrame:
        renamed_df = normalize_totals(totals_df, keys).toDF(
            *keys, *(f"{side}_{m}" for m in MEASURE_TYPES)
        )
        return renamed_df.withColumn(f"_in_{side}", F.lit(True))

    measure_matches = [
        is_close(
            F.col(f"left_{name}"),
            F.col(f"right_{name}"),
            ABSOLUTE_TOLERANCE,
            RELATIVE_TOLERANCE,
        )
        for name in MEASURE_TYPES
    ]
    match_status = first_label(
        [
            ("left_only", F.isnull("_in_right")),
            ("right_only", F.isnull("_in_left")),
            ("equal", F.least(*measure_matches)),
        ],
        otherwise="different",
    )
    joined_df = join_null_safe(
        prepare_side(left_df, "left"), prepare_side(right_df, "right"), keys, "full"
    )
    comparison_df = joined_df.withColumn("verdict", match_status).drop(
        "_in_left", "_in_right"
    )
    if strict:
        try:
            fail_on_errors(
                comparison_df.filter(F.col("verdict") != "equal"),
                "key(s) on which the tables disagree",
            )
        except DataError as exc:
            raise CheckError(str(exc)) from None
    return comparison_df


class ControlCheck(NamedTuple):
    """A comparison of two independently computed values of the same metric."""

    check: str
    expected: float
    actual: float

    @property
    def ok(self) -> bool:
        if isinstance(self.expected, int):
            return self.actual == self.expected
        return math.isclose(
            self.actual,
            self.expected,
            rel_tol=RELATIVE_TOLERANCE,
            abs_tol=ABSOLUTE_TOLERANCE,
        )


def enforce_control_checks(checks: Sequence[ControlCheck]) -> None:
    """Raise ``CheckError`` if any control check fails, listing all failures."""
    failures = [
        f"{c.check}: expected {c.expected}, found {c.actual}"
        for c in checks
        if not c.ok
    ]
    if failures:
        raise CheckError("; ".join(failures))


def control_checks_to_df(
    spark: SparkSession, checks: Sequence[ControlCheck]
) -> DataFrame:
    """Convert control checks to a DataFrame with columns ``check, expected, actual, ok``."""
    rows = [(c.check, float(c.expected), float(c.actual), c.ok) for c in checks]
    return create_local_dataframe(
        spark, rows, "check string, expected double, actual double, ok boolean"
    )
