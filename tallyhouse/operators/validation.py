"""Row-level validation rules that collect all errors per row, and helpers to log or raise them."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.errors import DataError
from tallyhouse.frames import with_columns_once
from tallyhouse.functions.text import first_label
from tallyhouse.sinks.json import write_json

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FieldRule:
    """Validation checks for one field, mapping error codes to failure conditions.

    The first matching condition determines the error. ``must`` is the requirement stated in the message, either one
    string or one per code. ``shown`` is the input value to report and defaults to the column named ``field``.
    """

    field: str
    failures: Mapping[str, Column]
    shown: Column | None = None
    must: str | Mapping[str, str] = "be valid"

    @property
    def code(self) -> Column:
        """The field's error code, or null if it is valid."""
        return first_label(self.failures.items())

    @property
    def error(self) -> Column:
        """The field's ``field_error`` struct, with a null code if it is valid."""
        requirements = (
            dict.fromkeys(self.failures, self.must)
            if isinstance(self.must, str)
            else self.must
        )
        message = first_label(
            (f"{self.field} must {requirements[code]}", cond)
            for code, cond in self.failures.items()
        )
        input_value = F.col(self.field) if self.shown is None else self.shown
        return field_error(
            F.lit(self.field), self.code, input_value.cast("string"), message
        )


def field_error(
    field: Column, code: Column, input_value: Column, message: Column
) -> Column:
    """Build a validation error struct: ``(field, code, input, message)``."""
    return F.struct(
        field.alias("field"),
        code.alias("code"),
        input_value.alias("input"),
        message.alias("message"),
    )


def field_errors(rules: Sequence[FieldRule]) -> Column:
    """Return an array of a row's validation errors, in rule order."""
    return F.filter(
        F.array(*(rule.error for rule in rules)),
        lambda error: error["code"].isNotNull(),
    )


def passes_rules(rules: Sequence[FieldRule]) -> Column:
    """Return a predicate that is true for rows passing all rules."""
    return F.isnull(F.coalesce(*(rule.code for rule in rules)))


def rejected_rows(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Return invalid rows with an added ``errors`` array: ``(field, code, input, message)`` per invalid field."""
    return with_columns_once(
        df.filter(~passes_rules(rules)), {"errors": field_errors(rules)}
    )


def rejection_counts(
    df: DataFrame, rules: Sequence[FieldRule], group_by: Column
) -> DataFrame:
    """Count rows read, accepted and rejected per group, with ``bad_<field>`` counts and the rejection rate."""
    flags_df = df.select(
        group_by, *(rule.code.isNotNull().alias(f"bad_{rule.field}") for rule in rules)
    )
    group_col, *flag_cols = flags_df.columns
    is_rejected = F.array_contains(F.array(*flag_cols), True)
    counts_df = flags_df.groupBy(group_col).agg(
        F.count("*").alias("rows_read"),
        F.count_if(~is_rejected).alias("accepted"),
        F.count_if(is_rejected).alias("rejected"),
        *(F.count_if(name).alias(name) for name in flag_cols),
    )
    return counts_df.withColumn(
        "rejection_rate", F.col("rejected") / F.col("rows_read")
    )


def report_errors(
    errors_df: DataFrame,
    description: str,
    strict: bool = False,
    path: str | None = None,
) -> int:
    """Return the error count. If nonzero, log it with the first error, or raise ``DataError`` if ``strict``.

    The first error is the smallest row, compared column by column, and the only one collected to the driver.
    If ``path`` is set, the same pass writes all errors there as JSON.
    """
    first_error = F.min(F.struct(*errors_df.columns))
    error_text = F.concat_ws(
        ", ",
        *(
            F.concat(F.lit(f"{name}="), first_error[name].cast("string"))
            for name in errors_df.columns
        ),
    )
    aggregates = F.count("*").alias("count"), error_text.alias("first")
    if path is None:
        metrics = errors_df.agg(*aggregates).first()
    else:
        observation = Observation()
        write_json(errors_df.observe(observation, *aggregates), path)
        metrics = observation.get
    if metrics["count"]:
        message = f"{metrics['count']} {description}; the first: {metrics['first']}"
        if strict:
            raise DataError(message)
        log.warning(message)
    return metrics["count"]


def fail_on_errors(errors_df: DataFrame, description: str) -> None:
    """Raise ``DataError`` unless ``errors_df`` is empty."""
    report_errors(errors_df, description, strict=True)
