"""Strict number parsing and formatting.

Spark's built-in cast accepts ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats, and trims only ASCII whitespace.
Here a number is an optional sign, ASCII digits with at most one decimal point and an optional exponent.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip

_NUMBER = (
    r"(?U)\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
_INTEGER = r"(?U)\A\s*+[+-]?+[0-9]++\s*+\z"

# Fast path for common formats, which need no trimming and cannot overflow.
_PLAIN_NUMBER = r"\A[0-9]{1,18}+\.?+[0-9]{0,18}+\z"
_PLAIN_INTEGER = r"\A[0-9]{1,18}+\z"

# Korean reports express won amounts in units of 10^12, written 조.
TRILLION = 1e12
TRILLION_SUFFIX = "조"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def to_number(text: Column) -> Column:
    """Parse trimmed ``text`` as a double, or return null if it is not a finite number."""
    fast_path = F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))
    return fast_path.when(
        text.rlike(_NUMBER), finite_or_null(strip(text).try_cast("double"))
    )


def to_integer(text: Column) -> Column:
    """Parse trimmed ``text`` as a 64-bit integer with no decimal point or exponent, or return null if invalid."""
    fast_path = F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint"))
    return fast_path.when(text.rlike(_INTEGER), strip(text).try_cast("bigint"))


def is_close(
    actual: Column, expected: Column, abs_tol: float, rel_tol: float
) -> Column:
    """Return whether two values differ by at most ``abs_tol + rel_tol * |expected|``. Two nulls count as close."""
    within_tolerance = F.abs(actual - expected) <= F.abs(expected) * rel_tol + abs_tol
    return F.equal_null(actual, expected) | F.coalesce(within_tolerance, F.lit(False))


def format_fixed_decimals(value: Column, decimals: int = 2) -> Column:
    """Format ``value`` in fixed-point notation with exactly ``decimals`` places, at any magnitude. Preserves nulls."""
    return F.when(
        value.isNotNull(), F.format_string(f"%.{decimals}f", value.cast("double"))
    )


def format_shortest_decimal(value: Column) -> Column:
    """Format ``value`` as the shortest round-trip string without an exponent; 7 becomes ``7.0``."""
    default_text = value.cast("string")
    # Java's default formatting can emit a redundant digit, so use the lowest precision that round-trips.
    candidates = [
        F.format_string(f"%.{precision}e", F.abs(value)) for precision in (14, 15, 16)
    ]
    scientific = F.coalesce(
        *(F.when(text.try_cast("double") == F.abs(value), text) for text in candidates)
    )
    expanded = F.transform(F.array(scientific), _expand_scientific_notation)[0]
    signed = F.concat(F.when(value < 0, "-").otherwise(""), expanded)
    return F.when(default_text.contains("E"), signed).otherwise(default_text)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\.|0*e.*", "")
    decimal_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), decimal_pos + 1), "0")
    fraction_text = F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits)
    return F.when(decimal_pos <= 0, fraction_text).otherwise(
        F.overlay(padded, F.lit("."), decimal_pos + 1, 0)
    )


def format_thousands(value: Column) -> Column:
    """Round ``value`` to an integer (half to even) and format it with commas as thousands separators."""
    return F.format_number(F.rint(value) + 0.0, 0)


def trillions_label(value: Column) -> Column:
    """Format ``value`` in trillions with two decimals and the Korean unit suffix, as in ``0.43조``."""
    return F.concat(format_fixed_decimals(value / TRILLION), F.lit(TRILLION_SUFFIX))
