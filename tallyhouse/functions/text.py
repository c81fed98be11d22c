"""Trimming and blank handling for all Unicode whitespace, not only the ASCII space."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers that spreadsheets and data tools write into CSV fields.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, preserving nulls."""
    return F.regexp_extract(text, r"(?Us)\A\s*+(.*\S)", 1)


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or whitespace-only; never null."""
    return F.coalesce(~text.rlike(r"(?U)\S"), F.lit(True))


def blank_to_null(text: Column) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return F.when(~is_blank(text), strip(text))


def null_words_to_null(text: Column) -> Column:
    """Replace exact matches of ``NULL_TOKENS`` with null. Whitespace-padded tokens are left unchanged."""
    return F.when(F.find_in_set(text, F.lit(",".join(NULL_TOKENS))) == 0, text)


def text_array(values: Iterable[str]) -> Column:
    """Build a constant array of single-line strings, sent to the JVM as one literal regardless of length."""
    values = list(values)
    return F.slice(F.split(F.lit("\n".join(values)), "\n"), 1, len(values))


def first_label(
    cases: Iterable[tuple[str, Column]], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching ``(label, condition)`` pair, or ``otherwise`` if none match."""
    case_expr = None
    for label, condition in cases:
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return case_expr.otherwise(otherwise)


def all_labels(cases: Iterable[tuple[str, Column]], separator: str = ",") -> Column:
    """Concatenate the labels of all true conditions with ``separator``, or return null if there are none."""
    joined = F.concat_ws(
        separator, *(F.when(condition, label) for label, condition in cases)
    )
    return F.nullif(joined, F.lit(""))
