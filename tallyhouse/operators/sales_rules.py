"""Validation rules for manually entered sales, and the schemas of accepted and quarantined rows.

Entries have ``month``, ``region``, ``amount`` and ``category`` as raw strings, and any additional fields in
the ``extra`` array. All functions support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_year_month
from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.text import blank_to_null, is_blank, strip
from tallyhouse.operators.validation import FieldRule, passes_rules, rejected_rows

RAW_FIELDS = ("month", "region", "amount", "category", "extra")

# Sales of this amount or more count as high-value.
HIGH_VALUE = 1000


def entry_validation_rules() -> list[FieldRule]:
    """Return rules requiring a ``YYYY-MM`` month, a region, a positive amount and no extras. Category is optional."""
    month = F.col("month")
    amount = to_number(F.col("amount"))
    extra = F.to_json("extra")
    return [
        FieldRule(
            "month",
            {"blank": is_blank(month), "format": ~is_year_month(strip(month))},
            must={"blank": "be filled in, as YYYY-MM", "format": "be YYYY-MM"},
        ),
        FieldRule(
            "region",
            {"blank": is_blank(F.col("region"))},
            must={"blank": "not be blank"},
        ),
        FieldRule(
            "amount",
            {"not_number": amount.isNull(), "not_positive": amount <= 0},
            must={
                "not_number": "be a plain number, such as 1250.5",
                "not_positive": "be a number above 0",
            },
        ),
        FieldRule(
            "extra",
            {"surplus": F.array_size("extra") > 0},
            shown=extra,
            must="be absent",
        ),
    ]


def accepted_entries(
    entries_df: DataFrame, keys: Sequence[str], rules: Sequence[FieldRule] | None = None
) -> DataFrame:
    """Return valid rows with their ``keys``, trimmed strings, blank categories as null and amounts as doubles."""
    return entries_df.filter(passes_rules(rules or entry_validation_rules())).select(
        *keys,
        strip(F.col("month")).alias("month"),
        strip(F.col("region")).alias("region"),
        to_number(F.col("amount")).alias("amount"),
        blank_to_null(F.col("category")).alias("category"),
    )


def quarantined_entries(
    entries_df: DataFrame, keys: Sequence[str], rules: Sequence[FieldRule] | None = None
) -> DataFrame:
    """Return invalid rows with their ``keys``, the raw ``row`` and all validation ``errors``."""
    rejected_df = rejected_rows(entries_df, rules or entry_validation_rules())
    return rejected_df.select(*keys, F.struct(*RAW_FIELDS).alias("row"), "errors")
