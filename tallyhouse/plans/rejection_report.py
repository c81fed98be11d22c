"""Build a rejection report for senders of sales CSV files: each invalid field, its location and the rule it failed."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import with_columns_once
from tallyhouse.functions.text import text_array
from tallyhouse.operators.sales_rules import RAW_FIELDS, entry_validation_rules
from tallyhouse.operators.validation import (
    FieldRule,
    field_error,
    field_errors,
    passes_rules,
)
from tallyhouse.sinks.json import read_json, write_json
from tallyhouse.sinks.runs import recorded_run
from tallyhouse.sources.csv_files import extract_csv_fields
from tallyhouse.sources.csv_pieces import read_landed_csv_files
from tallyhouse.sources.files import Files, loaded, report_refused
from tallyhouse.sources.sale_files import SALE_COLUMNS, parse_sale_csv_files

_UNKNOWN_COLUMN_MESSAGE = (
    f"column '%s' must be removed or be named one of {', '.join(SALE_COLUMNS)}"
)


def run(
    spark: SparkSession, source: Files, output: str, strict: bool = False
) -> DataFrame:
    """Return one row per error: ``file_id, record_no, field_name, code, raw_value, message``.

    The header is record 1. A missing or unknown header column is reported as an error on every record. Writes under
    ``output``: ``rejected`` (JSON, each invalid record with its raw values and errors) and ``refused`` (unreadable
    files, which fail the run if ``strict``).
    """
    parsed = parse_sale_csv_files(read_landed_csv_files(spark, source))
    with recorded_run(spark, output), loaded(
        parsed, _validate_records, ["file_id", "file_path"]
    ) as (records, files_without_rows):
        report_refused(files_without_rows, strict, f"{output}/refused")
        write_json(records.filter("errors IS NOT NULL"), f"{output}/rejected")
    errors = F.inline("errors").alias("field_name", "code", "raw_value", "message")
    return read_json(spark, f"{output}/rejected", records.schema).select(
        "file_id", "record_no", errors
    )


def _validate_records(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Validate and return every numbered record. To save space, ``row`` and ``errors`` are null for valid records."""
    rules = [_adapt_rule_for_csv(rule) for rule in entry_validation_rules()]
    unknown = F.col("unknown")
    unknown_names = F.array_except("header", text_array(SALE_COLUMNS))
    records = extract_csv_fields(parsed, keep).withColumns(
        {name: _get_field(F.lit(name)) for name in SALE_COLUMNS}
    )
    validated = with_columns_once(
        records.withColumn(
            "extra", F.expr("slice(fields, size(header) + 1, size(fields))")
        ),
        {
            "unknown": unknown_names,
            "is_bad": ~passes_rules(rules) | (F.size(unknown) > 0),
        },
    )
    row = F.struct(
        *RAW_FIELDS,
        F.map_from_arrays(unknown, F.transform(unknown, _get_field)).alias("unknown"),
    )
    errors = F.concat(field_errors(rules), F.transform(unknown, _unknown_column_error))
    is_bad = F.col("is_bad")
    return validated.select(
        *keep,
        "record_no",
        F.when(is_bad, row).alias("row"),
        F.when(is_bad, errors).alias("errors"),
    )


def _adapt_rule_for_csv(rule: FieldRule) -> FieldRule:
    """Prepend a missing-column check to a rule or, for the extra-fields rule, show its values as CSV text."""
    if rule.field not in SALE_COLUMNS:
        return replace(
            rule,
            shown=F.array_join(rule.field, ","),
            must="be removed: no field may lie beyond the header",
        )
    return replace(
        rule,
        failures={
            "missing_column": ~F.array_contains("header", rule.field),
            **rule.failures,
        },
        must={"missing_column": "be a column of the header", **rule.must},
    )


def _get_field(name: Column) -> Column:
    return F.get("fields", (F.array_position("header", name) - 1).cast("int"))


def _unknown_column_error(name: Column) -> Column:
    return field_error(
        name,
        F.lit("unknown_column"),
        _get_field(name),
        F.format_string(_UNKNOWN_COLUMN_MESSAGE, name),
    )
