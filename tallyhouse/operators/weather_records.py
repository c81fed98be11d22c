"""Parse and validate weather readings whose JSON fields have Korean or English names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import with_columns_once, prevent_inlining, repartition_if_needed
from tallyhouse.functions.json_values import Json, parse_json
from tallyhouse.functions.numbers import format_shortest_decimal, to_number
from tallyhouse.functions.text import all_labels, blank_to_null
from tallyhouse.joins import Lookup
from tallyhouse.operators.cleaning import select_by_alias

# Maps each weather field to the Korean name used in payloads and output.
KOREAN_NAMES = {"city": "도시", "temperature": "기온", "local_time": "현지시각"}

_PAYLOAD_FIELDS = ("city", "temperature", "temperature_text", "local_time")


def parse_payloads(records_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with its parsed fields and ``is_object``. Korean keys take precedence, even if null.

    Text fields are trimmed, and null if blank or not a JSON string. The temperature goes in ``temperature``
    if it is a JSON number, or in ``temperature_text`` if it is a JSON string.
    """
    payload = Json.document(F.col("payload"))
    fields = {
        name: payload.first_of(korean_name, name)
        for name, korean_name in KOREAN_NAMES.items()
    }
    city, temperature, local_time = (Json(F.col(name)) for name in fields)
    text_cols = {
        "city": city.string(),
        "temperature_text": temperature.string(),
        "local_time": local_time.string(),
    }
    non_text_cols = {
        "temperature": temperature.number(),
        "is_object": payload.is_object(),
    }
    trimmed_cols = {name: blank_to_null(F.col(name)) for name in text_cols}
    parsed_df = with_columns_once(
        repartition_if_needed(records_df, "record_id"),
        {"payload": parse_json(F.col("payload"))},
    )
    return (
        parsed_df.withColumns(fields)
        .withColumns(text_cols | non_text_cols)
        .withColumns(trimmed_cols)
        .drop("payload")
    )


def numeric_temperature() -> Column:
    """Return the temperature as a double, from either a JSON number or a numeric string."""
    return F.coalesce("temperature", to_number(F.col("temperature_text")))


def textual_temperature() -> Column:
    """Return the temperature as a string, from either a JSON string or a JSON number."""
    return F.coalesce("temperature_text", format_shortest_decimal(F.col("temperature")))


def _flag_batches(df: DataFrame, condition: Column, flag_col: str) -> DataFrame:
    """Add ``flag_col``, true if no row in the batch matches ``condition``. No task has to hold a whole batch."""
    failed_batches_df = (
        df.filter(condition)
        .select("batch_id")
        .distinct()
        .withColumn(flag_col, F.lit(False))
    )
    return (
        Lookup.of(failed_batches_df)
        .join_onto(df, ["batch_id"], "left")
        .fillna({flag_col: True})
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Normalize records to one schema, adding ``faults`` and ``batch_ok``. One invalid record fails its batch."""
    invalid_fields = all_labels(
        [
            ("city", F.isnull("city")),
            ("temperature", F.isnull("temperature") & F.isnull("temperature_text")),
            ("local_time", F.isnull("local_time")),
        ]
    )
    errors = F.when(F.col("is_object"), invalid_fields).otherwise("payload")
    validated_df = with_columns_once(parse_payloads(records_df), {"faults": errors})
    value_cols = [
        F.when(F.isnull("faults"), F.col(name)).alias(name) for name in _PAYLOAD_FIELDS
    ]
    flagged_df = _flag_batches(validated_df, F.isnotnull("faults"), "batch_ok")
    return flagged_df.select("record_id", "batch_id", *value_cols, "faults", "batch_ok")


def promote_types_per_batch(records_df: DataFrame) -> DataFrame:
    """Promote each batch's temperatures to a common type: double if all are numeric, otherwise string."""
    parsed_df = prevent_inlining(
        parse_payloads(records_df), ["temperature", "temperature_text"]
    )
    readings = parsed_df.filter(
        "temperature IS NOT NULL OR temperature_text IS NOT NULL"
    )
    is_numeric = F.col("numeric")
    return _flag_batches(readings, numeric_temperature().isNull(), "numeric").select(
        "record_id",
        "batch_id",
        F.when(is_numeric, "double").otherwise("string").alias("column_type"),
        F.when(is_numeric, numeric_temperature()).alias("temperature"),
        F.when(~is_numeric, textual_temperature()).alias("temperature_text"),
    )


def to_korean_table(readings: DataFrame) -> DataFrame:
    """Return valid readings with Korean column names. The temperature is numeric only if every value is."""
    all_numeric = readings.filter(numeric_temperature().isNull()).isEmpty()
    temperature = numeric_temperature() if all_numeric else textual_temperature()
    return select_by_alias(
        readings.withColumn("temperature", temperature), KOREAN_NAMES
    )


def valid_batches_to_korean_table(records_df: DataFrame) -> DataFrame:
    """Apply ``to_korean_table`` to the batches in which every record is valid."""
    return to_korean_table(validate_records(records_df).filter(F.col("batch_ok")))
