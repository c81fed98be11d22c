"""Read sales records sent by branches: JSON documents with strict validation, and CSV files as raw strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import with_columns_once
from tallyhouse.functions.json_values import Json, array_elements, is_json
from tallyhouse.functions.text import all_labels, first_label, is_blank, text_array
from tallyhouse.sources.csv_files import CsvPolicy, extract_csv_rows, parse_csv_files
from tallyhouse.sources.csv_pieces import CsvFiles, read_landed_csv_files
from tallyhouse.sources.files import Files, FileScan, build_file_scan, read_landed_files

# The columns of a sales CSV file, and the keys of a JSON record in validation order.
SALE_COLUMNS = ("month", "region", "amount", "category")
RECORD_KEYS = ("region", "amount", "month", "category")
TEXT_KEYS = ("region", "month", "category")

# Top-level keys that may hold the records array, in order of precedence.
WRAPPER_KEYS = ("Sales", "sales")


def parse_sale_csv_files(files: CsvFiles | DataFrame) -> DataFrame:
    """Parse sales CSV files. Any UTF-8 file with a header is accepted; row-level validation happens downstream."""
    return parse_csv_files(files, CsvPolicy())


def sale_csv_rows(parsed: DataFrame, keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """Extract raw rows from valid files, listing unexpected header names in ``unknown_columns``."""
    unknown_columns = F.array_except("header", text_array(SALE_COLUMNS)).alias(
        "unknown_columns"
    )
    return extract_csv_rows(
        parsed, {name: name for name in SALE_COLUMNS}, keep=[*keep, unknown_columns]
    )


def scan_sale_csv_files(
    spark: SparkSession, source: Files, strict: bool = False
) -> FileScan:
    """Read sales CSV files from a table or folder using ``sale_csv_rows``, skipping unreadable files."""
    return build_file_scan(
        parse_sale_csv_files(read_landed_csv_files(spark, source)),
        sale_csv_rows,
        strict,
    )


def parse_sale_documents(files: DataFrame) -> DataFrame:
    """Parse each JSON file into one row with a ``records`` array, without type coercion or record validation.

    ``fault`` is null if the file contains a top-level or wrapped array; otherwise it is ``missing``, ``bad_json``,
    ``no_wrapper`` or ``not_array``.
    """
    text = F.col("text")
    keys = F.col("keys")
    records = F.col("records")
    is_binary = dict(files.dtypes)["content"] == "binary"
    decoded = (
        F.try_validate_utf8(F.col("content").cast("string"))
        if is_binary
        else F.col("content")
    )
    elements = F.when(~F.col("is_json"), None).when(
        F.isnull(keys), array_elements(text)
    )
    for key in WRAPPER_KEYS:
        elements = elements.when(F.array_contains(keys, key), array_elements(text, key))
    records_schema = (
        f"array<struct<{', '.join(f'{key}: variant' for key in RECORD_KEYS)}>>"
    )
    parsed = with_columns_once(
        files.withColumns({"absent": F.isnull("content"), "text": decoded}),
        {
            "is_json": is_json(text),
            "keys": F.json_object_keys(text),
            "records": F.transform(elements.try_cast(records_schema), _parse_record),
        },
    )
    has_no_wrapper = ~F.arrays_overlap(keys, text_array(WRAPPER_KEYS))
    fault_conditions = [
        ("missing", F.col("absent")),
        ("bad_json", ~F.col("is_json")),
        ("no_wrapper", has_no_wrapper),
    ]
    fault = F.when(
        F.isnull(records), first_label(fault_conditions, otherwise="not_array")
    )
    classified = parsed.withColumns(
        {"fault": fault, "detail": F.lit(None).cast("string")}
    )
    return classified.drop("content", "absent", "text", "is_json", "keys")


def _parse_record(element: Column) -> Column:
    values = {key: element[key] for key in RECORD_KEYS}
    return F.struct(
        F.isnotnull(element).alias("is_object"),
        *(Json(values[key]).string().alias(key) for key in TEXT_KEYS),
        Json(values["amount"]).number().alias("amount"),
        all_labels((key, F.isnull(value)) for key, value in values.items()).alias(
            "missing_keys"
        ),
    )


def validate_sale_documents(parsed: DataFrame) -> DataFrame:
    """Reject files that contain an invalid record, reporting the first failed check of the first such record.

    That check becomes the file's ``fault``; ``record_index`` and ``field_names`` locate the error.
    """
    faults = F.filter(
        F.transform("records", _validate_record),
        lambda result: result["fault"].isNotNull(),
    )
    first_fault = F.col("first")
    detail = F.concat_ws(
        ": ",
        F.format_string("record %d", first_fault["record_index"]),
        first_fault["field_names"],
    )
    return (
        with_columns_once(parsed, {"first": F.get(faults, 0)})
        .withColumns(
            {
                "fault": F.coalesce("fault", first_fault["fault"]),
                "detail": F.when(first_fault.isNotNull(), detail),
                "record_index": first_fault["record_index"],
                "field_names": first_fault["field_names"],
            }
        )
        .drop("first")
    )


def _validate_record(record: Column, index: Column) -> Column:
    amount = record["amount"]
    missing_keys = record["missing_keys"]
    invalid_text_key = first_label((key, is_blank(record[key])) for key in TEXT_KEYS)
    fault = first_label(
        [
            ("not_object", ~record["is_object"]),
            ("missing_key", missing_keys.isNotNull()),
            ("not_number", amount.isNull()),
            ("negative", amount < 0),
            ("bad_text", invalid_text_key.isNotNull()),
        ]
    )
    invalid_fields = F.coalesce(
        missing_keys, F.when(amount >= 0, invalid_text_key).otherwise("amount")
    )
    return F.struct(
        fault.alias("fault"),
        index.alias("record_index"),
        F.when(record["is_object"], invalid_fields).alias("field_names"),
    )


def sale_records(parsed: DataFrame, keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """Explode the records of valid files into one row each, with a zero-based ``record_index``."""
    exploded = parsed.filter("fault IS NULL").selectExpr(
        *keep, "posexplode(records) AS (record_index, record)"
    )
    return exploded.select(*keep, "record_index", "record.*").drop("missing_keys")


def scan_sale_documents(
    spark: SparkSession, source: Files, validate: bool = False, strict: bool = False
) -> FileScan:
    """Read JSON sales files from a table or folder. If ``validate``, reject files that contain an invalid record."""
    parsed = parse_sale_documents(read_landed_files(spark, source))
    return build_file_scan(
        validate_sale_documents(parsed) if validate else parsed, sale_records, strict
    )
