"""Parse and validate CSV files with headers, where schema, encoding and data quality vary by file.

Spark's CSV source binds columns by position for a whole scan and validates row by row. These feeds need
columns resolved by name in each file, and each file accepted or rejected as a whole. Both steps run while a
file is still a single row, so no records are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import with_columns_once, prevent_inlining, union_by_name
from tallyhouse.functions import charsets
from tallyhouse.functions.csv_text import (
    first_record,
    has_more_fields,
    split_fields,
    split_records,
    unquote,
)
from tallyhouse.functions.numbers import to_integer, to_number
from tallyhouse.functions.text import first_label, null_words_to_null, text_array
from tallyhouse.joins import Lookup
from tallyhouse.operators.validation import fail_on_errors
from tallyhouse.session import limit_arrow_batches
from tallyhouse.sources.csv_lines import LineScan, with_line_index
from tallyhouse.sources.csv_pieces import CsvFiles

_DECODERS = {
    "utf8": charsets.decode_utf8,
    "utf8_lossy": charsets.decode_utf8_lossy,
    "korean": lambda content: charsets.decode_korean(content, F.col("in_utf8")),
}

# The header is record 1.
FIRST_DATA_RECORD = 2

# File rejection reasons, in order of precedence.
ERROR_CODES = (
    "missing",
    "undecodable",
    "no_header",
    "missing_columns",
    "long_row",
    "no_rows",
)

# Candidate types for schema inference, from narrowest to widest.
TYPES = ("bigint", "double", "string")

Converter = Callable[[Column], Column]


@dataclass(frozen=True)
class CsvPolicy:
    """Decoding and validation rules for a feed. Undecodable or headerless files are always rejected."""

    decoding: Literal["utf8", "utf8_lossy", "korean"] = "utf8"
    required: Sequence[str] = ()
    refuse_long_rows: bool = False
    refuse_no_rows: bool = False


def parse_csv_files(files: CsvFiles | DataFrame, policy: CsvPolicy) -> DataFrame:
    """Replace each file's content with its data ``records``. A large file's records span multiple rows.

    The other columns are file-level metadata: ``encoding``, ``header`` names, ``row_count``, and ``fault``, which is
    null for a valid file and otherwise one of ``ERROR_CODES``. ``detail`` lists any missing required columns.
    """
    contents, line_scan = _as_csv_files(files)
    parsed = [] if contents is None else [_parse_contents(contents, policy)]
    return union_by_name(
        parsed
        if line_scan is None
        else [*parsed, _parse_plain_lines(line_scan, policy)]
    )


def _as_csv_files(files: CsvFiles | DataFrame) -> CsvFiles:
    return CsvFiles(files) if isinstance(files, DataFrame) else files


def _parse_plain_lines(line_scan: LineScan, policy: CsvPolicy) -> DataFrame:
    """Return one row per data line of each valid file. Rejected or header-only files keep just their header row."""
    header = F.col("header")
    row_count = F.col("lines") - 1
    line_index = F.col("line_index")
    conditions = {
        "missing_columns": F.isnotnull("detail"),
        "long_row": (F.col("widest") > F.size(header)) & policy.refuse_long_rows,
        "no_rows": (row_count == 0) & policy.refuse_no_rows,
    }
    blocks = (
        line_scan.blocks.withColumns(
            {"header": _parse_header(F.col("opening")), "row_count": row_count}
        )
        .withColumn(
            "detail", F.nullif(_missing_columns(header, policy.required), F.lit(""))
        )
        .withColumn("fault", first_label(conditions.items()))
    )
    lines = with_line_index(line_scan.lines, blocks).filter(
        "(fault IS NULL AND row_count > 0) = (line_index > 0)"
    )
    return lines.select(
        *[
            "file_id",
            "file_path",
            "landed_at",
            "header",
            "fault",
            "detail",
            "row_count",
        ],
        F.lit(charsets.UTF8).alias("encoding"),
        F.when(line_index > 0, F.array("line")).otherwise(F.array()).alias("records"),
        (line_index + 1).alias("first_record_no"),
    )


def _parse_contents(files: DataFrame, policy: CsvPolicy) -> DataFrame:
    if policy.decoding == "korean":
        files = _with_utf8_flag(files)
    if "piece" not in files.columns:
        return _parse_and_validate(files, policy)
    is_whole_file = F.isnull("piece")
    chunks = _validate_across_pieces(files.filter(~is_whole_file), policy)
    return (
        _parse_and_validate(files.filter(is_whole_file), policy)
        .unionByName(chunks)
        .drop("piece")
    )


def _with_utf8_flag(files: DataFrame) -> DataFrame:
    """Add ``in_utf8``, true if the whole file is valid UTF-8. An ASCII-only chunk is ambiguous on its own.

    Non-UTF-8 files are decoded in Python, so the Arrow batch size is capped to send only a few at a time.
    """
    limit_arrow_batches(files.sparkSession)
    is_utf8 = charsets.is_utf8(F.col("content"))
    if "piece" not in files.columns:
        return with_columns_once(files, {"in_utf8": is_utf8})
    file_flags = (
        files.filter("piece IS NOT NULL")
        .groupBy("file_id")
        .agg(F.bool_and(is_utf8).alias("in_utf8"))
    )
    joined = Lookup.of(file_flags).join_onto(files, ["file_id"], "left")
    return with_columns_once(joined, {"in_utf8": F.coalesce("in_utf8", is_utf8)})


def _parse_and_validate(files: DataFrame, policy: CsvPolicy) -> DataFrame:
    content, lines, header, records = map(
        F.col, ("content", "lines", "header", "records")
    )
    missing = _missing_columns(header, policy.required)
    conditions = {
        "missing": F.col("absent"),
        "undecodable": F.isnull("encoding"),
        "no_header": F.isnull(header),
    }
    if policy.required:
        conditions["missing_columns"] = missing != ""
    if policy.refuse_long_rows:
        conditions["long_row"] = F.exists(
            records, lambda record: has_more_fields(record, F.size(header))
        )
    if policy.refuse_no_rows:
        conditions["no_rows"] = F.size(records) == 0
    parsed = with_columns_once(
        files, {"lines": split_records(_DECODERS[policy.decoding](content))}
    ).withColumns(
        {
            "encoding": _detect_encoding(policy, lines),
            "absent": F.isnull(content),
            "records": F.slice(lines, 2, F.array_size(lines)),
        }
    )
    validated = with_columns_once(
        parsed,
        {
            "header": _parse_header(F.get(lines, 0)),
            "fault": first_label(conditions.items()),
        },
    )
    return validated.withColumns(
        {
            "detail": F.nullif(missing, F.lit("")),
            "row_count": F.array_size(records).cast("bigint"),
            "first_record_no": F.lit(FIRST_DATA_RECORD).cast("bigint"),
        }
    ).drop("content", "lines", "absent", "in_utf8")


def _validate_across_pieces(chunks: DataFrame, policy: CsvPolicy) -> DataFrame:
    """Add file-level validation results and record offsets to chunks. A file that yields no rows keeps one chunk."""
    file_window = Window.partitionBy("file_id")
    row_count = F.col("row_count")
    error_code = F.col("fault")
    rank = F.when(error_code.isNull(), len(ERROR_CODES)).otherwise(
        F.array_position(text_array(ERROR_CODES), error_code) - 1
    )
    file_error = F.get(
        text_array(ERROR_CODES), F.min(rank).over(file_window).cast("int")
    )
    file_columns = {
        "fault": F.when(
            (file_error != "no_rows") | (F.sum(row_count).over(file_window) == 0),
            file_error,
        ),
        "row_count": F.sum(row_count).over(file_window),
        "first_record_no": F.sum(row_count).over(file_window.orderBy("piece"))
        - row_count
        + FIRST_DATA_RECORD,
    }
    chunk_flags = {
        "has_rows": row_count > 0,
        "is_first": F.col("piece") == F.min("piece").over(file_window),
    }
    chunk_filter = "if(fault IS NULL AND row_count > 0, has_rows, is_first)"
    results = (
        _parse_and_validate(chunks, policy)
        .withColumns(file_columns | chunk_flags)
        .filter(chunk_filter)
    )
    parsed = _parse_and_validate(
        chunks, CsvPolicy(policy.decoding, policy.required)
    ).drop(*file_columns)
    join_keys = ["file_id", "piece"]
    is_decodable = ~F.equal_null(error_code, F.lit("undecodable"))
    joined = Lookup.of(results.select(*join_keys, *file_columns)).join_onto(
        parsed, join_keys
    )
    return joined.withColumns(
        {
            name: F.when(is_decodable, F.col(name))
            for name in ("encoding", "detail", "row_count")
        }
    )


def _detect_encoding(policy: CsvPolicy, decoded: Column) -> Column:
    if policy.decoding == "korean":
        return charsets.detect_korean_charset(F.col("in_utf8"), decoded)
    return F.when(F.isnotnull(decoded), charsets.UTF8)


def _parse_header(header_record: Column) -> Column:
    return F.transform(split_fields(header_record), unquote)


def _missing_columns(header: Column, required: Sequence[str]) -> Column:
    return F.array_join(F.array_except(text_array(sorted(required)), header), ", ")


def extract_csv_rows(
    parsed: DataFrame,
    columns: Mapping[str, str],
    converters: Mapping[str, Converter] | None = None,
    keep: Sequence[str | Column] = ("file_id",),
) -> DataFrame:
    """Extract data rows from valid files. Values are unquoted but otherwise unchanged, unless a converter applies.

    ``columns`` maps output names to header names; a value is null if the file lacks that column or the record
    is too short. Each row also includes its file's ``keep`` columns, its ``record_no``, and any fields beyond
    the header width as ``surplus``.
    """
    header = F.col("header")
    indices = F.array(
        *(F.array_position(header, name) - 1 for name in columns.values())
    )
    valid_files = parsed.filter("fault IS NULL").select(
        *keep,
        "records",
        "first_record_no",
        F.size(header).alias("width"),
        indices.cast("array<int>").alias("places"),
    )
    records = valid_files.selectExpr("*", "posexplode(records) AS (position, record)")
    values = [
        unquote(F.expr(f"get(fields, places[{index}])")).alias(name)
        for index, name in enumerate(columns)
    ]
    rows = with_columns_once(records, {"fields": split_fields(F.col("record"))}).select(
        *valid_files.columns[: len(keep)],
        F.expr("first_record_no + position AS record_no"),
        *values,
        F.transform(F.expr("slice(fields, width + 1, size(fields))"), unquote).alias(
            "surplus"
        ),
    )
    # This also makes codegen emit a separate method for the conversions. Combined with the unquoting, they would
    # exceed the JVM's method size limit for JIT compilation and run several times slower.
    rows = prevent_inlining(rows, list(columns))
    return rows.withColumns(
        {name: convert(F.col(name)) for name, convert in (converters or {}).items()}
    )


def extract_csv_fields(
    parsed: DataFrame, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return each record's ``fields`` and ``header``. Use instead of ``extract_csv_rows`` for unknown schemas."""
    records = parsed.filter("fault IS NULL").select(
        *keep, "header", "first_record_no", F.posexplode("records")
    )
    tokenized = with_columns_once(
        records, {"fields": F.transform(split_fields(F.col("col")), unquote)}
    )
    return tokenized.select(
        *keep, F.expr("first_record_no + pos AS record_no"), "header", "fields"
    )


def csv_cells(parsed: DataFrame) -> DataFrame:
    """Explode valid files into one row per record and column, with ``column_name``, ``text`` and ``is_header``.

    ``text`` is null for missing trailing fields. The header is emitted as an extra record with null values, so
    header-only files still report their columns. For duplicate column names, the first occurrence is used.
    """
    header, records, record = map(F.col, ("header", "records", "record"))
    names = F.transform(
        header,
        lambda name, index: F.when(F.array_position(header, name) == index + 1, name),
    )
    is_first_chunk = F.col("first_record_no") <= FIRST_DATA_RECORD
    with_header = F.when(
        is_first_chunk, F.array_prepend(records, F.lit(None))
    ).otherwise(records)
    files = with_columns_once(parsed.filter("fault IS NULL"), {"column_name": names})
    pairs = F.arrays_zip(
        "column_name", F.coalesce(split_fields(record), F.array()).alias("text")
    )
    exploded = files.select("column_name", F.explode(with_header).alias("record"))
    cells = exploded.select(
        F.isnull(record).alias("is_header"), F.inline(pairs)
    ).filter("column_name IS NOT NULL")
    return with_columns_once(cells, {"text": unquote(F.col("text"))})


def infer_column_types(parsed: DataFrame) -> DataFrame:
    """Infer the narrowest type in ``TYPES`` that fits all values, for each column of each valid file.

    Null markers are ignored, so an all-null column has no inferred type. A file's records reduce to a few
    distinct type signatures, and only those are shuffled.
    """
    # Carry the header in one extra record to avoid repeating it on every data record.
    records = parsed.filter("fault IS NULL").selectExpr(
        "file_id",
        "row_count",
        "header",
        "explode(array_prepend(records, NULL)) AS record",
    )
    record = F.col("record")
    signature = F.transform(F.transform(split_fields(record), unquote), narrowest_type)
    signature_counts = records.groupBy(
        "file_id",
        "row_count",
        F.when(F.isnull(record), F.col("header")).alias("name"),
        signature.alias("type"),
    ).count()
    return (
        signature_counts.withColumns(
            {name: F.coalesce(name, F.array()) for name in ("name", "type")}
        )
        .selectExpr(
            "file_id",
            "row_count",
            "count",
            "posexplode(arrays_zip(name, type)) AS (place, cell)",
        )
        .groupBy("file_id", F.expr("place + 1 AS column_no"))
        .agg(
            F.max("cell.name").alias("column_name"),
            F.max("row_count").alias("row_count"),
            F.expr("sum(nvl2(cell.type, count, 0)) AS non_null"),
            F.get(text_array(TYPES), F.max("cell.type")).alias("inferred_type"),
        )
    )


def profile_header_columns(parsed: DataFrame) -> DataFrame:
    """Profile each column across valid files: its inferred type and its file, row, non-null and null counts."""
    widest_type = F.max_by(
        "inferred_type", F.array_position(text_array(TYPES), F.col("inferred_type"))
    )
    return (
        infer_column_types(parsed)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("files"),
            widest_type.alias("data_type"),
            *map(
                F.expr,
                [
                    "sum(row_count) row_count",
                    "sum(non_null) non_null",
                    "sum(row_count - non_null) missing",
                ],
            ),
        )
    )


def narrowest_type(text: Column) -> Column:
    """Return the index in ``TYPES`` of the narrowest type that can represent ``text``, or null for a null marker."""
    type_index = F.when(F.isnotnull(to_integer(text)), 0).when(
        F.isnotnull(to_number(text)), 1
    )
    return type_index.when(F.isnotnull(null_words_to_null(text)), 2)


def check_headers(
    files: CsvFiles | DataFrame,
    requirements: Mapping[str, Sequence[str]],
    strict: bool = False,
) -> DataFrame:
    """Report the required columns missing from the header, for each file and named requirement.

    Only the header is validated. An invalid byte affects only the column name that contains it.
    """
    files, line_scan = _as_csv_files(files)
    if line_scan is not None:
        headers = line_scan.blocks.filter("is_plain AND lines_before = 0").selectExpr(
            "file_id", "binary(opening) content"
        )
        files = headers if files is None else union_by_name([files, headers])
    names = _parse_header(first_record(charsets.decode_utf8_lossy(F.col("content"))))
    with_header = with_columns_once(
        files, {"header": F.coalesce(names, text_array([]))}
    )
    header = F.col("header")
    results = [
        F.struct(
            F.lit(name).alias("requirement"),
            F.size(header).alias("header_columns"),
            _missing_columns(header, required).alias("missing_columns"),
        )
        for name, required in requirements.items()
    ]
    checks = with_header.select("file_id", F.inline(F.array(*results)))
    if "piece" in files.columns:
        checks = checks.distinct()
    if strict:
        failed = checks.filter(F.col("missing_columns") != "")
        missing = (
            failed.select(F.explode(F.split("missing_columns", ", ")).alias("name"))
            .distinct()
            .collect()
        )
        fail_on_errors(
            failed,
            f"header(s) without some of {', '.join(sorted(row.name for row in missing))}",
        )
    return checks.withColumn("ok", F.col("missing_columns") == "")


def detect_encodings(files: DataFrame, strict: bool = False) -> DataFrame:
    """Detect whether each file is entirely UTF-8 or, failing that, CP949, and report its byte and character counts.

    ``files`` holds either whole files or the output of ``read_landed_parts`` for a table or directory. If ``strict``
    is set, a file that is invalid in both encodings raises an error.
    """
    content = F.col("content")
    text = F.col("text")
    in_utf8 = F.col("in_utf8")
    stats = with_columns_once(
        _with_utf8_flag(files), {"text": charsets.decode_korean(content, in_utf8)}
    ).withColumns(
        {
            "encoding": charsets.detect_korean_charset(in_utf8, text),
            "has_bom": charsets.has_bom(content),
            "size_bytes": F.octet_length(content).cast("bigint"),
            "characters": F.length(text).cast("bigint"),
        }
    )
    if "piece" in files.columns:
        is_decodable = F.bool_and(F.isnotnull("encoding"))
        has_bom = F.min_by("has_bom", F.coalesce("piece", F.lit(0)))
        # A BOM at the start of any chunk after the first is file content, so it counts as a character.
        embedded_bom_count = F.count_if(in_utf8 & F.col("has_bom")) - (
            F.max(in_utf8) & has_bom
        ).cast("int")
        stats = stats.groupBy("file_id").agg(
            F.when(is_decodable, F.max("encoding")).alias("encoding"),
            has_bom.alias("has_bom"),
            F.sum("size_bytes").alias("size_bytes"),
            F.when(is_decodable, F.sum("characters") + embedded_bom_count).alias(
                "characters"
            ),
        )
    report = stats.select("file_id", "encoding", "has_bom", "size_bytes", "characters")
    if strict:
        fail_on_errors(
            report.filter(F.col("encoding").isNull()), "file(s) that fit no charset"
        )
    return report
