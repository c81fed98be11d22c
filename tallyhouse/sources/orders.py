"""Read orders from CSV files or from the loaded table, where only the amount still needs type conversion."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import cached, prevent_inlining
from tallyhouse.functions.dates import to_date
from tallyhouse.functions.numbers import to_integer, to_number
from tallyhouse.functions.text import null_words_to_null
from tallyhouse.operators.cleaning import coerce_numbers, select_required
from tallyhouse.sources.csv_files import (
    Converter,
    CsvPolicy,
    extract_csv_rows,
    parse_csv_files,
)
from tallyhouse.sources.csv_pieces import CsvFiles, read_landed_csv_files
from tallyhouse.sources.files import (
    Files,
    FileScan,
    build_file_scan,
    loaded,
    report_refused,
)
from tallyhouse.sources.tables import read_table

ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "region",
    "category",
    "product_name",
    "payment_method",
    "customer_gender",
    "quantity",
    "unit_price",
    "customer_age",
    "amount",
)
GROUP_KEYS = ("region", "category")
NUMERIC_FEATURES = ("quantity", "unit_price", "customer_age")
TEXT_FEATURES = ("region", "category", "payment_method", "customer_gender")
FEATURES = (*TEXT_FEATURES, *NUMERIC_FEATURES)
NUMERIC_COLUMNS = (*NUMERIC_FEATURES, "amount")

# Required columns for the aggregate job and the model job.
AGGREGATE_COLUMNS = (*GROUP_KEYS, "amount")
MODEL_COLUMNS = ("order_date", *TEXT_FEATURES, *NUMERIC_COLUMNS)

_CONVERTERS = {
    "order_id": to_integer,
    "order_date": to_date,
    "quantity": to_integer,
    "unit_price": to_integer,
    "customer_age": to_integer,
    "amount": to_number,
}

# Converter overrides for ``order_rows`` that preserve decimal values, such as a price of 19.99 or an age of 34.0.
DECIMAL_FEATURES = dict.fromkeys(NUMERIC_FEATURES, to_number)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders table, casting ``amount`` to double. Non-numeric amounts become null."""
    return coerce_numbers(read_table(spark, data_dir, "sale_orders"), ["amount"])


def cached_amounts(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Cache ``keys`` and ``amount`` from ``read_orders`` within a context, so repeated scans convert only once."""
    return cached(read_orders(spark, data_dir).select(*keys, "amount"))


def parse_order_files(
    files: CsvFiles | DataFrame, required: Sequence[str] = ()
) -> DataFrame:
    """Parse UTF-8 order files. Reject a file if any row has more fields than the header, as its columns are misaligned."""
    return parse_csv_files(files, CsvPolicy(required=required, refuse_long_rows=True))


def order_rows(
    parsed: DataFrame,
    columns: Sequence[str] = ORDER_COLUMNS,
    keep: Sequence[str] = ("file_id",),
    **own: Converter
) -> DataFrame:
    """Extract typed orders from valid files. Null markers and unparseable values become null.

    Keyword arguments in ``own`` override the default converters by column name.
    """
    # Null markers never parse as numbers or dates, so only text columns need an explicit check.
    converters = {
        name: (_CONVERTERS | own).get(name, null_words_to_null) for name in columns
    }
    return prevent_inlining(
        extract_csv_rows(
            parsed, {name: name for name in columns}, converters, keep
        ).drop("surplus"),
        columns,
    )


def scan_order_files(
    spark: SparkSession,
    source: Files,
    columns: Sequence[str] = ORDER_COLUMNS,
    strict: bool = False,
) -> FileScan:
    """Read order CSV files from a table or folder using ``order_rows``, rejecting empty and malformed files."""
    parsed = parse_order_files(read_landed_csv_files(spark, source))
    return build_file_scan(parsed, partial(order_rows, columns=columns), strict)


def load_model_orders(
    spark: SparkSession,
    source: Files,
    columns: Sequence[str],
    refused_path: str,
    strict: bool = False,
    date_format: str | None = None,
) -> AbstractContextManager[tuple[DataFrame, list[str]]]:
    """Return a context manager that yields the typed order ``columns`` for training and the sort keys for input order.

    ``source`` is either an orders table with a unique ``row_id`` or order CSV files. Rejected files are reported at
    ``refused_path`` and raise an error if ``strict``. Features keep their decimal values. If a table is missing a
    column, this call raises immediately, before the context is entered.
    """
    day_of = partial(to_date, pattern=date_format)
    if isinstance(source, DataFrame) and "content" not in source.columns:
        orders = select_required(source, ["row_id", *columns])
        if "order_date" in columns:
            orders = orders.withColumn("order_date", day_of(F.col("order_date")))
        return nullcontext((coerce_numbers(orders, NUMERIC_COLUMNS), ["row_id"]))
    return _load_orders_from_files(spark, source, columns, refused_path, strict, day_of)


@contextmanager
def _load_orders_from_files(
    spark: SparkSession,
    source: Files,
    columns: Sequence[str],
    refused_path: str,
    strict: bool,
    day_of: Converter,
) -> Iterator[tuple[DataFrame, list[str]]]:
    parsed = parse_order_files(read_landed_csv_files(spark, source), columns)
    extract_rows = partial(
        order_rows, columns=columns, order_date=day_of, **DECIMAL_FEATURES
    )
    with loaded(parsed, extract_rows) as (orders, files_without_rows):
        # If no orders were loaded, a file's rejection reason is more useful than a later error about missing amounts.
        report_refused(files_without_rows, strict or orders.isEmpty(), refused_path)
        yield orders, ["file_id", "record_no"]


def scan_damaged_order_files(
    spark: SparkSession, source: Files, strict: bool = False
) -> FileScan:
    """Read region, category and amount with lossy UTF-8 decoding, flagging rows with corrupt keys."""
    policy = CsvPolicy("utf8_lossy", required=AGGREGATE_COLUMNS, refuse_long_rows=True)
    return build_file_scan(
        parse_csv_files(read_landed_csv_files(spark, source), policy),
        _extract_repaired_rows,
        strict,
    )


def _extract_repaired_rows(parsed: DataFrame) -> DataFrame:
    return extract_csv_rows(parsed, {name: name for name in AGGREGATE_COLUMNS}).select(
        "file_id",
        "record_no",
        *(F.nullif(key, F.lit("")).alias(key) for key in GROUP_KEYS),
        to_number(F.col("amount")).alias("amount"),
        F.concat_ws("", *GROUP_KEYS)
        .contains("\N{REPLACEMENT CHARACTER}")
        .alias("repaired"),
    )
