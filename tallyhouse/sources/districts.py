"""Read sales estimates by trade district and service from the loaded table or from wide Korean CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.text import null_words_to_null, strip
from tallyhouse.sources.csv_files import CsvPolicy, extract_csv_rows, parse_csv_files
from tallyhouse.sources.csv_pieces import CsvFiles, read_landed_csv_files
from tallyhouse.sources.files import Files, FileScan, build_file_scan
from tallyhouse.sources.tables import read_table

# Maps internal column names to CSV headers for the ten columns used from the published files.
DISTRICT_HEADERS = {
    "district_name": "상권_코드_명",
    "district_type": "상권_구분_코드_명",
    "service_code": "서비스_업종_코드",
    "service_name": "서비스_업종_코드_명",
    "monthly_sales": "당월_매출_금액",
    "male_sales": "남성_매출_금액",
    "female_sales": "여성_매출_금액",
    "age10_sales": "연령대_10_매출_금액",
    "age20_sales": "연령대_20_매출_금액",
    "age30_sales": "연령대_30_매출_금액",
}
DISTRICT_COLUMNS = tuple(DISTRICT_HEADERS)
TEXT_COLUMNS = DISTRICT_COLUMNS[:4]
MEASURES = DISTRICT_COLUMNS[4:]

# The age-band measures and their chart labels.
AGE_BANDS = {"age10_sales": "10대", "age20_sales": "20대", "age30_sales": "30대"}


def clean_districts(raw_df: DataFrame) -> DataFrame:
    """Trim the text columns (blank values become empty strings) and convert measures to numbers, or null if invalid."""
    trimmed_columns = {name: strip(F.col(name)) for name in TEXT_COLUMNS}
    return raw_df.withColumns(
        trimmed_columns | {name: to_number(F.col(name)) for name in MEASURES}
    )


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the district sales table."""
    return clean_districts(read_table(spark, data_dir, "district_sales"))


def parse_district_files(files: CsvFiles | DataFrame) -> DataFrame:
    """Parse district files. A valid file is UTF-8 or CP949 and has all ten columns and at least one data row."""
    policy = CsvPolicy(
        "korean", required=tuple(DISTRICT_HEADERS.values()), refuse_no_rows=True
    )
    return parse_csv_files(files, policy)


def district_rows(parsed: DataFrame, keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """Extract cleaned rows from valid files, with the file-level ``keep`` columns. Null markers become null."""
    converters = dict.fromkeys(TEXT_COLUMNS, _clean_text) | dict.fromkeys(
        MEASURES, to_number
    )
    return extract_csv_rows(parsed, DISTRICT_HEADERS, converters, keep).drop("surplus")


def _clean_text(field: Column) -> Column:
    return strip(null_words_to_null(field))


def scan_district_files(
    spark: SparkSession, source: Files, strict: bool = False
) -> FileScan:
    """Read UTF-8 or CP949 district CSV files from a table or folder, extracting rows with ``district_rows``."""
    return build_file_scan(
        parse_district_files(read_landed_csv_files(spark, source)),
        district_rows,
        strict,
    )
