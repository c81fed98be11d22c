"""Queries on manually entered sales rows. Duplicate entries are not removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import dates, text
from tallyhouse.operators.aggregates import collect_sorted_arrays, totals_by
from tallyhouse.operators.cleaning import above, at_least, coerce_numbers, drop_nulls
from tallyhouse.operators.ranking import top_rows, with_row_number
from tallyhouse.operators.sales_rules import (
    HIGH_VALUE,
    accepted_entries,
    entry_validation_rules,
    quarantined_entries,
)
from tallyhouse.operators.validation import rejection_counts
from tallyhouse.queries.sql_fragments import (
    VALIDATED_ENTRIES_CTE,
    is_year_month_sql,
    number_sql,
    strip_sql,
    utc_sql,
)
from tallyhouse.sinks.csv import read_csv, write_csv
from tallyhouse.sinks.json import read_json, write_json
from tallyhouse.sinks.parquet import write_parquet
from tallyhouse.sources.sale_files import SALE_COLUMNS
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import new_scratch_path

_PRICED_CTE = f"priced AS (SELECT row_id, month, region, category, {number_sql('amount')} AS amount FROM sale_entries)"


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_entries")


def _read_priced_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = coerce_numbers(_entries(spark, data_dir), ["amount"])
    return entries.select("row_id", "month", "region", "category", "amount")


def _read_high_value_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return at_least(_read_priced_entries(spark, data_dir), "amount", HIGH_VALUE)


def _round_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    rejected = quarantined_entries(_entries(spark, data_dir), ["row_id"])
    path = new_scratch_path(spark, "quarantine")
    write_json(rejected, path)
    return read_json(spark, path, rejected.schema)


VALIDATE_SALES_RULES_SQL = f"WITH {VALIDATED_ENTRIES_CTE} SELECT * FROM accepted"


def validate_sales_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that pass the sales validation rules, with values trimmed and cast."""
    return accepted_entries(_entries(spark, data_dir), ["row_id"])


QUARANTINE_INVALID_ROWS_SQL = f"""WITH {VALIDATED_ENTRIES_CTE}
SELECT row_id, month, region, amount, category, extra, string_split(errors, ',') AS errors
FROM judged WHERE judged.errors <> ''"""


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows as JSON and read them back with raw values and ``field:code`` error labels."""
    error_labels = F.transform(
        "errors", lambda error: F.concat_ws(":", error["field"], error["code"])
    )
    return _round_trip_quarantine(spark, data_dir).select(
        "row_id", "row.*", error_labels.alias("errors")
    )


SINK_JSON_REJECTS_SQL = f"""WITH {VALIDATED_ENTRIES_CTE},
listed AS (SELECT *, unnest(string_split(errors, ',')) AS error FROM judged WHERE errors <> '')
SELECT row_id, split_part(error, ':', 1) AS field, split_part(error, ':', 2) AS code,
    CASE field WHEN 'month' THEN month WHEN 'region' THEN region WHEN 'amount' THEN amount
        ELSE to_json(extra)::VARCHAR END AS input
FROM listed"""


def sink_json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the JSON quarantine into one row per error, with its field, code and invalid input."""
    return (
        _round_trip_quarantine(spark, data_dir)
        .select("row_id", F.inline("errors"))
        .drop("message")
    )


DAILY_REJECTION_SUMMARY_SQL = f"""WITH {VALIDATED_ENTRIES_CTE}
SELECT {utc_sql("entered_at")}::DATE AS entry_day, count(*) AS rows_read,
    count(*) FILTER (errors = '') AS accepted, count(*) FILTER (errors <> '') AS rejected,
    count(month_error) AS bad_month, count(region_error) AS bad_region,
    count(amount_error) AS bad_amount, count(extra_error) AS bad_extra, rejected / rows_read AS rejection_rate
FROM judged GROUP BY entry_day"""


def daily_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted rows, rejected rows and failures per field for each UTC entry date."""
    entry_day = dates.utc_day(F.col("entered_at")).alias("entry_day")
    return rejection_counts(
        _entries(spark, data_dir), entry_validation_rules(), entry_day
    )


NESTED_GROUP_TOTALS_SQL = f"""WITH {VALIDATED_ENTRIES_CTE}
SELECT month, list(category ORDER BY category) AS categories, list(total ORDER BY category) AS totals
FROM (SELECT month, category, sum(amount) AS total FROM accepted WHERE category IS NOT NULL GROUP BY ALL)
GROUP BY month"""


def nested_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accepted rows by month into parallel arrays of categories and totals, sorted by category."""
    accepted = drop_nulls(validate_sales_rules(spark, data_dir), ["category"])
    totals = totals_by(accepted, ["month", "category"], "amount")
    return collect_sorted_arrays(
        totals, "month", [F.col("category")], categories="category", totals="total"
    )


FILTER_AT_LEAST_SQL = (
    f"WITH {_PRICED_CTE} SELECT * FROM priced WHERE amount >= {HIGH_VALUE}"
)


def filter_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a numeric amount at or above the high-value threshold."""
    return _read_high_value_entries(spark, data_dir)


FILTER_ABOVE_SQL = (
    f"WITH {_PRICED_CTE} SELECT * FROM priced WHERE amount > {HIGH_VALUE}"
)


def filter_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales strictly above the high-value threshold."""
    return above(_read_priced_entries(spark, data_dir), "amount", HIGH_VALUE)


FILTER_HIGH_VALUE_SQL = f"""WITH {_PRICED_CTE}
SELECT *, amount > {HIGH_VALUE} AS strictly_above FROM priced WHERE amount >= {HIGH_VALUE}"""


def filter_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-value sales, flagging those strictly above the threshold."""
    return _read_high_value_entries(spark, data_dir).withColumn(
        "strictly_above", F.col("amount") > HIGH_VALUE
    )


FILTERED_GROUP_TOTALS_SQL = f"""WITH {_PRICED_CTE}
SELECT region, sum(amount) AS total, count(*) AS n, row_number() OVER (ORDER BY region NULLS LAST) AS place
FROM priced WHERE amount >= {HIGH_VALUE} GROUP BY region"""


def filtered_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum high-value sales by region and number the rows in region order. Regions with none are omitted."""
    totals = totals_by(_read_high_value_entries(spark, data_dir), ["region"], "amount")
    return with_row_number(totals.orderBy(F.asc_nulls_last("region")))


DISTINCT_KEYS_SQL = f"""WITH {_PRICED_CTE}
SELECT region, row_number() OVER (ORDER BY region NULLS LAST) AS place
FROM priced WHERE amount >= {HIGH_VALUE} GROUP BY region"""


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct regions with a high-value sale, numbered in ascending order."""
    regions = _read_high_value_entries(spark, data_dir).select("region").distinct()
    return with_row_number(regions.orderBy(F.asc_nulls_last("region")))


TOP_K_ROWS_SQL = f"""WITH {_PRICED_CTE}
SELECT row_number() OVER (ORDER BY amount DESC, row_id)::INT AS place, *
FROM priced WHERE amount IS NOT NULL QUALIFY place <= 3"""


def top_k_rows(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` sales by amount, breaking ties by lowest ``row_id``."""
    sales = _read_priced_entries(spark, data_dir)
    return top_rows(sales, "amount", ["row_id"], k).select("place", *sales.columns)


BLANK_TO_NULL_SQL = (
    f"SELECT row_id, nullif({strip_sql('category')}, '') AS category FROM sale_entries"
)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each row's optional category and convert blank values to null."""
    return _entries(spark, data_dir).select(
        "row_id", text.blank_to_null(F.col("category")).alias("category")
    )


MATCH_YEAR_MONTH_SQL = f"""
SELECT row_id, month, {is_year_month_sql(strip_sql("month"))} AS is_year_month FROM sale_entries"""


def match_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw month and whether it matches ``YYYY-MM`` after trimming."""
    is_year_month = dates.is_year_month(text.strip(F.col("month"))).alias(
        "is_year_month"
    )
    return _entries(spark, data_dir).select("row_id", "month", is_year_month)


SINK_CSV_BOM_SQL = r"""
SELECT row_id, nullif(COLUMNS('^(month|region|amount|category)$'), '') AS "\0" FROM sale_entries"""


def sink_csv_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rows to CSV with a BOM for spreadsheets and read them back. Empty strings become null."""
    entries = _entries(spark, data_dir).select("row_id", *SALE_COLUMNS)
    path = new_scratch_path(spark, "entries_csv")
    write_csv(entries, path, bom=True)
    return read_csv(spark, path, entries.schema)


SINK_PARQUET_SQL = VALIDATE_SALES_RULES_SQL


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted rows to Parquet and read them back."""
    accepted = validate_sales_rules(spark, data_dir)
    path = new_scratch_path(spark, "entries_parquet")
    write_parquet(accepted, path)
    return spark.read.schema(accepted.schema).parquet(path)
