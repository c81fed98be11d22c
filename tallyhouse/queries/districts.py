"""Data quality checks and rankings for the district sales table. Duplicate rows are reported, never removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    format_fixed_decimals,
    format_thousands,
    trillions_label,
)
from tallyhouse.operators import profiling
from tallyhouse.operators.aggregates import total_mean_count
from tallyhouse.operators.ranking import top_k_groups_per_parent
from tallyhouse.plans.district_sales import age_totals, top_services
from tallyhouse.queries.sql_fragments import DISTRICTS_CTE, number_sql
from tallyhouse.sinks.json import read_json, flatten_report, write_json
from tallyhouse.sources.districts import (
    AGE_BANDS,
    DISTRICT_COLUMNS,
    MEASURES,
    TEXT_COLUMNS,
    read_districts,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import new_scratch_path

_DISTRICT_COLUMNS_SQL = ", ".join(DISTRICT_COLUMNS)
_DUPLICATE_COUNT_EXPR = f"count(*) - count(DISTINCT ({_DISTRICT_COLUMNS_SQL}))"


def _build_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quality_report(
        read_districts(spark, data_dir), DISTRICT_COLUMNS, MEASURES
    )


STRIP_TEXT_SQL = (
    f"WITH {DISTRICTS_CTE} SELECT row_id, {', '.join(TEXT_COLUMNS)} FROM districts"
)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from the four text columns."""
    return read_districts(spark, data_dir).select("row_id", *TEXT_COLUMNS)


COERCE_NUMERIC_SQL = (
    f"WITH {DISTRICTS_CTE} SELECT row_id, {', '.join(MEASURES)} FROM districts"
)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the six measures to double, returning null for non-numeric values."""
    return read_districts(spark, data_dir).select("row_id", *MEASURES)


COERCION_AUDIT_SQL = " UNION ALL ".join(
    f"""(WITH cells AS (SELECT {name} AS raw, {number_sql(name)} AS x FROM district_sales),
    worst AS (
        SELECT raw, count(*) AS n FROM cells WHERE raw IS NOT NULL AND x IS NULL
        GROUP BY raw ORDER BY n DESC, raw LIMIT 1
    )
    SELECT '{name}' AS column_name, count(*) - count(raw) AS already_null, count(x) AS converted,
        count(raw) - count(x) AS lost, sum(x) AS converted_total, (SELECT raw FROM worst) AS commonest_lost,
        coalesce((SELECT n FROM worst), 0) AS commonest_lost_count
    FROM cells)"""
    for name in MEASURES
)


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per measure, how many values cast to numbers and how many would silently become null."""
    return profiling.audit_coercion(
        read_table(spark, data_dir, "district_sales"), MEASURES
    )


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the six long-tailed measures in a single scan, with exact moments and approximate quartiles."""
    return profiling.describe_roughly(read_districts(spark, data_dir), MEASURES)


DUPLICATE_ROW_COUNT_SQL = f"""WITH {DISTRICTS_CTE}
SELECT count(*) AS row_count, {_DUPLICATE_COUNT_EXPR} AS duplicate_rows FROM districts"""


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the number of duplicates on the ten cleaned columns, excluding first occurrences."""
    return (
        _build_quality_report(spark, data_dir)
        .select("rows", "selected_duplicate_rows")
        .toDF("row_count", "duplicate_rows")
    )


DUPLICATE_ROW_GROUPS_SQL = f"""WITH {DISTRICTS_CTE}
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) - 1 AS repeats, district_name, service_name
FROM districts GROUP BY {_DISTRICT_COLUMNS_SQL} HAVING repeats > 0"""


def duplicate_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group of duplicates on the ten cleaned columns, with its first and last row IDs."""
    groups = profiling.find_duplicate_groups(
        read_districts(spark, data_dir), DISTRICT_COLUMNS, "row_id"
    )
    return groups.select(
        "first_row_id", "last_row_id", "repeats", "district_name", "service_name"
    )


SINK_JSON_REPORT_SQL = f"WITH {DISTRICTS_CTE} " + " UNION ALL ".join(
    f"SELECT '{path}' AS json_path, {metric_expr} AS figure FROM districts GROUP BY ()"
    for path, metric_expr in [
        ("rows", "count(*)"),
        ("columns", len(DISTRICT_COLUMNS)),
        ("selected_duplicate_rows", _DUPLICATE_COUNT_EXPR),
        *(
            (f"missing_values.{name}", f"count(*) - count({name})")
            for name in DISTRICT_COLUMNS
        ),
        *(
            (f"negative_values.{name}", f"count(*) FILTER ({name} < 0)")
            for name in MEASURES
        ),
        *(
            (f"zero_values.{name}", f"count(*) FILTER ({name} = 0)")
            for name in MEASURES
        ),
    ]
)


def sink_json_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality report as a single JSON object, read it back and return its flattened metrics."""
    report = _build_quality_report(spark, data_dir)
    path = new_scratch_path(spark, "quality")
    write_json(report, path)
    return flatten_report(read_json(spark, path, report.schema))


TOP_K_GROUPS_SQL = f"""WITH {DISTRICTS_CTE}
SELECT service_name, sum(monthly_sales) AS total, row_number() OVER (ORDER BY total DESC, service_name)::INT AS place,
    format('{{:,}}', round_even(total, 0)::HUGEINT) AS total_label
FROM districts WHERE service_name IS NOT NULL AND monthly_sales IS NOT NULL
GROUP BY service_name QUALIFY place <= 10"""


def top_k_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten services by total sales."""
    return top_services(read_districts(spark, data_dir))


TOP_SERVICES_PER_DISTRICT_SQL = f"""WITH {DISTRICTS_CTE}
SELECT district_name, service_name, sum(monthly_sales) AS total,
    row_number() OVER (PARTITION BY district_name ORDER BY total DESC, service_name)::INT AS place,
    sum(total) OVER (PARTITION BY district_name) AS district_total
FROM districts WHERE district_name IS NOT NULL AND service_name IS NOT NULL AND monthly_sales IS NOT NULL
GROUP BY district_name, service_name QUALIFY place <= 10"""


def top_services_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten services by sales in each district, with the district total across all services."""
    top = top_k_groups_per_parent(
        read_districts(spark, data_dir),
        "district_name",
        "service_name",
        "monthly_sales",
    )
    return top.withColumnRenamed("parent_total", "district_total")


COLUMN_TOTALS_SQL = f"WITH {DISTRICTS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{label}' AS age_label, sum({name}) AS total,
        printf('%.2f조', total / 1e12) AS trillions_label
    FROM districts""" for name, label in AGE_BANDS.items()
)


def column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per age band, labelled for the age chart."""
    return age_totals(read_districts(spark, data_dir))


FORMAT_AMOUNTS_SQL = f"""WITH {DISTRICTS_CTE}
SELECT district_type, sum(monthly_sales) AS total, format('{{:,}}', round_even(total, 0)::HUGEINT) AS total_label,
    printf('%.2f', total) AS decimal_label, printf('%.2f조', total / 1e12) AS trillions_label
FROM districts GROUP BY district_type"""


def format_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per district type in the three report formats: thousands separators, two decimals and trillions."""
    total = F.col("total")
    return total_mean_count(
        read_districts(spark, data_dir), ["district_type"], "monthly_sales"
    ).select(
        "district_type",
        total,
        format_thousands(total).alias("total_label"),
        format_fixed_decimals(total).alias("decimal_label"),
        trillions_label(total).alias("trillions_label"),
    )
