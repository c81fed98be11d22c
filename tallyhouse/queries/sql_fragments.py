"""Shared SQL expressions and CTEs for the DuckDB queries."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_sql(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def number_sql(text: str) -> str:
    """Return SQL that trims ``text`` and parses it as a finite double, or null if invalid."""
    trimmed = strip_sql(text)
    is_numeric = rf"regexp_full_match({trimmed}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) END"


def is_year_month_sql(text: str) -> str:
    """Return a SQL predicate that checks whether ``text`` matches ``YYYY-MM``. Null evaluates to false."""
    return f"coalesce(regexp_full_match({text}, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false)"


def month_sql(text: str) -> str:
    """Return SQL that extracts ``YYYY-MM`` from a ``YYYY-MM-DD`` string, or null if the date is invalid."""
    is_iso_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {is_iso_format} AND try_cast({text} AS DATE) IS NOT NULL THEN left({text}, 7) END"


def utc_sql(timestamp: str) -> str:
    """Return SQL that converts ``timestamp`` to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


ORDERS_CTE = f"typed_orders AS (SELECT * REPLACE ({number_sql('amount')} AS amount) FROM sale_orders)"

INLIERS_CTE = f"""{ORDERS_CTE},
fence AS (
    SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr AS upper_bound
    FROM (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM typed_orders)
),
kept AS (
    SELECT * FROM typed_orders
    WHERE amount BETWEEN (SELECT lower_bound FROM fence) AND (SELECT upper_bound FROM fence)
)"""

TOTAL_MEAN_COUNT_EXPRS = (
    "sum(amount) AS total, avg(amount) AS mean, count(amount) AS count"
)

REPORT_RANK_EXPR = "row_number() OVER (ORDER BY total DESC NULLS LAST, region NULLS LAST, category NULLS LAST) AS place"

DISTRICTS_CTE = f"""districts AS (
    SELECT row_id,
        {strip_sql("COLUMNS('^(district|service)_.*')")} AS "\\0",
        {number_sql("COLUMNS('.*_sales$')")} AS "\\0"
    FROM district_sales
)"""

VALIDATED_ENTRIES_CTE = f"""
tidied AS (
    SELECT *, {strip_sql("month")} AS m, {strip_sql("region")} AS r, {number_sql("amount")} AS a,
        nullif({strip_sql("category")}, '') AS c
    FROM sale_entries
),
judged AS (
    SELECT *,
        CASE WHEN coalesce(m, '') = '' THEN 'month:blank'
            WHEN NOT {is_year_month_sql("m")} THEN 'month:format' END AS month_error,
        CASE WHEN coalesce(r, '') = '' THEN 'region:blank' END AS region_error,
        CASE WHEN a IS NULL THEN 'amount:not_number' WHEN a <= 0 THEN 'amount:not_positive' END AS amount_error,
        CASE WHEN len(extra) > 0 THEN 'extra:surplus' END AS extra_error,
        concat_ws(',', month_error, region_error, amount_error, extra_error) AS errors
    FROM tidied
),
accepted AS (SELECT row_id, m AS month, r AS region, a AS amount, c AS category FROM judged WHERE errors = '')"""
