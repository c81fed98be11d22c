"""Password policy audit. Returns aggregate counts only, never the candidate passwords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.passwords import MIN_LENGTH, SYMBOLS, policy_label
from tallyhouse.operators.aggregates import count_by
from tallyhouse.sources.tables import read_table

STRING_POLICY_AUDIT_SQL = f"""
SELECT CASE WHEN candidate IS NULL THEN 'missing'
        WHEN length(candidate) < {MIN_LENGTH} THEN 'too_short'
        WHEN NOT regexp_matches(candidate, '[a-z]') THEN 'no_lowercase'
        WHEN NOT regexp_matches(candidate, '[A-Z]') THEN 'no_uppercase'
        WHEN NOT regexp_matches(candidate, '[0-9]') THEN 'no_digit'
        WHEN NOT regexp_matches(candidate, '[{SYMBOLS}]') THEN 'no_symbol'
        ELSE 'valid' END AS label,
    count(*) AS n
FROM password_candidates GROUP BY label"""


def string_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate passwords by the first policy rule they violate."""
    candidates = read_table(spark, data_dir, "password_candidates")
    return count_by(candidates, [policy_label(F.col("candidate")).alias("label")])
