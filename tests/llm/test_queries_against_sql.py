"""Corpus queries that have a SQL equivalent return the same results as DuckDB."""

import duckdb
import pytest

from tallyhouse.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
    ],
    ids=["line_dedup", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        result_df = query(spark, data_dir)
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
