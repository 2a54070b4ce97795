"""Tests that reports expressible in SQL match their reference SQL definitions."""

import duckdb
import pytest

from cardpulse.llm import definitions, queries

SQL_DEFINITIONS = {
    queries.substring_dedup: definitions.SUBSTRING_DEDUP_SQL,
    queries.jaccard_join: definitions.JACCARD_JOIN_SQL,
    queries.decontamination: definitions.DECONTAMINATION_SQL,
}


@pytest.mark.parametrize("report", SQL_DEFINITIONS)
def test_report_matches_sql_definition(spark, corpus_dir, report):
    result_df = report(spark, corpus_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{corpus_dir}/{name}.parquet')"
            )
        expected = connection.sql(SQL_DEFINITIONS[report])
        assert (result_df.columns, sorted(result_df.collect())) == (
            expected.columns,
            sorted(expected.fetchall()),
        )
