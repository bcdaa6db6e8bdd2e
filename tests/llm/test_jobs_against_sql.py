"""Every corpus job that can be expressed in SQL matches its DuckDB reference query."""

import duckdb
import pytest

from spendlens.llm import queries, queries_sql
from spendlens.llm.tables import table_path
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.exact_copies, queries_sql.EXACT_COPIES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.repeated_lines, queries_sql.REPEATED_LINES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    result_df = job(spark, sample_dir)
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{table_path(sample_dir, table_name)}'"
            )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sorted(expected.fetchall())
