"""Tests that compare built-in queries with their reference SQL definitions, where available."""

import duckdb
import pytest

from tests.support import assert_same_rows, get_sample_dir
from wardlens.definitions import get_sql_definition
from wardlens.llm.queries import benchmark_contamination, near_duplicate_groups
from wardlens.sources.tables import table_path


@pytest.mark.parametrize("query", [benchmark_contamination, near_duplicate_groups])
def test_query_matches_sql_definition(spark, query):
    sample_dir = get_sample_dir("sf0.01")
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(table_path(sample_dir, table_name)).create_view(
            table_name
        )
    assert_same_rows(
        query(spark, sample_dir).toArrow(),
        connection.sql(get_sql_definition(query)).to_arrow_table(),
    )
