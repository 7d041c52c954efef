"""Test that every query with an SQL definition matches the result of running that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import (
    STRESS_CONFIG,
    assert_same_rows,
    connect_duckdb,
    get_sample_dir,
    create_session,
)
from wardlens.cli import get_builtin_queries
from wardlens.definitions import get_sql_definition

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_builtin_queries().items()
    if get_sql_definition(query)
}


@pytest.fixture(scope="module")
def folders(awkward_folder, empty_folder) -> dict[str, str]:
    return {
        "sample": get_sample_dir("sf0.01"),
        "awkward": awkward_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since a single query would leave most cores idle."""

    def run_query(tables: str, name: str) -> pa.Table:
        session = create_session(spark, STRESS_CONFIG if tables == "awkward" else {})
        return QUERIES_WITH_SQL[name](session, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_sql_definition(results, folders, tables, name):
    expected = (
        connect_duckdb(folders[tables])
        .sql(get_sql_definition(QUERIES_WITH_SQL[name]))
        .to_arrow_table()
    )
    assert_same_rows(results[tables, name].result(), expected)
    assert expected.num_rows > 0 or tables == "empty"
