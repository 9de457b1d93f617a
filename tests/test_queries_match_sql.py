"""Check that each query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from intentscope.queries.catalog import all_queries, sql_of
from tests.awkward import make_edge_case_tables
from tests.builders import write_tables
from tests.compare import assert_same_table, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_of(query)
}


@pytest.fixture(scope="module")
def folders(spark, sample_tables, tmp_path_factory):
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )
    return {"sample": sample_tables, "awkward": edge_case_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Start the selected queries concurrently up front, as a single query leaves most cores idle."""

    def run_query(name, data):
        return QUERIES_WITH_SQL[name](spark, folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_query_matches_reference_sql(results, folders, name, data):
    expected = run_sql(folders[data], sql_of(QUERIES_WITH_SQL[name]))
    assert expected.num_rows > 0
    assert_same_table(results[name, data].result(), expected)
