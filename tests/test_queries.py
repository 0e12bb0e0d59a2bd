"""Validate every query against its reference SQL, brute-force implementation, or tolerance checks."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from clerkwork.plans.runs import discover_queries
from clerkwork.plans.statements import has_statement
from tests import brute_force, tolerances
from tests.odd_tables import write_empty_tables
from tests.support import assert_rows, run_reference_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def folders(spark, medium_data, odd_data, tmp_path_factory) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(empty_dir)
    return {
        "sample": medium_data,
        "odd": odd_data,
        "strained": odd_data,
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def results(
    request, spark, strained_spark, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since one query on small tables leaves most cores idle."""

    def run_query(query: str, dataset: str) -> pa.Table:
        session = strained_spark if dataset == "strained" else spark
        return QUERIES[query](session, folders[dataset]).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(8)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "strained", "empty"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_expected_rows(query, tables, results, folders):
    result = results[query, tables].result()
    data_dir = folders[tables]
    if has_statement(query):
        expected = run_reference_sql(query, data_dir)
        assert result.column_names == expected.column_names
        assert_rows(result, expected)
    elif hasattr(brute_force, query):
        assert_rows(result, getattr(brute_force, query)(data_dir))
    else:
        getattr(tolerances, query)(result.to_pylist(), data_dir)
    assert len(result) > 0 or tables == "empty"
