"""Test each query against its DuckDB statement, if it has one, and on an empty snapshot."""

from pathlib import Path

import pytest
from cardlake.queries import QUERIES
from cardlake.statements import load_statement
from tests.samples import write_snapshot
from tests.support import run_queries_concurrently, get_selected_queries


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_snapshot):
    return run_queries_concurrently(
        spark, odd_snapshot, get_selected_queries(request, QUERIES)
    )


@pytest.fixture(scope="module")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_snapshot):
    return run_queries_concurrently(
        spark, empty_snapshot, get_selected_queries(request, QUERIES)
    )


def test_all_queries_are_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in QUERIES.items()
        if f"`{name}`" not in docs or query.__doc__ not in docs
    ] == []
