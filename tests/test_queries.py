"""Validate each catalog query against its reference SQL, or a brute-force check if it has none."""

from __future__ import annotations

from contextlib import nullcontext

import pytest

from reachgraph.queries.catalog import QUERIES
from tests.expectations import assert_query_result
from tests.support import get_data_folder, large_input_plans, run_queries


@pytest.fixture(scope="module", params=["supplied", "odd"])
def results(request, spark, odd_tables):
    """Run queries with small-input plans on supplied data, large-input plans on edge-case data."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [case["name"] for case in cases if case["results"] == request.param]
    use_edge_cases = request.param == "odd"
    folder = odd_tables if use_edge_cases else get_data_folder("sf0.01")
    with large_input_plans(spark) if use_edge_cases else nullcontext():
        return folder, run_queries(spark, folder, reversed(query_names))


@pytest.mark.parametrize("name", QUERIES)
def test_query(results, name):
    folder, futures = results
    result = futures[name].result()
    assert result.num_rows > 0
    assert_query_result(name, result, folder)
