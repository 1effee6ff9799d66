from __future__ import annotations

import pytest

from reachgraph.llm import linking
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, make_edge_case_rows()).cache()


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture
def tiny_batches(spark, large_plans, monkeypatch):
    """Simulate a large input by splitting a few rows across many Arrow batches and blocks."""
    monkeypatch.setattr(linking, "BLOCK_NODES", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
