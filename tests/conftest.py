from __future__ import annotations

import pytest

from reachgraph.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import large_input_plans


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.stage.maxConsecutiveAttempts": "20",
        # Any join that degenerates into a cartesian product fails its test.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = build_session("reachgraph-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def large_plans(spark):
    with large_input_plans(spark):
        yield
