"""Helpers for running queries and comparing results."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from reachgraph.operators import (
    best_pairs,
    browsing,
    crowds,
    factor_search,
    least_squares,
    recommend,
    skew,
)
from reachgraph.queries.catalog import QUERIES
from reachgraph.sources import replay
from reachgraph.sources.tables import SCHEMAS, table_path


def get_data_folder(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def large_input_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths by disabling auto-broadcast joins and lowering size limits."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "HOT_ROWS", 3)
        patch.setattr(skew, "TILE_ROWS", 3)
        patch.setattr(skew, "MAX_TILED_KEYS", 5)
        patch.setattr(replay, "ENTRIES_PER_FILE", 2)
        patch.setattr(recommend, "GROUP_RATINGS", 20)
        patch.setattr(recommend, "TILE_EDGES", 30)
        patch.setattr(recommend, "PART_EDGES", 10)
        patch.setattr(least_squares, "PART_CELLS", 5)
        patch.setattr(factor_search, "BLOCK_ITEMS", 2)
        patch.setattr(factor_search, "MAX_LENGTH_STEPS", 3)
        patch.setattr(crowds, "CROWD_CLICKERS", 2)
        patch.setattr(crowds, "CROWDED_ITEMS", 3)
        patch.setattr(best_pairs, "WIDE_USER_ITEMS", 2)
        patch.setattr(browsing, "RUN_LENGTH", 3)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def run_queries(
    spark: SparkSession,
    data_dir: str,
    query_names: Iterable[str],
    state_dir: Path | None = None,
) -> dict[str, Future]:
    """Run queries concurrently, since small queries underuse the cores, and wait for completion.

    If ``state_dir`` is set, each streaming query stores its state in ``state_dir/<query name>``.
    """

    def run_query(name: str) -> pa.Table:
        options = {"path": str(state_dir / name)} if state_dir else {}
        return QUERIES[name](spark, data_dir, **options).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def write_csv_files(output_dir: Path, **lines_by_file: list[str]) -> str:
    """Write each list of lines to ``<name>.csv`` and return the directory."""
    output_dir.mkdir(exist_ok=True)
    for name, lines in lines_by_file.items():
        (output_dir / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(output_dir)


def read_json_lines(input_dir: str) -> list[dict]:
    """Read the records from a directory of JSON Lines part files, in file name order."""
    files = sorted(Path(input_dir).glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(file_glob).create_view(name)
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return list(zip(*run_sql(data_dir, sql).to_pydict().values()))


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset of tuples, ignoring order but counting duplicates."""
    return Counter(tuple(row) for row in df.collect())


def assert_rows_equal(actual_df: DataFrame, expected_rows: list[tuple]) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-6 for floats."""
    actual_table = actual_df.toArrow()
    schema = pa.schema(field.with_nullable(True) for field in actual_table.schema)
    expected_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in expected_rows], schema
    )
    assert_tables_equal(actual_table, expected_table, tolerance=1e-6)


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in (*exact_columns, *float_columns)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next((a, b) for a, b in row_pairs if a[name] != b[name])
            )
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            1e-9,
            tolerance,
            err_msg=name,
        )
