"""Keeps the memory of Python tasks, and the disk of many-step jobs, within bounds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from reachgraph.workspace import ScratchScope

# Array code works on about this much text at a time, which also keeps it in the CPU's cache.
CHUNK_BYTES = 1 << 17
# What Spark hands to Python at once, unless the session has its own setting.
BATCH_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Item = TypeVar("Item")


@contextmanager
def job_step(spark: SparkSession) -> Iterator[ScratchScope]:
    """A scratch scope in which each action also drops its shuffle files as soon as it is done."""
    unset = spark.conf.get(_CLEANUP_SETTING, None) is None
    if unset:
        spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        with ScratchScope(spark) as scope:
            yield scope
    finally:
        if unset:
            spark.conf.unset(_CLEANUP_SETTING)


def _set_default_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def chunked(
    items: Iterable[Item], size: Callable[[Item], int] = len, limit: int | None = None
) -> Iterator[list[Item]]:
    """The items in order, in lists that end as soon as their sizes reach ``limit``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += size(item)
        if total >= (limit or CHUNK_BYTES):
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def batch_udf(
    function: Callable[..., list | pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function from one that takes Arrow arrays and gives a value for each row."""
    _set_default_batch_bytes(SparkSession.active())
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(function(*columns), arrow_type)

    apply.__name__ = function.__name__
    return arrow_udf(apply, spark_type)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict | list[dict]]],
    returns: str | StructType,
) -> DataFrame:
    """``mapInArrow`` for a function that yields dictionaries of columns, or lists of rows."""
    _set_default_batch_bytes(rows.sparkSession)
    spark_schema = DataType.fromDDL(returns) if isinstance(returns, str) else returns
    spark_schema = spark_schema.toNullable()
    schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in function(batch for batch in batches if batch.num_rows):
            if isinstance(part, dict):
                yield pa.RecordBatch.from_pydict(part, schema)
            else:
                yield pa.RecordBatch.from_pylist(part, schema)

    apply.__name__ = function.__name__
    return rows.mapInArrow(apply, spark_schema)


def take_columns(batch: pa.RecordBatch, names: Iterable[str], rows: np.ndarray) -> dict:
    """The named columns at the given row numbers."""
    return {name: batch[name].take(rows) for name in names}


def run_starts(batch: pa.RecordBatch, key: Iterable[str]) -> np.ndarray:
    """Marks the first row, and each whose non-null ``key`` differs from the row before."""
    starts = np.zeros(batch.num_rows, bool)
    starts[0] = True
    for name in key:
        column = batch[name]
        starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return starts


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for ``count`` steps, for each start, as one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
