"""Intermediate results, persisted to the cluster's shared storage to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

FOLDER_SETTING = "spark.checkpoint.dir"
# Skip the _SUCCESS marker for directories whose paths are only exposed after the write completes.
NO_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_active_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="reachgraph-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark).rstrip('/')}/reachgraph/{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, so a reused result is computed only once.

    Downstream steps benefit from column pruning and accurate size statistics for query planning.
    Inside a ``ScratchScope``, the table is deleted when the scope exits.
    """
    return _write_table(rows, _active_scope.get())


class ScratchScope(AbstractContextManager):
    """Context manager that deletes its own materialized tables, and nothing else, on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: list[str] = []

    def __enter__(self) -> ScratchScope:
        self._outer = _active_scope.get()
        _active_scope.set(self)
        return self

    def new_path(self, label: str) -> str:
        """Return a unique path in the shared directory and register it for cleanup on exit."""
        self._paths.append(path := new_scratch_path(self._spark, label))
        return path

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the enclosing scope, if any, so it outlives this one."""
        return _write_table(rows, self._outer)

    def __exit__(self, *exc_info: object) -> None:
        _active_scope.set(self._outer)
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        for path in map(self._spark._jvm.org.apache.hadoop.fs.Path, self._paths):
            path.getFileSystem(hadoop_conf).delete(path, True)


def _write_table(rows: DataFrame, scope: ScratchScope | None) -> DataFrame:
    spark = rows.sparkSession
    path = scope.new_path("table") if scope else new_scratch_path(spark, "table")
    rows.write.options(**NO_MARKER).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint iteration state to truncate its lineage. Spark can clean up unused checkpoints."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and scheduler pool."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
