"""Versioned storage for job outputs, with atomic multi-table commits.

Spark's ``overwrite`` deletes existing data before writing, and ``append`` exposes files as they
are written, so an interrupted job can corrupt the output in either mode. Here every write goes
to a new folder, and a small manifest, written last, lists the active folders::

    <store>/<table>/000002-1f3a9c07/part-*.parquet
    <store>/_commits/000002.json

The manifest also holds commit metadata (``marks``), such as the last load applied, so a job
commits its progress atomically with its data. Files are never deleted. A store supports only
one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import StructType

from reachgraph.sources.files import AtomicFolder
from reachgraph.sources.json_records import JSON_OPTIONS
from reachgraph.workspace import ScratchScope, run_concurrently

# Tiered compaction threshold: this many same-level folders of a keyed table are merged into one
# at the next level, so each row is rewritten only a few times even after many commits.
MAX_FOLDERS = 16

CommitMetadata = Mapping[str, str | float | None]


@dataclass(frozen=True)
class Table:
    """A table definition: schema, storage format and merge behavior.

    With a ``key``, reads return the latest row per key. If ``fold`` is also set, reads instead
    apply that aggregation to all rows of each key, so a load can write partial aggregates without
    reading existing data. ``shown`` is a SQL predicate that filters rows on read.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    format: str = "parquet"
    fold: Callable[[GroupedData], DataFrame] | None = None
    shown: str = "true"

    def replace(self, df: DataFrame) -> TableChange:
        """Return a change that overwrites the table with ``df``."""
        return TableChange(self, self._conform(df), replaces=True)

    def append(self, df: DataFrame) -> TableChange:
        """Return a change that appends ``df`` to a table without a key."""
        if self.key:
            raise ValueError(f"Table {self.name} has a key; use upsert.")
        return TableChange(self, self._conform(df))

    def upsert(self, df: DataFrame, delete: DataFrame | None = None) -> TableChange:
        """Return a change that upserts ``df`` (one row per key) and removes the ``delete`` keys."""
        if not self.key:
            raise ValueError(f"Table {self.name} has no key; use append.")
        df = self._conform(df)
        if delete is not None:
            tombstones = delete.select(*self.key, lit(True).alias("_deleted"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        return TableChange(self, df)

    def add(self, partials: DataFrame) -> TableChange:
        """Return a change that adds partial aggregates, any number per key. Requires ``fold``."""
        return self.upsert(self.fold(partials.groupBy(*self.key)))

    def revise(self, old_df: DataFrame, new_df: DataFrame) -> TableChange:
        """Return a change containing only the diff from the stored ``old_df`` to ``new_df``.

        Keys must be non-null.
        """
        new_df = self._conform(new_df)
        values = struct(*new_df.drop(*self.key).columns)
        joined = new_df.withColumn("_new", values).join(
            old_df.select(*self.key, values.alias("_old")), list(self.key), "full"
        )
        deleted = expr("if(_new IS NULL, true, NULL) AS _deleted")
        return TableChange(
            self, joined.filter("NOT _new <=> _old").select(*new_df.columns, deleted)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))


@dataclass(frozen=True)
class TableChange:
    """A pending write to a table; see ``Store.commit``."""

    table: Table
    rows: DataFrame
    replaces: bool = False
    # Compaction level. Above 0, the rows replace the newest ``MAX_FOLDERS`` folders.
    level: int = 0


class Store:
    """The tables under ``path``, as of the latest commit or an earlier ``version``."""

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = AtomicFolder(spark, f"{self.path}/_commits")
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._commits.read(_manifest_filename(self.version)))
            if self.version
            else {}
        )
        self.marks: CommitMetadata = manifest.get("marks", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})

    def folders(self, table: Table) -> list[str]:
        """Return the table's active data folders, oldest first."""
        return [f"{self.path}/{folder}" for folder in self._folders.get(table.name, [])]

    def superseded_folders(self) -> list[str]:
        """Return the folders referenced only by earlier versions, for retention cleanup."""
        snapshots = (
            Store(self.spark, self.path, version) for version in range(1, self.version)
        )
        referenced = {
            folder for store in snapshots for folder in chain(*store._folders.values())
        }
        superseded = referenced.difference(*self._folders.values())
        return sorted(f"{self.path}/{folder}" for folder in superseded)

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written.

        ``matching`` contains a subset of the key columns and filters the scan before merging.
        The result is a snapshot that remains valid and unchanged after later commits.
        """
        df = self._merged(table, self.folders(table), matching)
        if "_deleted" in df.columns:
            df = df.filter("_deleted IS NULL")
        return df.filter(table.shown).drop("_version", "_deleted")

    def commit_once(
        self, load_id: str, build_changes: Callable[[], Iterable[TableChange]]
    ) -> bool:
        """Commit a load idempotently. Return False if ``load_id`` was already applied."""
        if self.version_of(load_id):
            return False
        with ScratchScope(self.spark):
            self.commit(*build_changes(), marks={f"load:{load_id}": self.version + 1})
        return True

    def version_of(self, load_id: str) -> int:
        """Return the version that ``commit_once`` created for a load, or 0 if not yet applied."""
        return self.marks.get(f"load:{load_id}", 0)

    def commit(
        self, *changes: TableChange, marks: CommitMetadata | None = None
    ) -> None:
        """Write the changes, at most one per table, and then publish them atomically."""
        version = self.version + 1
        new_folders = run_concurrently(
            self.spark, *(partial(self._write, c, version) for c in changes)
        )
        folders = dict(self._folders)
        for change, folder in zip(changes, new_folders):
            retained = [] if change.replaces else folders.get(change.table.name, [])
            folders[change.table.name] = [
                *(retained[:-MAX_FOLDERS] if change.level else retained),
                folder,
            ]
        marks = {**self.marks, **(marks or {})}
        self._commits.create(
            _manifest_filename(version),
            json.dumps({"folders": folders, "marks": marks}),
        )
        self.version, self._folders, self.marks = version, folders, marks

        for table in (change.table for change in changes if change.table.key):
            levels = [
                folder.count("+") for folder in folders[table.name][-MAX_FOLDERS:]
            ]
            if levels == [levels[0]] * MAX_FOLDERS:
                compacted = self._merged(table, self.folders(table)[-MAX_FOLDERS:])
                self.commit(TableChange(table, compacted, level=levels[0] + 1))

    def _merged(
        self, table: Table, folders: list[str], matching: DataFrame | None = None
    ) -> DataFrame:
        """Merge folders into one row per key, keeping tombstones. Keys are unique per folder."""
        df = self._scan(table, folders, matching)
        if not table.key or len(folders) < 2:
            return df
        if table.fold:
            return table._conform(table.fold(df.groupBy(*table.key)))
        latest_version = F.max("_version").over(Window.partitionBy(*table.key))
        return (
            df.withColumn("_latest", latest_version)
            .filter("_version = _latest")
            .drop("_latest")
        )

    def _scan(
        self, table: Table, folders: list[str], matching: DataFrame | None
    ) -> DataFrame:
        schema = (
            f"{table.schema}, _version int, _deleted boolean"
            if table.key
            else table.schema
        )
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
            )
        df = self.spark.read.schema(schema).format(table.format).load(folders)
        if matching is None:
            return df
        lookup_keys = matching.toDF(*(f"_{name}" for name in matching.columns))
        conditions = [expr(f"{name} <=> _{name}") for name in matching.columns]
        return df.join(
            (
                lookup_keys
                if len(conditions) == len(table.key)
                else lookup_keys.distinct()
            ),
            conditions,
            "left_semi",
        )

    def _write(self, change: TableChange, version: int) -> str:
        table = change.table
        folder = (
            f"{table.name}/{version:06d}-{uuid.uuid4().hex[:8]}{'+' * change.level}"
        )
        df = (
            change.rows.withColumn("_version", lit(version))
            if table.key
            else change.rows
        )
        options = JSON_OPTIONS if table.format == "json" else {}
        df.write.format(table.format).options(**options).save(f"{self.path}/{folder}")
        return folder

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every manifest.
        """

        def is_missing(version: int) -> bool:
            return not self._commits.has(_manifest_filename(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _manifest_filename(version: int) -> str:
    return f"{version:06d}.json"
