"""Persistent storage for segments."""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reachgraph.operators.segments import Segments
from reachgraph.operators.skew import lookup_join
from reachgraph.sources.files import AtomicFolder
from reachgraph.sources.segment_files import write_segment_file
from reachgraph.sources.store import Store, Table
from reachgraph.workspace import materialize

SaveMode = Literal["error", "ignore", "overwrite"]

# ``saved_in`` is the commit version, which links members to the catalog row they were saved with.
CATALOG = Table(
    "catalog",
    "name string, size bigint, request_id bigint, entry_no bigint, saved_in int",
    key=("name",),
)
MEMBERS = Table("members", "name string, member_id string, saved_in int")


class SegmentExistsError(ValueError):
    """Raised when saving a segment under a name that already exists."""

    def __str__(self) -> str:
        return f"The segment name {self.args[0]!r} is taken."


class UnknownSegmentError(LookupError):
    """Raised when no segment has the requested name."""

    def __str__(self) -> str:
        return f"There is no segment named {self.args[0]!r}."


class SegmentStore:
    """A store of named segment membership snapshots, created on the first save.

    Names are stored as data and never used in paths, so they may contain any character. Each save
    is atomic and writes only the segments that it adds or replaces.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Store(spark, path)

    def catalog(self) -> DataFrame:
        """Return each segment's ``name``, ``size`` and originating ``request_id``, if any."""
        return self._store.read(CATALOG).drop("entry_no", "saved_in")

    def read(self) -> Segments:
        """Return a snapshot of the current segments, unaffected by later saves."""
        catalog = self._store.read(CATALOG)
        members = self._store.read(MEMBERS)
        if self._store.marks.get("has_replaced_members"):
            members = lookup_join(members, catalog, ["name", "saved_in"], "left_semi")
        return Segments(self.catalog(), members.drop("saved_in"))

    def members_of(self, name: str) -> DataFrame:
        """Return a segment's ``member_id`` rows, raising immediately if the name is unknown."""
        matches_name = col("name") == name
        entry = self._store.read(CATALOG).filter(matches_name).first()
        if entry is None:
            raise UnknownSegmentError(name)
        is_current_member = matches_name & (col("saved_in") == entry["saved_in"])
        return self._store.read(MEMBERS).filter(is_current_member).select("member_id")

    def save(self, segments: Segments, mode: SaveMode = "error") -> bool:
        """Save segments and return whether the store changed. ``mode`` handles name conflicts."""
        if mode not in get_args(SaveMode):
            raise ValueError(f"mode must be one of {get_args(SaveMode)}, not {mode!r}.")
        catalog, members = segments
        existing_names = self.catalog().select("name")
        conflict = (
            catalog.join(existing_names, "name", "left_semi").first()
            if self._store.version
            else None
        )
        if conflict and mode == "error":
            raise SegmentExistsError(conflict["name"])
        if conflict and mode == "ignore":
            catalog = materialize(catalog.join(existing_names, "name", "left_anti"))
            members = members.join(catalog, "name", "left_semi")
            if catalog.isEmpty():
                return False

        for missing_col in {"request_id", "entry_no"}.difference(catalog.columns):
            catalog = catalog.withColumn(missing_col, lit(None).cast("bigint"))
        version = lit(self._store.version + 1)
        self._store.commit(
            CATALOG.upsert(catalog.withColumn("saved_in", version)),
            # Sorting lets a lookup by name skip the other segments' row groups.
            MEMBERS.append(
                members.withColumn("saved_in", version).sortWithinPartitions("name")
            ),
            marks=(
                {"has_replaced_members": True}
                if conflict and mode == "overwrite"
                else None
            ),
        )
        return True

    def export(self, folder: AtomicFolder, file_name: str) -> None:
        """Write all segments, in the order they were saved, as one JSON array in a new file."""
        segments = Segments(self._store.read(CATALOG), self.read().members)
        write_segment_file(
            segments, ["saved_in", "entry_no", "request_id", "name"], folder, file_name
        )
