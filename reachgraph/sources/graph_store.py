"""Read and write the neighbor graph, including its JSON Lines interchange format."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reachgraph.operators.neighbors import neighbor_lists, unpack_lists
from reachgraph.sources.store import TableChange, CommitMetadata, Store, Table

# "edges" is Parquet, which jobs read fastest. "lists" is JSON Lines, for external systems.
Layout = Literal["edges", "lists"]

# In a JSON record, ``_1`` is the neighbor ID and ``_2`` is the similarity.
_RECORD_ENTRIES_TYPE = "array<struct<_1: bigint, _2: double>>"
_LIST_ENTRIES_TYPE = "array<struct<neighbor_id: bigint, similarity: double>>"

EDGES = Table(
    "edges", "user_id bigint, neighbor_id bigint, similarity double, position int"
)
RECORDS = Table(
    "lists", f"user bigint, similars {_RECORD_ENTRIES_TYPE}, len bigint", format="json"
)


def lists_to_records(lists_df: DataFrame) -> DataFrame:
    """Convert neighbor lists to the JSON record schema."""
    entries = col("similars").cast(_RECORD_ENTRIES_TYPE)
    return lists_df.select("user_id", entries, "stated_len").toDF(
        "user", "similars", "len"
    )


def _records_to_lists(records: DataFrame) -> DataFrame:
    entries = col("similars").cast(_LIST_ENTRIES_TYPE)
    return records.select(records["user"], entries, "len").toDF(
        "user_id", "similars", "stated_len"
    )


def read_neighbor_files(spark: SparkSession, path: str) -> DataFrame:
    """Read neighbor lists from ``{user, similars, len}`` JSON Lines, failing on malformed lines."""
    return _records_to_lists(
        spark.read.schema(RECORDS.schema).json(path, mode="FAILFAST")
    )


def write_neighbors(
    store: Store,
    edges: DataFrame,
    *extra_changes: TableChange,
    layout: Layout = "edges",
    marks: CommitMetadata | None = None,
) -> None:
    """Replace the graph in ``store`` and apply ``extra_changes`` in the same commit."""
    if layout == "lists":
        graph_change = RECORDS.replace(lists_to_records(neighbor_lists(edges)))
    elif layout == "edges":
        position = (
            col("position") if "position" in edges.columns else lit(None).cast("int")
        )
        graph_change = EDGES.replace(edges.withColumn("position", position))
    else:
        raise ValueError(f"layout must be 'edges' or 'lists', not {layout!r}.")
    store.commit(
        graph_change, *extra_changes, marks={"layout": layout, **(marks or {})}
    )


def read_neighbors(store: Store) -> DataFrame:
    """Read the graph in ``store`` as edges, regardless of its storage layout."""
    layout = store.marks.get("layout")
    if layout is None:
        raise FileNotFoundError(
            f"No neighbor graph has been stored under {store.path}."
        )
    if layout == "edges":
        return store.read(EDGES)
    return unpack_lists(_records_to_lists(store.read(RECORDS))).rows


def count_users(store: Store) -> int:
    """Count the users with at least one neighbor. JSON records are counted without parsing."""
    if store.marks.get("layout") == "lists":
        return store.spark.read.text(store.folders(RECORDS)).count()
    return read_neighbors(store).select("user_id").distinct().count()
