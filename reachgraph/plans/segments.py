"""Jobs that build, save, import and export segments."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from reachgraph.operators import segments
from reachgraph.operators.segments import Segments
from reachgraph.operators.skew import lookup_join
from reachgraph.sources.files import AtomicFolder
from reachgraph.sources.segment_files import SEGMENT_RECORD_SCHEMA, read_segment_files
from reachgraph.sources.segment_store import SaveMode, SegmentExistsError, SegmentStore
from reachgraph.sources.store import Store, Table
from reachgraph.workspace import run_concurrently, materialize

SEGMENT_EXPORT = Table(
    "segments", f"request_id bigint, {SEGMENT_RECORD_SCHEMA}", format="json"
)


def select_requests_to_save(requests: DataFrame, mode: SaveMode) -> DataFrame:
    """Select the requests with ``save = 1``, deduplicated by segment name.

    The result is equivalent to saving them sequentially in ``request_id`` order using ``mode``.
    """
    by_name = requests.filter("save = 1").groupBy("name")
    if mode == "error" and (duplicate := by_name.count().filter("count > 1").first()):
        raise SegmentExistsError(duplicate["name"])
    selected_id = F.max("request_id") if mode == "overwrite" else F.min("request_id")
    return requests.join(
        by_name.agg(selected_id.alias("request_id")), "request_id", "left_semi"
    )


def _build_requested_segments(
    pageviews: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requests with a ``size`` column added, and their segment members."""
    members = materialize(segments.request_members(pageviews, requests))
    return materialize(segments.with_sizes(requests, members, "request_id")), members


def _to_named_segments(sized_requests: DataFrame, members: DataFrame) -> Segments:
    """Convert requests and their members to ``Segments``. Request names must be unique."""
    catalog = sized_requests.select("name", "size", "request_id")
    named_members = lookup_join(members, catalog, ["request_id"])
    return Segments(
        catalog, named_members.selectExpr("name", "visitor_id AS member_id")
    )


def save_segments(
    pageviews: DataFrame,
    requests: DataFrame,
    store: SegmentStore,
    mode: SaveMode = "error",
) -> DataFrame:
    """Build and save only the segments flagged for saving, and return their requests."""
    requests_to_save, members = _build_requested_segments(
        pageviews, materialize(select_requests_to_save(requests, mode))
    )
    store.save(_to_named_segments(requests_to_save, members), mode)
    return requests_to_save


def create_segments(
    pageviews: DataFrame,
    requests: DataFrame,
    store: SegmentStore,
    export_path: str,
    mode: SaveMode = "ignore",
) -> DataFrame:
    """Build all requested segments, save the flagged ones, and export one JSON record per request.

    Returns ``request_id, name, visitor_id, size``.
    """
    spark = pageviews.sparkSession
    sized_requests, members = _build_requested_segments(pageviews, requests)
    results = segments.answer_segment_requests(sized_requests, members)
    export_change = SEGMENT_EXPORT.replace(segments.segment_summary(results))
    run_concurrently(
        spark,
        lambda: store.save(
            _to_named_segments(select_requests_to_save(sized_requests, mode), members),
            mode,
        ),
        lambda: Store(spark, export_path).commit(export_change),
    )
    return results


def export_segments(spark: SparkSession, source: str, export_path: str) -> str:
    """Export the segment store at ``source`` to a single JSON array file and return its path.

    The file replaces any previous export in ``export_path`` only after it is fully written.
    """
    export_store = Store(spark, export_path)
    file_name = f"segments-{export_store.version + 1:06d}-{uuid.uuid4().hex[:8]}.json"
    SegmentStore(spark, source).export(
        AtomicFolder(spark, export_store.path), file_name
    )
    export_store.commit(marks={"file": file_name})
    return f"{export_store.path}/{file_name}"


def read_segment_entries(spark: SparkSession, source: str) -> DataFrame:
    """Read entries from the current export at ``source``, falling back to the JSON files there."""
    export_store = Store(spark, source)
    if "file" in export_store.marks:
        source = f"{export_store.path}/{export_store.marks['file']}"
    return read_segment_files(spark, *export_store.folders(SEGMENT_EXPORT) or [source])


def import_segments(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Import the active segments from the JSON files under ``source`` and audit all entries."""
    entries = read_segment_entries(spark, source)
    SegmentStore(spark, target).save(
        segments.get_active_segments(entries, "entry_no"), "ignore"
    )
    return segments.audit_entries(entries)


def save_clusters(
    clusters: DataFrame, store: SegmentStore, prefix: str = "cluster-"
) -> None:
    """Save each ``cluster`` of ``visitor_id`` rows as a segment, replacing the previous clustering.

    A previously saved cluster that no longer has visitors becomes an empty segment.
    """
    segment_name = concat(lit(prefix), col("cluster").cast("string"))
    members = clusters.select(
        segment_name.alias("name"), col("visitor_id").alias("member_id")
    )
    existing_clusters = store.catalog().filter(
        col("name").rlike(rf"\A{re.escape(prefix)}\d+\z")
    )
    catalog = (
        members.unionByName(existing_clusters.select("name"), allowMissingColumns=True)
        .groupBy("name")
        .agg(count("member_id").alias("size"))
    )
    store.save(Segments(catalog, members), "overwrite")
