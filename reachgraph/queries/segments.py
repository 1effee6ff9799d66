"""Queries that build, save and profile segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from reachgraph.operators import rules, segments
from reachgraph.operators.ranking import with_row_number
from reachgraph.operators.rules import Rule, Visited
from reachgraph.operators.sketches import estimate_segment_sizes
from reachgraph.plans import segments as jobs
from reachgraph.queries import inputs
from reachgraph.queries.inputs import CAMPAIGN_HOST, PARTNER_HOST, PORTAL_HOST
from reachgraph.sources.replay import stage_segment_files
from reachgraph.sources.segment_store import SegmentStore
from reachgraph.sources.tables import read_table
from reachgraph.workspace import new_scratch_path

NEWS_READERS = Visited(PORTAL_HOST) & (
    Visited(CAMPAIGN_HOST) | Visited(PARTNER_HOST, "news")
)


def _read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "segment_requests")


def _copy_segment_store(spark: SparkSession, sf_dir: str) -> SegmentStore:
    """Copy the saved segments to a scratch store so the input table is never modified."""
    store = inputs.create_scratch_segment_store(spark)
    store.save(inputs.read_saved_segments(spark, sf_dir))
    return store


def segment_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return visitors to either the campaign host or the partner host."""
    return rules.segment_union(
        inputs.pageviews(spark, sf_dir), [CAMPAIGN_HOST, PARTNER_HOST]
    )


def segment_intersection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return visitors to both the campaign host and the partner host."""
    hosts = [CAMPAIGN_HOST, PARTNER_HOST]
    return rules.segment_intersection(inputs.pageviews(spark, sf_dir), hosts)


def flexible_segment(
    spark: SparkSession, sf_dir: str, rule: Rule = NEWS_READERS
) -> DataFrame:
    """Return visitors matching a nested AND/OR rule over hosts and their sections."""
    return rules.rule_segment(inputs.pageviews(spark, sf_dir), rule)


def create_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and export all requested segments, and persist those with the save flag set."""
    return jobs.create_segments(
        inputs.pageviews(spark, sf_dir),
        _read_requests(spark, sf_dir),
        inputs.create_scratch_segment_store(spark),
        new_scratch_path(spark, "segment-export"),
    )


def segment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the name and exact size of each requested segment."""
    requests = _read_requests(spark, sf_dir)
    members = segments.request_members(inputs.pageviews(spark, sf_dir), requests)
    return segments.with_sizes(
        requests.select("request_id", "name"), members, "request_id"
    )


def approx_segment_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the size of each requested segment without materializing it."""
    return estimate_segment_sizes(
        inputs.pageviews(spark, sf_dir), _read_requests(spark, sf_dir)
    )


def save_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the requested segments, keeping the first write per name, and summarize the store."""
    store = _copy_segment_store(spark, sf_dir)
    jobs.save_segments(
        inputs.pageviews(spark, sf_dir), _read_requests(spark, sf_dir), store, "ignore"
    )
    catalog, members = store.read()
    member_id_bounds = members.groupBy("name").agg(
        F.min("member_id").alias("first_member"),
        F.max("member_id").alias("last_member"),
    )
    return catalog.select("name", "request_id", "size").join(
        member_id_bounds, "name", "left"
    )


def overwrite_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite segments, keeping the last write per name, and count members gained and lost."""
    store = _copy_segment_store(spark, sf_dir)
    previous_segments = store.read()
    pageviews = inputs.pageviews(spark, sf_dir)
    saved = jobs.save_segments(
        pageviews, _read_requests(spark, sf_dir), store, "overwrite"
    )
    return segments.segment_turnover(previous_segments, store.read(), saved)


def read_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the segment store from JSON array files and flag the active entries.

    The files preserve entry order but not ``entry_no``, so it is restored by joining on position.
    """
    entries = with_row_number(
        read_table(spark, sf_dir, "segment_store"), ["entry_no"], "position"
    )
    source_path = stage_segment_files(entries, "position")
    audit = jobs.import_segments(
        spark, source_path, new_scratch_path(spark, "segments")
    )
    audit = audit.withColumnRenamed("entry_no", "position")
    return (
        entries.select("position", "entry_no").join(audit, "position").drop("position")
    )


def export_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the saved segments as a single JSON array file and return the exported members."""
    store_path = new_scratch_path(spark, "segments")
    export_path = new_scratch_path(spark, "segment-export")
    active_segments = segments.get_active_segments(
        read_table(spark, sf_dir, "segment_store"), "entry_no"
    )
    SegmentStore(spark, store_path).save(active_segments)
    jobs.export_segments(spark, store_path, export_path)
    return jobs.read_segment_entries(spark, export_path).selectExpr(
        "entry_no - 1 AS position",
        "name",
        "stated_size AS size",
        "explode_outer(member_ids) AS member_id",
    )


def segment_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up segment members for the look-alike requests, flagging unknown and empty segments."""
    requests = read_table(spark, sf_dir, "lookalike_requests")
    return segments.segment_members(inputs.read_saved_segments(spark, sf_dir), requests)


def segment_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of overlapping saved segments with their intersection and union sizes."""
    return segments.segment_overlap(inputs.read_saved_segments(spark, sf_dir))


def segment_match_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each saved segment's members found in the navigation log, impression log and graph."""
    match_counts = segments.count_matches(
        inputs.read_saved_segments(spark, sf_dir),
        in_navigation=read_table(spark, sf_dir, "page_hits").select("visitor_id"),
        in_impressions=read_table(spark, sf_dir, "impressions").select("user_id"),
        in_graph=read_table(spark, sf_dir, "neighbor_store").select("user_id"),
    )
    return match_counts.withColumn("match_rate", try_divide("in_graph", "size"))


def segment_host_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved segment's top five hosts by number of visiting members, with their lift."""
    saved_segments = inputs.read_saved_segments(spark, sf_dir)
    return segments.segment_host_profile(
        saved_segments, inputs.pageviews(spark, sf_dir)
    )
