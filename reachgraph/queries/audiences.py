"""Queries that analyze host audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachgraph.operators import audiences, sessions, sketches
from reachgraph.plans import pageviews as jobs
from reachgraph.queries import inputs
from reachgraph.sources.json_records import export_json_records
from reachgraph.sources.replay import split_into_loads
from reachgraph.workspace import new_scratch_path


def distinct_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the distinct hosts in the log as JSON records."""
    hosts = audiences.distinct_hosts(inputs.pageviews(spark, sf_dir))
    return export_json_records(hosts, new_scratch_path(spark, "hosts"))


def host_audience(
    spark: SparkSession, sf_dir: str, host: str = inputs.PORTAL_HOST
) -> DataFrame:
    """Export the distinct visitors of ``host`` as JSON records."""
    visitors = audiences.host_audience(inputs.pageviews(spark, sf_dir), host)
    return export_json_records(visitors, new_scratch_path(spark, "audience"))


def first_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first and last visit dates and page-view count per host and visitor."""
    return audiences.first_seen(inputs.pageviews(spark, sf_dir))


def new_visitors_daily(
    spark: SparkSession, sf_dir: str, host: str = inputs.PORTAL_HOST
) -> DataFrame:
    """Export daily new visitor counts for ``host`` as JSON records, ordered by date."""
    daily_counts = audiences.new_visitors_daily(inputs.pageviews(spark, sf_dir), host)
    return export_json_records(daily_counts, new_scratch_path(spark, "new-visitors"))


def host_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily new visitor counts and cumulative audience size per host."""
    return audiences.host_growth(inputs.pageviews(spark, sf_dir))


def visit_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of page views per visitor for each host."""
    return audiences.visit_frequency(inputs.pageviews(spark, sf_dir))


def section_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up audience size by host, section and subsection."""
    return audiences.section_audiences(inputs.pageviews(spark, sf_dir))


def visitor_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention for each host's weekly cohorts of new visitors."""
    return audiences.visitor_retention(inputs.pageviews(spark, sf_dir))


def visitor_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize page views by visitor, with each session's duration and entry and exit hosts."""
    return sessions.visitor_sessions(inputs.pageviews(spark, sf_dir))


def host_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return audience intersection and union sizes for each host pair that shares a visitor."""
    return audiences.host_overlap(inputs.pageviews(spark, sf_dir))


def merge_first_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the first-seen table by merging the log in incremental loads."""
    store = inputs.create_scratch_store(spark, "first-seen")
    for load_id, load_df in split_into_loads(inputs.pageviews(spark, sf_dir)):
        jobs.merge_first_seen(store, load_df, load_id)
    return store.read(jobs.FIRST_SEEN)


def approx_host_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each host's audience size using only stored daily sketches."""
    store = inputs.create_scratch_store(spark, "sketches")
    jobs.add_daily_sketches(store, inputs.pageviews(spark, sf_dir), "history")
    return sketches.estimate_audiences(store.read(jobs.SKETCHES))


def approx_weekly_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct visitors per host and day over a trailing seven-day window."""
    return sketches.estimate_trailing_reach(inputs.pageviews(spark, sf_dir))
