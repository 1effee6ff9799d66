"""Queries that load, validate and export the navigation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachgraph.operators import pageviews
from reachgraph.operators.lines import NAVIGATION_FIELDS
from reachgraph.plans import pageviews as jobs
from reachgraph.queries import inputs
from reachgraph.sources import logs
from reachgraph.sources.json_records import read_json_records, write_json_records
from reachgraph.sources.tables import read_table
from reachgraph.workspace import new_scratch_path


def _read_page_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "page_hits").select(*NAVIGATION_FIELDS)


def read_navigation_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the six fields used downstream from each complete line of the raw navigation files."""
    return logs.read_navigation_log(
        spark, inputs.stage_navigation_files(spark, sf_dir)
    ).rows


def enrich_pageviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load raw navigation files into the page-view table, exposed as the SQL view ``pageviews``."""
    source_path = inputs.stage_navigation_files(spark, sf_dir)
    return jobs.load_pageviews(spark, source_path, new_scratch_path(spark, "pageviews"))


def validate_navigation_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines in each raw file that are malformed or missing a visitor, host or date."""
    lines = read_table(spark, sf_dir, "nav_lines")
    return jobs.validate_navigation_log(lines, new_scratch_path(spark, "validation"))


def visit_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate traffic by browser date and ingestion date to reveal late data and clock skew."""
    return pageviews.aggregate_traffic(
        inputs.pageviews(spark, sf_dir), "visit_date", "log_date"
    )


def url_strip_scheme(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate traffic by URL, ignoring the scheme (http or https)."""
    return pageviews.aggregate_traffic(inputs.pageviews(spark, sf_dir), "url_clean")


def url_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact page-view and distinct visitor counts per host."""
    return pageviews.aggregate_traffic(inputs.pageviews(spark, sf_dir), "host")


def url_path_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct URL with its host, first four path levels and page-view count."""
    return pageviews.url_breakdown(_read_page_hits(spark, sf_dir))


def daily_page_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count page views and distinct visitors per day across all hosts."""
    daily_traffic = pageviews.aggregate_traffic(
        inputs.pageviews(spark, sf_dir), "visit_date"
    )
    return daily_traffic.withColumnRenamed("page_views", "visits")


def drop_null_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop page hits in which every field is null."""
    return pageviews.drop_null_rows(_read_page_hits(spark, sf_dir))


def to_json_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all page hits as JSON Lines and read back each record with its parsed values."""
    hits = _read_page_hits(spark, sf_dir)
    path = new_scratch_path(spark, "records")
    write_json_records(hits, path)
    return read_json_records(spark, path, hits.schema)
