"""Jobs that load the navigation log and maintain its summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgraph.operators.audiences import first_seen
from reachgraph.operators.lines import parse_navigation_lines
from reachgraph.operators.pageviews import enrich_pageviews, navigation_file_report
from reachgraph.operators.sketches import build_daily_sketches
from reachgraph.sources.logs import REJECTED_LINES, read_navigation_log
from reachgraph.sources.store import CommitMetadata, Store, Table

PAGEVIEWS = Table(
    "pageviews",
    "visitor_id string, hit_time string, url string, action string, country string, "
    "province string, visit_date date, url_clean string, host string, path1 string, path2 string",
)
FIRST_SEEN = Table(
    "first_seen",
    "host string, visitor_id string, first_date date, last_date date, page_views bigint",
    key=("host", "visitor_id"),
    fold=lambda grouped: grouped.agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("page_views").alias("page_views"),
    ),
)
SKETCHES = Table(
    "sketches", "host string, log_date date, page_views bigint, sketch binary"
)


def prepare_pageview_rows(hits: DataFrame) -> DataFrame:
    """Enrich hits for ``PAGEVIEWS`` and sort each partition so host filters skip most row groups."""
    return enrich_pageviews(hits).sortWithinPartitions("host")


def load_pageviews(
    spark: SparkSession,
    source: str,
    target: str,
    view: str | None = "pageviews",
    marks: CommitMetadata | None = None,
) -> DataFrame:
    """Overwrite the page-view table in ``target`` from the navigation files under ``source``.

    Truncated lines are quarantined. Returns the table and, if ``view`` is set, registers it as a
    temporary view with that name.
    """
    hits, rejected = read_navigation_log(spark, source)
    store = Store(spark, target)
    changes = PAGEVIEWS.replace(prepare_pageview_rows(hits)), REJECTED_LINES.replace(
        rejected
    )
    store.commit(*changes, marks=marks)
    pageviews = store.read(PAGEVIEWS)
    if view:
        pageviews.createOrReplaceTempView(view)
    return pageviews


def validate_navigation_log(lines: DataFrame, target: str) -> DataFrame:
    """Quarantine truncated lines in ``target`` and return a per-file data quality report."""
    rejected = parse_navigation_lines(lines).rejected
    Store(lines.sparkSession, target).commit(REJECTED_LINES.replace(rejected))
    return navigation_file_report(lines)


def merge_first_seen(store: Store, pageviews: DataFrame, load_id: str) -> bool:
    """Upsert one load into ``FIRST_SEEN``, writing only the affected visitors."""
    return store.commit_once(
        load_id, lambda: [FIRST_SEEN.upsert(first_seen(pageviews))]
    )


def add_daily_sketches(store: Store, pageviews: DataFrame, load_id: str) -> bool:
    """Append a load's sketches to ``SKETCHES``, one per host and ``log_date``."""
    sketches = build_daily_sketches(pageviews, "log_date")
    return store.commit_once(load_id, lambda: [SKETCHES.append(sketches)])
