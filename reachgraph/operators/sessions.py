"""Sessionization of page views by inactivity timeout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lit,
    timestamp_diff,
)

from reachgraph.functions.parsing import parse_visit_time
from reachgraph.operators.pageviews import filter_identified_pageviews
from reachgraph.operators.skew import lookup_join
from reachgraph.workspace import materialize


def visitor_sessions(pageviews: DataFrame, timeout_seconds: int = 30 * 60) -> DataFrame:
    """Return each visitor's numbered sessions with start, duration, counts and entry/exit hosts.

    A session ends after more than ``timeout_seconds`` of inactivity. Page views without a time of
    day are dropped, and ties within a second are ordered by host. No session boundary can fall
    within a time bucket as wide as the timeout, so page views are pre-aggregated by bucket. The
    per-visitor window then processes one row per bucket, even if a bot produces a third of the log.
    """
    bucket = f"timestampdiff(SECOND, TIMESTAMP_NTZ'0001-01-01 00:00:00', time) div {timeout_seconds}"
    visits = materialize(
        filter_identified_pageviews(pageviews)
        .select("visitor_id", "host", parse_visit_time(col("hit_time")).alias("time"))
        .groupBy("visitor_id", expr(bucket).alias("slot"), "host")
        .agg(
            expr("min(time) AS first"),
            expr("max(time) AS last"),
            expr("count(time) AS n"),
        )
        .filter("n > 0")
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("slot")
    gap_seconds = timestamp_diff("SECOND", lag("last").over(visitor_window), "first")
    session_numbers = (
        visits.groupBy("visitor_id", "slot")
        .agg(
            *map(
                expr, ("min(first) AS first", "max(last) AS last", "count(*) AS hosts")
            )
        )
        .withColumn("goes_on", coalesce(gap_seconds <= timeout_seconds, lit(False)))
        .withColumn("session_no", count_if(~col("goes_on")).over(visitor_window))
        .select("visitor_id", "slot", "hosts", "session_no")
    )
    return (
        lookup_join(visits, session_numbers, ["visitor_id", "slot"], sizes="hosts")
        .groupBy("visitor_id", "session_no")
        .agg(
            expr("min(first) AS started_at"),
            expr("timestampdiff(SECOND, min(first), max(last)) AS seconds"),
            expr("sum(n) AS page_views"),
            expr("count(DISTINCT host) AS n_hosts"),
            expr("min((first, host)).host AS entry_host"),
            expr("max((last, host)).host AS exit_host"),
        )
    )
