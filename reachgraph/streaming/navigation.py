"""Streaming queries that incrementally update tables from the navigation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from reachgraph.operators.lines import parse_navigation_lines
from reachgraph.operators.lookalike import to_seeds, edges_from
from reachgraph.operators.neighbors import filter_neighbors
from reachgraph.operators.pageviews import filter_identified_pageviews
from reachgraph.operators.segments import request_hosts
from reachgraph.plans.pageviews import PAGEVIEWS, prepare_pageview_rows
from reachgraph.sources.logs import REJECTED_LINES
from reachgraph.sources.store import TableChange, Store, Table
from reachgraph.streaming.runner import start_store_stream
from reachgraph.workspace import materialize


def _merge_partial_scores(parts: GroupedData) -> DataFrame:
    sums = parts.agg(F.sum("n_seeds").alias("n_seeds"), F.sum("total").alias("total"))
    return sums.withColumn("score", expr("total / n_seeds"))


NEW_VISITORS = Table(
    "new_visitors",
    "host string, visit_date date, visitors bigint",
    key=("host", "visit_date"),
    fold=lambda parts: parts.agg(F.sum("visitors").alias("visitors")),
    shown="visitors > 0",
)
SEGMENT_MEMBERS = Table(
    "members",
    "request_id bigint, visitor_id string, member_since date",
    key=("request_id", "visitor_id"),
)
LOOKALIKE_SCORES = Table(
    "scores",
    "user_id bigint, score double, n_seeds bigint, total double",
    key=("user_id",),
    fold=_merge_partial_scores,
)


def stream_pageview_load(
    lines: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append a ``file_name, line`` stream to ``PAGEVIEWS``, quarantining truncated lines."""

    def build_changes(_: Store, batch: DataFrame) -> list[TableChange]:
        hits, rejected = parse_navigation_lines(batch)
        return [
            PAGEVIEWS.append(prepare_pageview_rows(hits)),
            REJECTED_LINES.append(rejected),
        ]

    return start_store_stream(lines, path, build_changes, interval)


def stream_new_visitors(
    pageviews: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``NEW_VISITORS`` with counts by host and first visit date.

    A late-arriving row with an earlier date reassigns its visitor to that date.
    """
    # State per host and visitor: distinct visit dates, each with its micro-batch timestamp.
    visit_histories = (
        filter_identified_pageviews(pageviews)
        .select("host", "visitor_id", "visit_date")
        .dropDuplicates()
        .withColumn("batch", current_timestamp())
        .groupBy("host", "visitor_id")
        .agg(expr("collect_list((batch, visit_date)) AS dates"))
        .withColumn("batch", current_timestamp())
    )

    def build_changes(_: Store, updated: DataFrame) -> list[TableChange]:
        with_previous = updated.withColumn(
            "earlier", expr("filter(dates, x -> x.batch != batch)")
        )
        increment = "array_min(dates.visit_date), 1"
        retraction = "array_min(earlier.visit_date), if(size(earlier) > 0, -1, 0)"
        deltas = with_previous.selectExpr(
            "host", f"stack(2, {increment}, {retraction}) AS (visit_date, visitors)"
        )
        return [NEW_VISITORS.add(deltas)]

    return start_store_stream(visit_histories, path, build_changes, interval)


def stream_segment_members(
    pageviews: DataFrame, requests: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert ``SEGMENT_MEMBERS`` for a fixed set of ``requests``, dated by ``log_date``.

    State only covers visits to the requested hosts, so different requests need a new ``path``.
    """
    # State per request and visitor: distinct log dates for each of the request's hosts.
    candidates = (
        filter_identified_pageviews(pageviews)
        .join(request_hosts(requests), "host")
        .groupBy("request_id", "visitor_id", "needed")
        .agg(expr("sort_array(collect_set((log_date, host))) AS visits"))
    )

    def build_changes(_: Store, updated: DataFrame) -> list[TableChange]:
        # A visitor qualifies on the date they first reach the required number of distinct hosts.
        qualifying_host = expr("get(array_distinct(visits.host), needed - 1)")
        member_since = expr(
            "filter(visits, visit -> visit.host = deciding)[0].log_date"
        )
        members = updated.withColumn("deciding", qualifying_host).filter(
            "deciding IS NOT NULL"
        )
        return [
            SEGMENT_MEMBERS.upsert(members.withColumn("member_since", member_since))
        ]

    return start_store_stream(candidates, path, build_changes, interval)


def stream_lookalike(
    pageviews: DataFrame,
    host: str,
    graph: DataFrame,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``LOOKALIKE_SCORES``, using distinct visitors to ``host`` as seeds."""

    def build_changes(_: Store, new_seeds: DataFrame) -> list[TableChange]:
        edges = filter_neighbors(edges_from(materialize(new_seeds), graph))
        parts = edges.selectExpr(
            "neighbor_id AS user_id", "1 AS n_seeds", "similarity AS total"
        )
        return [LOOKALIKE_SCORES.add(parts)]

    visitors = pageviews.filter(col("host") == host).select("visitor_id")
    return start_store_stream(
        to_seeds(visitors, "visitor_id").dropDuplicates(), path, build_changes, interval
    )
