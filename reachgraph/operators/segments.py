"""Build named segments from host requests, look them up and profile them."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from reachgraph.operators.audiences import host_visits
from reachgraph.operators.pageviews import filter_identified_pageviews
from reachgraph.operators.pairs import set_overlap
from reachgraph.operators.ranking import top_n_per_group
from reachgraph.operators.skew import (
    fanout_join,
    lookup_join,
    repartition_for_parallelism,
)
from reachgraph.workspace import run_concurrently, materialize


class Segments(NamedTuple):
    """Segments normalized into two tables, so that row size does not grow with segment size.

    ``catalog`` has ``name, size`` for every segment, including empty ones. ``members`` has one
    ``name, member_id`` row per member.
    """

    catalog: DataFrame
    members: DataFrame


def _distinct_values(array_col: str) -> Column:
    return array_distinct(array_compact(array_col))


def _length(array_col: Column | str) -> Column:
    return coalesce(array_size(array_col), lit(0)).cast("bigint")


def _first_entry_numbers(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("name")
        .agg(F.min("entry_no").alias("entry_no"))
        .select("entry_no")
    )


def get_active_segments(entries: DataFrame, *extra_cols: str) -> Segments:
    """Build segments from saved ``entry_no, name, member_ids`` entries, using the first per name.

    ``extra_cols`` lists additional entry columns to include in the catalog.
    """
    active = entries.join(_first_entry_numbers(entries), "entry_no", "left_semi")
    ids = _distinct_values("member_ids")
    return Segments(
        active.select("name", _length(ids).alias("size"), *extra_cols),
        repartition_for_parallelism(active, by="entry_no").select(
            "name", explode(ids).alias("member_id")
        ),
    )


def audit_entries(entries: DataFrame) -> DataFrame:
    """Report each saved entry's stated, listed and deduplicated size, and whether it is active."""
    size = _length(_distinct_values("member_ids"))
    first_entries = _first_entry_numbers(entries).withColumn("is_first", lit(True))
    return entries.join(first_entries, "entry_no", "left").select(
        "entry_no",
        "name",
        "stated_size",
        _length("member_ids").alias("listed"),
        size.alias("size"),
        size.eqNullSafe(col("stated_size")).alias("size_ok"),
        isnotnull("is_first").alias("in_force"),
    )


def with_sizes(segments: DataFrame, members: DataFrame, key: str = "name") -> DataFrame:
    """Add a ``size`` column with each segment's row count in ``members``, or 0 if it has none."""
    sizes = members.groupBy(key).agg(count("*").alias("size"))
    return segments.join(sizes, key, "left").fillna({"size": 0})


def as_segment(visitors: DataFrame, name: str) -> Segments:
    """Build one named segment from distinct ``visitor_id`` rows."""
    members = materialize(
        visitors.select(lit(name), "visitor_id").toDF("name", "member_id")
    )
    return Segments(
        members.agg(lit(name).alias("name"), count("*").alias("size")), members
    )


def request_hosts(requests: DataFrame) -> DataFrame:
    """Return ``request_id, host, needed``; a member must have visited ``needed`` of the hosts."""
    hosts = _distinct_values("hosts")
    min_hosts = when(col("conj") == 1, array_size(hosts)).otherwise(1)
    return requests.select(
        "request_id", explode(hosts).alias("host"), min_hosts.alias("needed")
    )


def filter_by_requested_hosts(pageviews: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter to page views by identified visitors on any requested host."""
    hosts = request_hosts(requests).select("host").distinct()
    return lookup_join(
        filter_identified_pageviews(pageviews), hosts, ["host"], "left_semi"
    )


def request_members(pageviews: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the ``request_id, visitor_id`` memberships of all requests in one scan.

    A request with ``conj`` = 1 matches visitors of all its ``hosts``; others match visitors of any.
    """
    return (
        host_visits(filter_by_requested_hosts(pageviews, requests))
        .join(request_hosts(requests), "host")
        .groupBy("request_id", "visitor_id", "needed")
        .count()
        .filter("count >= needed")
        .select("request_id", "visitor_id")
    )


def answer_segment_requests(sized_requests: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``request_id, name, visitor_id, size`` for requests that have a ``size`` column.

    A request without members produces one row with a null visitor.
    """
    results = lookup_join(members, sized_requests, ["request_id"], sizes="size")
    results = results.unionByName(
        sized_requests.filter("size = 0"), allowMissingColumns=True
    )
    return results.select("request_id", "name", "visitor_id", "size")


def segment_summary(results: DataFrame) -> DataFrame:
    """Aggregate the output of ``answer_segment_requests`` into one record per request.

    Returns ``request_id, name, IDs, size``. Records are never truncated or split, so the job fails
    if one exceeds Spark's 2 GB limit for a single value.
    """
    # Repartition first to avoid a map-side partial aggregation, which cannot shrink lists.
    by_request = results.repartition("request_id").groupBy("request_id", "name", "size")
    records = by_request.agg(sort_array(collect_list("visitor_id")).alias("IDs"))
    return records.select("request_id", "name", "IDs", "size")


def segment_members(segments: Segments, names: DataFrame) -> DataFrame:
    """Return the members of each distinct ``name``, or one status row if it is empty or unknown."""
    requested = names.select("name").distinct()
    found = lookup_join(segments.members, requested, ["name"]).withColumn(
        "status", lit("found")
    )
    empty_or_unknown = (
        requested.join(segments.catalog, "name", "left")
        .filter("size IS NULL OR size = 0")
        .selectExpr("name", "if(size IS NULL, 'unknown', 'empty') AS status")
    )
    return found.unionByName(empty_or_unknown, allowMissingColumns=True)


def segment_overlap(segments: Segments) -> DataFrame:
    """Compute intersection size, union size and Jaccard index for overlapping segment pairs."""
    overlap = set_overlap(segments.members, "name", "member_id").drop(
        "size_a", "size_b"
    )
    return overlap.withColumn("overlap", col("size_all") / col("size_any"))


def segment_turnover(before: Segments, after: Segments, saved: DataFrame) -> DataFrame:
    """Report the change type and the members gained and lost for each segment in ``after``.

    ``saved`` holds the names of the segments that were added or replaced.
    """
    saved = saved.select("name", lit(True).alias("saved"))

    def get_signed_members(segments: Segments, sign: int) -> DataFrame:
        affected = lookup_join(segments.members, saved, ["name"], "left_semi")
        return affected.withColumn("sign", lit(sign))

    member_changes = (
        get_signed_members(after, 1)
        .unionByName(get_signed_members(before, -1))
        .groupBy("name", "member_id")
        .agg(F.sum("sign").alias("net"))
        .groupBy("name")
        .agg(expr("count_if(net > 0) AS gained"), expr("count_if(net < 0) AS lost"))
    )
    change = (
        when(isnull("saved"), "kept")
        .when(col("existed"), "replaced")
        .otherwise("added")
    )
    return (
        after.catalog.join(saved, "name", "left")
        .join(before.catalog.select("name", lit(True).alias("existed")), "name", "left")
        .join(member_changes, "name", "left")
        .select("name", change.alias("change"), "size", "gained", "lost")
        .fillna(0, ["gained", "lost"])
    )


def count_matches(segments: Segments, **sources: DataFrame) -> DataFrame:
    """Return the catalog with a count of the members found in each single-column source of ids.

    Ids are compared as strings, so member ``007`` does not match user 7.
    """
    flags = {name: 1 << position for position, name in enumerate(sources)}
    tagged = (
        ids.select(
            ids[0].cast("string").alias("member_id"), lit(flags[name]).alias("found")
        )
        for name, ids in sources.items()
    )
    by_id = reduce(DataFrame.union, tagged).groupBy("member_id")
    id_masks = by_id.agg(bit_or("found").alias("found"))
    counts = (
        expr(f"count_if(found & {flag} > 0)").alias(name)
        for name, flag in flags.items()
    )
    matches = (
        lookup_join(segments.members, id_masks, ["member_id"])
        .groupBy("name")
        .agg(*counts)
    )
    catalog = segments.catalog.select("name", "size")
    return catalog.join(matches, "name", "left").fillna(0, list(sources))


def segment_host_profile(
    segments: Segments, pageviews: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each segment's top hosts, ranked by the number of members who visited them.

    ``lift`` is the host's share of the segment's members with any page view, divided by its share
    of all visitors.
    """
    visits = materialize(
        host_visits(pageviews).withColumnRenamed("visitor_id", "member_id")
    )
    visitors = materialize(visits.select("member_id").distinct())

    def get_top_hosts() -> DataFrame:
        member_visits = fanout_join(segments.members, visits, ["member_id"])
        counts = member_visits.groupBy("name", "host").agg(count("*").alias("members"))
        return top_n_per_group(counts, ["name"], [desc("members"), "host"], limit)

    top_hosts, audiences, n_visitors = run_concurrently(
        visits.sparkSession,
        get_top_hosts,
        lambda: materialize(visits.groupBy("host").agg(count("*").alias("audience"))),
        visitors.count,
    )
    matched_counts = (
        lookup_join(segments.members, visitors, ["member_id"]).groupBy("name").count()
    )
    lift = (col("members") / col("count")) / (col("audience") / n_visitors)
    profile = top_hosts.join(matched_counts, "name").join(audiences, "host")
    return profile.select("name", "rank", "host", "members", lift.alias("lift"))
