"""Approximate audience counts using mergeable sketches.

A sketch's size is bounded regardless of cardinality, so a skewed host shuffles one sketch per task
instead of all its rows. IDs are hashed first because sketches ignore empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    theta_intersection_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from reachgraph.operators.pageviews import filter_identified_pageviews
from reachgraph.operators.segments import filter_by_requested_hosts, request_hosts

# Base-2 logarithm of the sketch size: 14 gives a standard error of about 0.8%.
SKETCH_PRECISION = 14


def build_daily_sketches(
    pageviews: DataFrame, date_col: str, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Count page views and build a HyperLogLog visitor sketch per host and ``date_col``."""
    sketch = hll_sketch_agg(xxhash64("visitor_id"), precision)
    by_host_and_date = filter_identified_pageviews(pageviews).groupBy("host", date_col)
    return by_host_and_date.agg(count("*").alias("page_views"), sketch.alias("sketch"))


def _estimate_distinct_visitors() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into exact page views and estimated distinct visitors per host."""
    return sketches.groupBy("host").agg(
        F.sum("page_views").alias("page_views"),
        _estimate_distinct_visitors().alias("visitors"),
    )


def estimate_trailing_reach(pageviews: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct visitors per host over a trailing window of ``window_days`` days.

    Returns a row for each date on which the host had a visit. The window includes that date.
    """
    sketches = build_daily_sketches(pageviews, "visit_date").filter(
        "visit_date IS NOT NULL"
    )
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("host", date_add("visit_date", "age").alias("visit_date"))
        .agg(_estimate_distinct_visitors().alias("reach"), F.min("age").alias("newest"))
        .filter("newest = 0")
        .drop("newest")
    )


def estimate_segment_sizes(
    pageviews: DataFrame, requests: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate each requested segment's size and return ``request_id, name, size``.

    Uses one theta sketch per host, since theta sketches support intersection as well as union.
    """
    sketches = (
        filter_by_requested_hosts(pageviews, requests)
        .groupBy("host")
        .agg(theta_sketch_agg(xxhash64("visitor_id"), precision).alias("sketch"))
    )
    estimated_size = (
        when(count("*") < col("needed"), 0)
        .when(
            col("needed") > 1, theta_sketch_estimate(theta_intersection_agg("sketch"))
        )
        .otherwise(theta_sketch_estimate(theta_union_agg("sketch", precision)))
    )
    request_sketches = request_hosts(requests).join(sketches, "host")
    sizes = request_sketches.groupBy("request_id", "needed").agg(
        estimated_size.alias("size")
    )
    sized_requests = requests.join(sizes, "request_id", "left").fillna({"size": 0})
    return sized_requests.select("request_id", "name", "size")
