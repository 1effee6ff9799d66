"""Per-host audience metrics: unique visitors, visit frequency, growth and retention.

Every shuffle of raw page views is keyed by both host and visitor, so a skewed host is spread
across all tasks. A skewed visitor is aggregated map-side or, for section counts, during the
shuffle read. Window functions run only over aggregates whose size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    datediff,
    desc,
    explode,
    lit,
    sqrt,
    trunc,
    when,
)

from reachgraph.operators.pageviews import filter_identified_pageviews
from reachgraph.operators.pairs import set_overlap
from reachgraph.operators.skew import task_count

# Target number of page views per task when ``section_audiences`` counts distinct visitors.
TASK_PAGEVIEWS = 200_000


def distinct_hosts(pageviews: DataFrame) -> DataFrame:
    """Return the distinct hosts, including the placeholder for a missing host."""
    return pageviews.select("host").distinct()


def host_visits(pageviews: DataFrame) -> DataFrame:
    """Return the distinct ``host, visitor_id`` pairs."""
    return (
        filter_identified_pageviews(pageviews).select("host", "visitor_id").distinct()
    )


def host_audience(pageviews: DataFrame, host: str) -> DataFrame:
    """Return the distinct visitors of ``host`` (exact match)."""
    return (
        filter_identified_pageviews(pageviews)
        .filter(col("host") == host)
        .select("visitor_id")
        .distinct()
    )


def first_seen(pageviews: DataFrame) -> DataFrame:
    """Return first and last visit dates (null if none is valid) and views per host and visitor."""
    return (
        filter_identified_pageviews(pageviews)
        .groupBy("host", "visitor_id")
        .agg(
            F.min("visit_date").alias("first_date"),
            F.max("visit_date").alias("last_date"),
            count("*").alias("page_views"),
        )
    )


def new_visitors(pageviews: DataFrame) -> DataFrame:
    """Count visitors by host and first visit date, which is null for those with no valid date."""
    by_day = first_seen(pageviews).groupBy(
        "host", col("first_date").alias("visit_date")
    )
    return by_day.agg(count("*").alias("visitors"))


def new_visitors_daily(pageviews: DataFrame, host: str) -> DataFrame:
    """Count daily new visitors of ``host``, sorted by date. The counts sum to its audience size."""
    return (
        new_visitors(pageviews.filter(col("host") == host))
        .drop("host")
        .orderBy("visit_date")
    )


def host_growth(pageviews: DataFrame) -> DataFrame:
    """Return daily new visitors and the cumulative audience size for each host."""
    cumulative_window = Window.partitionBy("host").orderBy("visit_date")
    return (
        new_visitors(pageviews)
        .filter("visit_date IS NOT NULL")
        .withColumnRenamed("visitors", "new_visitors")
        .withColumn("audience", F.sum("new_visitors").over(cumulative_window))
    )


def visit_frequency(pageviews: DataFrame) -> DataFrame:
    """Count each host's visitors with exactly N and at least N page views, for each observed N."""
    cumulative_window = Window.partitionBy("host").orderBy(desc("page_views"))
    return (
        first_seen(pageviews)
        .groupBy("host", "page_views")
        .agg(count("*").alias("visitors"))
        .withColumn("visitors_at_least", F.sum("visitors").over(cumulative_window))
    )


def section_audiences(pageviews: DataFrame) -> DataFrame:
    """Count page views and distinct visitors per host (depth 0), section (1) and subsection (2).

    Partitioning by host and visitor lets each task deduplicate visitors at all three depths.
    The partition count scales with the input, which keeps per-task memory bounded.
    """
    views = filter_identified_pageviews(pageviews).select(
        "host", "visitor_id", "path1", "path2"
    )
    n_partitions = max(views.count() // TASK_PAGEVIEWS + 1, task_count(views))
    section_keys = ["depth", "host", "path1", "path2"]
    return (
        views.repartition(n_partitions, "host", "visitor_id")
        .withColumn("depth", explode(lit([0, 1, 2])))
        .withColumns(
            {f"path{n}": when(col("depth") >= n, col(f"path{n}")) for n in (1, 2)}
        )
        .groupBy(*section_keys, "visitor_id")
        .count()
        .groupBy(*section_keys)
        .agg(F.sum("count").alias("page_views"), count("*").alias("visitors"))
    )


def visitor_retention(pageviews: DataFrame) -> DataFrame:
    """Compute weekly retention per host, with cohorts defined by the week of the first visit."""
    active_weeks = (
        filter_identified_pageviews(pageviews)
        .select("host", "visitor_id", trunc("visit_date", "week").alias("week"))
        .groupBy("host", "visitor_id")
        .agg(collect_set("week").alias("weeks"))
    )
    cohort_activity = active_weeks.select(
        "host", array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    # Every cohort member is active in week 0, so the maximum count is the cohort size.
    cohort_size = F.max("visitors").over(Window.partitionBy("host", "cohort_week"))
    return (
        cohort_activity.groupBy("host", "cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("visitors"))
        .withColumn("share", col("visitors") / cohort_size)
    )


def host_overlap(pageviews: DataFrame) -> DataFrame:
    """Return intersection size, union size and cosine similarity for overlapping audience pairs."""
    overlap = set_overlap(host_visits(pageviews), "host", "visitor_id")
    norm_product = sqrt(col("size_a").cast("double") * col("size_b"))
    return overlap.withColumn("similarity", col("size_all") / norm_product)
