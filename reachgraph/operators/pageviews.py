"""Transform page hits into page views, the base table for all audience queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from reachgraph.functions.parsing import visit_date
from reachgraph.functions.urls import (
    MISSING,
    url_host,
    url_path_levels,
    url_strip_scheme,
)
from reachgraph.operators.lines import NAVIGATION_WIDTH, split_navigation_lines


def with_url_parts(df: DataFrame, depth: int = 2, missing: str = MISSING) -> DataFrame:
    """Add ``url_clean``, ``host`` and ``depth`` path levels, parsed from the ``url`` column."""
    levels = url_path_levels("url_clean", depth, missing)
    # Most queries only need the host, so extract it directly from the URL to avoid the split.
    parts = {**levels, "host": url_host("url", missing)}
    return df.withColumn("url_clean", url_strip_scheme("url", missing)).withColumns(
        parts
    )


def enrich_pageviews(
    hits: DataFrame, depth: int = 2, missing: str = MISSING
) -> DataFrame:
    """Add ``visit_date`` and the URL parts. Spark prunes the columns a query does not read."""
    with_date = hits.withColumn("visit_date", visit_date(col("hit_time")))
    return with_url_parts(with_date, depth, missing)


def filter_identified_pageviews(pageviews: DataFrame) -> DataFrame:
    """Return the page views with a non-null ``visitor_id``."""
    return pageviews.filter("visitor_id IS NOT NULL")


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Remove the rows in which every column is null."""
    return df.na.drop(how="all")


def url_breakdown(hits: DataFrame, depth: int = 4) -> DataFrame:
    """Count page views per URL and add its parts. Each URL is parsed once, after aggregation."""
    parts = with_url_parts(hits.groupBy("url").count(), depth)
    return parts.withColumn("page_views", col("count")).drop("count")


def aggregate_traffic(pageviews: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``page_views`` and distinct ``visitors``, grouped by ``group_cols``."""
    return pageviews.groupBy(*group_cols).agg(
        count("*").alias("page_views"), count_distinct("visitor_id").alias("visitors")
    )


def navigation_file_report(lines: DataFrame) -> DataFrame:
    """Count the lines in each raw file that are malformed or missing a visitor, host or date."""
    width = col("width")
    is_complete = width >= NAVIGATION_WIDTH
    checks = {
        "short_lines": ~is_complete,
        "long_lines": width > NAVIGATION_WIDTH,
        "no_visitor": is_complete & isnull("visitor_id"),
        "no_host": is_complete & ~col("url").contains("//").eqNullSafe(True),
        "no_date": is_complete & visit_date(col("hit_time")).isNull(),
    }
    counts = (count_if(condition).alias(name) for name, condition in checks.items())
    by_file = split_navigation_lines(lines).groupBy("file_name")
    return by_file.agg(count("*").alias("lines"), *counts)
