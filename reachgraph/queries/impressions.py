"""Queries that load and aggregate ad impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachgraph.operators import interactions
from reachgraph.operators.lines import (
    classify_impression_lines,
    first_numbered_line,
    parse_impression_lines,
)
from reachgraph.plans.impressions import load_interactions
from reachgraph.queries import inputs
from reachgraph.sources.tables import read_table
from reachgraph.workspace import new_scratch_path


def read_impression_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw impression lines and return each line's parse status and parsed fields."""
    lines = read_table(spark, sf_dir, "impression_lines")
    header = first_numbered_line(lines)
    load_interactions(
        parse_impression_lines(lines, header), new_scratch_path(spark, "impressions")
    )
    classified = classify_impression_lines(lines, header)
    return classified.select("line_id", "status", "user_id", "item_id", "rating")


def to_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert impressions with both IDs present to (user, publisher, binary rating) rows."""
    return inputs.interactions(spark, sf_dir)


def user_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count interactions per user and flag users who meet the similarity model's minimum."""
    return interactions.user_activity(inputs.interactions(spark, sf_dir))


def active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return users with enough interactions to be included in the similarity model."""
    return interactions.active_users(inputs.interactions(spark, sf_dir))


def item_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count interactions, distinct users and clicks per publisher."""
    return interactions.item_audience(inputs.interactions(spark, sf_dir))


def with_user_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return active users' interactions, enriched with the interaction count per user."""
    return interactions.with_user_activity(inputs.interactions(spark, sf_dir))


def with_item_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all interactions, enriched with the interaction count per publisher."""
    return interactions.with_item_audience(inputs.interactions(spark, sf_dir))


def head_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 15 interactions, with publisher audience size."""
    return interactions.head_rows(inputs.interactions(spark, sf_dir))
