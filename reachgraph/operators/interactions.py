"""Interactions (``user_id, item_id, rating``) and their user-item aggregates.

A *cell* aggregates all rows for one user-item pair into ``n_rows``, ``total`` (sum of ratings)
and ``squares`` (sum of squared ratings). Every similarity measure can be computed from cells, so
duplicate rows are aggregated in the first shuffle instead of fanning out in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr

from reachgraph.functions.parsing import is_finite
from reachgraph.operators.lines import (
    ParseResult,
    classify_impression_lines,
    click_rating,
)
from reachgraph.operators.lists import with_group_size
from reachgraph.operators.ranking import top_n_per_group
from reachgraph.operators.skew import lookup_join
from reachgraph.workspace import materialize

# Users with fewer interactions than this have too little data to be compared.
MIN_INTERACTIONS = 3

CELL_SUMS = ("n_rows", "total", "squares")

_HAS_BOTH_IDS = "user_id IS NOT NULL AND item_id IS NOT NULL"


def to_interactions(impressions: DataFrame, *extra_cols: str) -> DataFrame:
    """Rate impressions that have both ids as 1 if clicked, else 0. Duplicates are kept."""
    rating = click_rating(col("clicked")).alias("rating")
    return impressions.filter(_HAS_BOTH_IDS).select(
        "user_id", "item_id", rating, *extra_cols
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return explicit ratings that have both ids and a finite value. Duplicates are kept."""
    valid = ratings.filter(_HAS_BOTH_IDS).filter(is_finite(col("rating")))
    return valid.select("user_id", "item_id", "rating")


def to_cells(
    interactions: DataFrame, existing_cells: DataFrame | None = None
) -> DataFrame:
    """Aggregate interactions into cells, merging in ``existing_cells`` if given.

    The result is materialized, so reusing it does not rescan the log.
    """
    partials = interactions.selectExpr(
        "user_id",
        "item_id",
        "1 AS n_rows",
        "rating AS total",
        "rating * rating AS squares",
    )
    if existing_cells is not None:
        partials = partials.union(existing_cells.select(*partials.columns))
    sums = (F.sum(name).alias(name) for name in CELL_SUMS)
    return materialize(partials.groupBy("user_id", "item_id").agg(*sums))


def parse_lines_to_cells(lines: DataFrame, header: str | None) -> ParseResult:
    """Parse raw impression lines into cells and rejected lines in a single pass."""
    is_bad = "status IN ('short', 'bad_id')"
    bad_line = expr(
        f"if({is_bad}, (file_name, line, status AS reason), NULL) AS bad_line"
    )
    groups = materialize(
        classify_impression_lines(lines, header)
        .groupBy("user_id", "item_id", bad_line)
        .agg(count("*").alias("n_rows"), F.sum("rating").alias("total"))
    )
    cells = groups.filter("user_id IS NOT NULL").withColumn("squares", col("total"))
    # Expand duplicate bad lines in batches of 1,000 so that no single row holds every copy.
    rejected = (
        groups.filter("bad_line IS NOT NULL")
        .selectExpr("bad_line", "explode(sequence(n_rows, 1, -1000)) AS left_over")
        .selectExpr("inline(array_repeat(bad_line, int(least(left_over, 1000))))")
    )
    return ParseResult(cells.drop("bad_line"), rejected)


def mean_ratings(cells: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, rating`` with the mean rating of each cell."""
    return cells.selectExpr("user_id", "item_id", "total / n_rows AS rating")


def with_activity(
    cells: DataFrame, entity_col: str, min_interactions: int = 1
) -> DataFrame:
    """Add each user's or item's row count as ``activity``, dropping those below the minimum."""
    activity = cells.groupBy(entity_col).agg(F.sum("n_rows").alias("activity"))
    active = activity.filter(col("activity") >= min_interactions)
    return materialize(lookup_join(cells, active, [entity_col], sizes="activity"))


def active_cells(
    interactions: DataFrame, min_interactions: int = MIN_INTERACTIONS
) -> DataFrame:
    """Return the cells of active users, which are the input to the user model."""
    return with_activity(to_cells(interactions), "user_id", min_interactions)


def _aggregate_activity(
    df: DataFrame, entity_col: str, distinct_col: str, alias: str
) -> DataFrame:
    return df.groupBy(entity_col).agg(
        count("*").alias("n_interactions"),
        count_distinct(distinct_col).alias(alias),
        F.sum("rating").alias("n_clicks"),
    )


def user_activity(
    interactions: DataFrame, min_interactions: int = MIN_INTERACTIONS
) -> DataFrame:
    """Count rows, distinct items and clicks per user, and flag users included in the user model."""
    counts = _aggregate_activity(interactions, "user_id", "item_id", "n_items")
    return counts.withColumn("active", col("n_interactions") >= min_interactions)


def active_users(
    interactions: DataFrame, min_interactions: int = MIN_INTERACTIONS
) -> DataFrame:
    """Return ``user_id, n_interactions`` for users with at least ``min_interactions`` rows."""
    active = user_activity(interactions, min_interactions).filter("active")
    return active.select("user_id", "n_interactions")


def item_audience(interactions: DataFrame) -> DataFrame:
    """Compute the row count, distinct users, clicks and click rate for each item."""
    counts = _aggregate_activity(interactions, "item_id", "user_id", "n_users")
    return counts.withColumn("click_rate", col("n_clicks") / col("n_interactions"))


def with_user_activity(
    interactions: DataFrame, min_interactions: int = MIN_INTERACTIONS
) -> DataFrame:
    """Filter interactions to active users and add each user's ``n_interactions``."""
    active = active_users(interactions, min_interactions)
    return lookup_join(interactions, active, ["user_id"], sizes="n_interactions")


def with_item_audience(interactions: DataFrame) -> DataFrame:
    """Add the item's row count to each interaction as ``item_audience``."""
    with_counts = with_group_size(interactions, ["item_id"], "item_audience")
    return with_counts.select(*interactions.columns, "item_audience")


def head_rows(interactions: DataFrame, limit: int = 15) -> DataFrame:
    """Return a deterministic preview of ``with_item_audience``.

    The first ``limit`` rows are broadcast so that only the items in the preview are counted.
    """
    sort_cols = ["user_id", "item_id", "rating"]
    head = materialize(top_n_per_group(interactions, [], sort_cols, limit, "position"))
    matching = interactions.join(broadcast(head), "item_id", "left_semi")
    audience = matching.groupBy("item_id").agg(count("*").alias("item_audience"))
    return head.join(audience, "item_id").select(
        "position", *sort_cols, "item_audience"
    )
