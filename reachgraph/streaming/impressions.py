"""Streaming jobs that update tables from the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, count, expr
from pyspark.sql.streaming import StreamingQuery

from reachgraph.operators.interactions import MIN_INTERACTIONS
from reachgraph.plans.item_model import item_model_changes
from reachgraph.sources.store import TableChange, Store, Table
from reachgraph.streaming.runner import start_store_stream


def active_users_table(min_interactions: int = MIN_INTERACTIONS) -> Table:
    """Define the table of per-user counts and earliest interaction dates.

    Reads return only users with at least ``min_interactions`` interactions.
    """
    first_dates_expr = (
        f"slice(sort_array(flatten(collect_list(first_dates))), 1, {min_interactions})"
    )

    def merge_partials(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            F.sum("n_interactions").alias("n_interactions"),
            F.sum("n_clicks").alias("n_clicks"),
            expr(first_dates_expr).alias("first_dates"),
        ).withColumn("active_since", array_max("first_dates"))

    return Table(
        "active_users",
        "user_id bigint, n_interactions bigint, n_clicks bigint, active_since date, "
        "first_dates array<date>",
        key=("user_id",),
        fold=merge_partials,
        shown=f"n_interactions >= {min_interactions}",
    )


def stream_active_users(
    interactions: DataFrame,
    path: str,
    min_interactions: int = MIN_INTERACTIONS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``active_users_table``, with the ``log_date`` each user reached the threshold."""

    def build_changes(_: Store, batch_df: DataFrame) -> list[TableChange]:
        # Pre-aggregate by day so each user's date list is bounded by the number of days, not rows.
        daily_counts = batch_df.groupBy("user_id", "log_date").agg(
            count("*").alias("n_interactions"),
            F.sum("rating").alias("n_clicks"),
            expr(
                f"array_repeat(log_date, int(least(count(*), {min_interactions}))) AS first_dates"
            ),
        )
        return [active_users_table(min_interactions).add(daily_counts)]

    return start_store_stream(interactions, path, build_changes, interval)


def stream_item_similarity(
    interactions: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the item model's ``ITEM_PAIRS``, pairing interactions across all micro-batches."""
    return start_store_stream(interactions, path, item_model_changes, interval)
