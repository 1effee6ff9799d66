"""Streaming jobs that update tables from rating uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from reachgraph.operators.factors import fold_in, train_on_ratings
from reachgraph.operators.interactions import filter_valid_ratings
from reachgraph.operators.lines import parse_rating_uploads
from reachgraph.operators.skew import lookup_join
from reachgraph.plans.factor_model import (
    ITEM_FACTORS,
    USER_FACTORS,
    read_factor_model,
    write_factor_model,
)
from reachgraph.plans.ratings import INITIAL_LOAD_ID
from reachgraph.sources.logs import REJECTED_RATINGS
from reachgraph.sources.store import TableChange, Store, Table
from reachgraph.streaming.runner import start_store_stream
from reachgraph.workspace import run_concurrently, materialize

CURRENT_RATINGS = Table(
    "ratings",
    "user_id bigint, item_id bigint, n_ratings bigint, mean_rating double, last_upload_id bigint",
    key=("user_id", "item_id"),
    fold=lambda grouped: grouped.agg(
        expr("sum(mean_rating * n_ratings) / sum(n_ratings) AS mean_rating"),
        expr("sum(n_ratings) AS n_ratings"),
        expr("max(last_upload_id) AS last_upload_id"),
    ),
)


def _build_ratings_change(ratings: DataFrame) -> TableChange:
    upload_id = "upload_id" if "upload_id" in ratings.columns else "NULL"
    exprs = (
        "1 AS n_ratings",
        "rating AS mean_rating",
        f"bigint({upload_id}) AS last_upload_id",
    )
    return CURRENT_RATINGS.add(ratings.selectExpr("user_id", "item_id", *exprs))


def _to_rating_cells(current_ratings: DataFrame) -> DataFrame:
    return current_ratings.selectExpr("user_id", "item_id", "mean_rating AS rating")


def load_current_ratings(store: Store, ratings: DataFrame) -> bool:
    """Load the initial, pre-upload ratings into ``CURRENT_RATINGS`` unless already loaded."""
    return store.commit_once(
        INITIAL_LOAD_ID, lambda: [_build_ratings_change(filter_valid_ratings(ratings))]
    )


def stream_rating_uploads(
    uploads: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Merge each upload's valid lines into ``CURRENT_RATINGS`` and quarantine invalid ones."""

    def build_changes(_: Store, batch_df: DataFrame) -> list[TableChange]:
        ratings, rejected = parse_rating_uploads(batch_df)
        return [_build_ratings_change(ratings), REJECTED_RATINGS.append(rejected)]

    return start_store_stream(uploads, path, build_changes, interval)


def initialize_factor_model(store: Store, ratings: DataFrame) -> None:
    """Train the base model for ``stream_factor_updates`` if the store is empty."""
    if not store.version:
        current_ratings = materialize(
            _build_ratings_change(filter_valid_ratings(ratings)).rows
        )
        model = train_on_ratings(_to_rating_cells(current_ratings))
        write_factor_model(store, model, CURRENT_RATINGS.replace(current_ratings))


def stream_factor_updates(
    uploads: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Fold uploads into the factor model under ``path`` without retraining it.

    Each uploading user is refit on all their ratings of items in the base model, and defaults to
    an average user if they have none. Each rated item missing from the base model is refit on all
    its ratings from users in that model. Both are fit against the base factors, so the result is
    independent of batch boundaries, and an outlier rating affects only its own user or item.
    """
    return start_store_stream(uploads, path, _build_factor_changes, interval)


def _build_factor_changes(store: Store, uploads: DataFrame) -> list[TableChange]:
    ratings, rejected = parse_rating_uploads(uploads)
    new_ratings = materialize(_build_ratings_change(ratings).rows)
    base_model = read_factor_model(Store(store.spark, store.path, version=1))

    def refit(id_col: str, updates: DataFrame) -> DataFrame:
        existing = store.read(CURRENT_RATINGS, matching=updates.select(id_col))
        merged = CURRENT_RATINGS.add(updates.unionByName(existing)).rows
        return fold_in(base_model, _to_rating_cells(merged), id_col)

    new_item_ratings = lookup_join(
        new_ratings, base_model.items.select("item_id"), ["item_id"], "left_anti"
    )
    user_factors, item_factors = run_concurrently(
        store.spark,
        lambda: refit("user_id", new_ratings),
        lambda: refit("item_id", new_item_ratings),
    )
    user_factors = (
        new_ratings.select("user_id").distinct().join(user_factors, "user_id", "left")
    )
    user_factors = user_factors.selectExpr(
        "user_id",
        "nvl(bias, 0) AS bias",
        f"nvl(features, array_repeat(0D, {base_model.rank})) AS features",
    )
    return [
        CURRENT_RATINGS.upsert(new_ratings),
        ITEM_FACTORS.upsert(item_factors),
        USER_FACTORS.upsert(user_factors),
        REJECTED_RATINGS.append(rejected),
    ]
