"""Build, incrementally update and query the stored item similarity model."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reachgraph.functions.measures import cosine, pearson
from reachgraph.operators import recommend
from reachgraph.operators.interactions import (
    CELL_SUMS,
    mean_ratings,
    to_cells,
    filter_valid_ratings,
)
from reachgraph.operators.pairs import ITEMS, PAIR_SUMS, pair_sums, symmetrize_pairs
from reachgraph.plans.ratings import INITIAL_LOAD_ID, apply_new_uploads
from reachgraph.sources.store import TableChange, Store, Table
from reachgraph.workspace import materialize


def _sum_columns(grouped: GroupedData, columns: Iterable[str]) -> DataFrame:
    return grouped.agg(*(F.sum(name).alias(name) for name in columns))


def _with_similarity_scores(sums: DataFrame) -> DataFrame:
    return sums.withColumns({"cosine": cosine(), "correlation": pearson()})


ITEM_CELLS = Table(
    "cells",
    "user_id bigint, item_id bigint, n_rows bigint, total double, squares double",
    key=("user_id", "item_id"),
    fold=lambda grouped: _sum_columns(grouped, CELL_SUMS),
)
ITEM_PAIRS = Table(
    "pairs",
    "id_a bigint, id_b bigint, n bigint, dot double, sum_a double, sum_b double, sq_a double, "
    "sq_b double, cosine double, correlation double",
    key=("id_a", "id_b"),
    fold=lambda grouped: _with_similarity_scores(_sum_columns(grouped, PAIR_SUMS)),
)


def item_model_changes(store: Store, interactions: DataFrame) -> list[TableChange]:
    """Return the upserts that add ``interactions`` to the model.

    Pair sums are additive, so only the deltas are computed: new rows are paired with each other
    and with the same users' existing rows. No stored pairs are read.
    """
    new_cells = to_cells(
        interactions.withColumn("rating", col("rating").cast("double"))
    )
    existing_cells = None
    if store.folders(ITEM_CELLS):
        existing_cells = materialize(
            store.read(ITEM_CELLS, matching=new_cells.select("user_id"))
        )
    pair_deltas = _with_similarity_scores(pair_sums(new_cells, ITEMS, existing_cells))
    return [ITEM_PAIRS.upsert(pair_deltas), ITEM_CELLS.upsert(new_cells)]


def build_item_model(store: Store, ratings: DataFrame) -> bool:
    """Initialize the model from ``ratings``, unless the initial load is already committed."""
    return store.commit_once(
        INITIAL_LOAD_ID,
        lambda: item_model_changes(store, filter_valid_ratings(ratings)),
    )


def refresh_item_model(store: Store, uploads: DataFrame) -> int:
    """Merge unprocessed uploads into the model and return their count."""
    return apply_new_uploads(
        store, uploads, lambda ratings: item_model_changes(store, ratings)
    )


def compute_similarity_drift(store: Store) -> DataFrame:
    """Return each pair's current cosine, with its value at initial load as ``old_similarity``."""
    initial_pairs = Store(
        store.spark, store.path, store.version_of(INITIAL_LOAD_ID)
    ).read(ITEM_PAIRS)
    baseline = initial_pairs.selectExpr("id_a", "id_b", "cosine AS old_similarity")
    current = store.read(ITEM_PAIRS).selectExpr(
        "id_a", "id_b", "n", "cosine AS similarity"
    )
    return current.join(baseline, ["id_a", "id_b"], "left")


def read_item_edges(store: Store) -> DataFrame:
    """Read item pairs with a positive cosine as symmetric edges for the recommender."""
    positive_pairs = store.read(ITEM_PAIRS).filter("cosine > 0")
    pairs = positive_pairs.selectExpr("id_a", "id_b", "cosine AS similarity")
    return symmetrize_pairs(pairs, "item_id", "other_id")


def _read_prediction_inputs(
    store: Store, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Read the given users' ratings and the outgoing edges of the items they rated."""
    if not store.folders(ITEM_CELLS):
        raise FileNotFoundError(f"No item model has been stored under {store.path}.")
    ratings = materialize(
        mean_ratings(store.read(ITEM_CELLS, matching=users.select("user_id")))
    )
    rated_items = materialize(ratings.select("item_id").distinct())
    return ratings, read_item_edges(store).join(rated_items, "item_id", "left_semi")


def predict_ratings(store: Store, requests: DataFrame) -> DataFrame:
    """Predict a rating for each ``request_id, user_id, item_id`` using the stored model."""
    ratings, edges = _read_prediction_inputs(store, requests)
    reversed_edges = edges.selectExpr(
        "other_id AS item_id", "item_id AS other_id", "similarity"
    )
    return recommend.predict_ratings(requests, ratings, reversed_edges)


def recommend_top_n(store: Store, users: DataFrame) -> DataFrame:
    """Recommend the top unrated items for each ``user_id, top_count`` using the stored model."""
    return recommend.recommend_top_n(users, *_read_prediction_inputs(store, users))
