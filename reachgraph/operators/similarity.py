"""User-to-user and item-to-item similarity.

Similarity is computed over a pair's overlap only, so two users who share a single item and both
clicked it score 1. ``n`` is the number of matches supporting the score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    try_multiply,
)

from reachgraph.functions.measures import cosine
from reachgraph.operators import pairs
from reachgraph.operators.interactions import MIN_INTERACTIONS, with_activity
from reachgraph.operators.pairs import ITEMS, USERS, Axis
from reachgraph.workspace import run_concurrently, materialize

# Users are neighbors when their cosine similarity is strictly above this threshold.
NEIGHBOR_THRESHOLD = 0.5


def compute_pair_stats(cells: DataFrame, axis: Axis) -> DataFrame:
    """Compute the eight sums for each matched pair. ``cells`` must have an ``activity`` column.

    ``activity_a`` and ``activity_b`` are each entity's activity summed over the matches. They grow
    cubically with a bot's row count and are null on 64-bit overflow.
    """
    activity_cols = ("activity_a", "activity_b")
    sums = pairs.aggregate_pair_sums(pairs.copairs(cells, axis), *activity_cols)
    weighted_cols = (try_multiply("n", name).alias(name) for name in activity_cols)
    return sums.select(
        "id_a", "id_b", "dot", "sum_a", "sum_b", "sq_a", "sq_b", *weighted_cols, "n"
    )


def score_pairs(sums: DataFrame, measure: Column) -> DataFrame:
    """Apply ``measure`` to pair sums and return ``id_a, id_b, n, similarity``."""
    return sums.select("id_a", "id_b", "n", measure.alias("similarity"))


def scored_pairs(cells: DataFrame, axis: Axis, measure: Column) -> DataFrame:
    """Return every matched pair with its similarity, including zero scores."""
    return score_pairs(pairs.pair_sums(cells, axis), measure)


def pairs_for_entity(
    cells: DataFrame, axis: Axis, measure: Column, entity_id: int
) -> DataFrame:
    """Score the pairs for one user or item without generating any other pairs."""
    is_target = col(axis.entity) == entity_id
    return score_pairs(
        pairs.pair_sums(
            materialize(cells.filter(is_target)), axis, cells.filter(~is_target)
        ),
        measure,
    )


def rescore_candidates(candidates: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the exact cosine similarity for each distinct candidate user pair.

    ``candidates`` must include ``activity_a`` and ``activity_b``.
    """
    candidates = candidates.select("id_a", "id_b", "activity_a", "activity_b")
    a_is_more_active = "array(activity_a, id_a) > array(activity_b, id_b)"
    less_active_first = pairs.orient_pairs(candidates, a_is_more_active).distinct()
    return score_pairs(pairs.sums_for_pairs(less_active_first, cells, USERS), cosine())


def verify_candidate_pairs(
    coclicks: DataFrame, cells: DataFrame, threshold: float
) -> DataFrame:
    """Return the user pairs in ``coclicks`` whose exact cosine similarity exceeds ``threshold``.

    The cosine over co-clicked items is an upper bound, since other shared items can only lower it.
    Those items are therefore looked up in ``cells`` only for pairs whose bound passes the threshold.
    """
    if threshold < 0:
        raise ValueError(
            "A negative threshold admits every pair; use scored_pairs instead."
        )
    candidates = pairs.aggregate_pair_sums(coclicks, "activity_a", "activity_b").filter(
        cosine() > threshold
    )
    less_active_first = pairs.orient_pairs(candidates, "activity_a > activity_b")
    exact_scores = score_pairs(
        pairs.sums_for_pairs(less_active_first, cells, USERS), cosine()
    )
    return exact_scores.filter(col("similarity") > threshold)


def find_similar_pairs(
    cells: DataFrame,
    threshold: float = NEIGHBOR_THRESHOLD,
    min_overlap: int = 1,
    other_cells: DataFrame | None = None,
) -> DataFrame:
    """Find user pairs with a cosine above ``threshold`` and at least ``min_overlap`` matches.

    Candidates are limited to users who clicked the same item, since no other pair can qualify.
    The cost per item is thus quadratic in its clickers rather than its viewers, with no loss of
    recall.

    ``cells`` must have an ``activity`` column. Users in ``other_cells`` are not paired with each
    other.
    """
    other_clicks = None if other_cells is None else other_cells.filter("squares > 0")
    coclicks = pairs.copairs(cells.filter("squares > 0"), USERS, other_clicks)
    all_cells = cells if other_cells is None else cells.unionByName(other_cells)
    return verify_candidate_pairs(coclicks, all_cells, threshold).filter(
        col("n") >= min_overlap
    )


def build_neighbor_edges(
    cells: DataFrame, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Build the neighbor graph as ``user_id, neighbor_id, similarity`` edges in both directions."""
    neighbors = find_similar_pairs(cells, threshold).drop("n")
    return pairs.symmetrize_pairs(neighbors, "user_id", "neighbor_id")


def build_item_edges(cells: DataFrame) -> DataFrame:
    """Build symmetric ``item_id, other_id, similarity`` edges for items with a positive cosine.

    Two all-zero cells contribute nothing to the cosine, so they are never paired. In a click log
    this skips most pairs.
    """
    sums = pairs.pair_sums(
        cells.filter("squares > 0"), ITEMS, cells.filter("squares = 0")
    )
    positive_pairs = score_pairs(sums, cosine()).filter("similarity > 0").drop("n")
    return pairs.symmetrize_pairs(positive_pairs, "item_id", "other_id")


def estimate_similarity_quantiles(
    scores: DataFrame, percentiles: Sequence[int], accuracy: int = 2_000
) -> DataFrame:
    """Estimate ``similarity`` percentiles without a sort, to a rank error of ``1 / accuracy``."""
    estimates = percentile_approx(
        "similarity", [p / 100 for p in percentiles], accuracy
    )
    return (
        scores.agg(count("*").alias("pairs"), estimates.alias("estimates"))
        .select("pairs", posexplode("estimates").alias("position", "similarity"))
        .select(
            get(lit(list(percentiles)), "position").alias("percentile"),
            "pairs",
            "similarity",
        )
    )


def _sum_columns(df: DataFrame) -> DataFrame:
    return df.agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in df.columns))


def compute_model_counts(
    cells: DataFrame,
    min_interactions: int = MIN_INTERACTIONS,
    threshold: float = NEIGHBOR_THRESHOLD,
) -> DataFrame:
    """Return one row of counts for each stage of the user and item models."""
    active_cells = with_activity(cells, "user_id", min_interactions)
    user_counts = cells.groupBy("user_id").agg(
        F.sum("n_rows").alias("interactions"),
        lit(1).alias("users"),
        (F.sum("n_rows") >= min_interactions).cast("int").alias("active_users"),
    )
    neighbor_counts = (
        build_neighbor_edges(active_cells, threshold)
        .groupBy("user_id")
        .agg(
            expr("count_if(user_id < neighbor_id) AS kept_pairs"),
            expr("1 AS model_users"),
        )
    )
    stage_counts = user_counts.unionByName(
        neighbor_counts, allowMissingColumns=True
    ).drop("user_id")
    user_matches = pairs.copair_counts(active_cells, USERS).select("matches")
    item_matches = pairs.copair_counts(cells, ITEMS).selectExpr(
        "matches AS item_matches"
    )
    for match_counts in (user_matches, item_matches):
        stage_counts = stage_counts.unionByName(match_counts, allowMissingColumns=True)
    n_user_pairs, n_item_pairs = run_concurrently(
        cells.sparkSession,
        lambda: pairs.count_pairs(active_cells, USERS),
        lambda: pairs.count_pairs(cells, ITEMS),
    )
    return _sum_columns(stage_counts).selectExpr(
        "interactions",
        "users",
        "active_users",
        "matches",
        f"{n_user_pairs}L AS scored_pairs",
        f"matches - {n_user_pairs}L AS merged_rows",
        "kept_pairs",
        "model_users",
        "item_matches",
        f"{n_item_pairs}L AS item_pairs",
    )


def compute_item_model_counts(cells: DataFrame) -> DataFrame:
    """Return one row counting the item model's matches, pairs and rows merged by aggregation."""
    n_item_pairs = pairs.count_pairs(cells, ITEMS)
    return _sum_columns(pairs.copair_counts(cells, ITEMS).select("matches")).selectExpr(
        "matches AS item_matches",
        f"{n_item_pairs}L AS item_pairs",
        f"matches - {n_item_pairs}L AS merged_rows",
    )
