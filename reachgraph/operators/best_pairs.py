"""Top-N item similarity.

Results are exact, but the pairs generated by a heavily skewed user, such as a bot, are pruned
whenever they provably cannot rank in the top N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from reachgraph.functions.measures import quantize_score, pearson
from reachgraph.operators import pairs
from reachgraph.operators.pairs import ITEMS, PAIR_SUMS
from reachgraph.operators.ranking import order_by_score_desc, top_n_per_group
from reachgraph.operators.similarity import score_pairs, scored_pairs
from reachgraph.workspace import materialize

# A user with more items than this is skewed enough to exclude from the pair self-join.
WIDE_USER_ITEMS = 1_000


def _find_skewed_user(cells: DataFrame) -> int | None:
    """Return the user with the most items, or None if no user exceeds ``WIDE_USER_ITEMS``."""
    skewed_users = (
        cells.groupBy("user_id").count().filter(col("count") > WIDE_USER_ITEMS)
    )
    top_user = skewed_users.orderBy(desc("count")).first()
    return top_user["user_id"] if top_user else None


def _positive_item_pairs(cells: DataFrame, skewed_user_id: int | None) -> DataFrame:
    """Return the positively correlated item pairs.

    Items that share only one user have no correlation, so the skewed user can be excluded from
    pair generation. Their contribution is then added to the pairs generated by the other users.
    """
    if skewed_user_id is None:
        return scored_pairs(cells, ITEMS, pearson()).filter("similarity > 0")
    is_skewed = col("user_id") == skewed_user_id
    base_sums = materialize(pairs.pair_sums(cells.filter(~is_skewed), ITEMS))
    partial_sums = base_sums.unionByName(
        pairs.sums_for_pairs(base_sums, materialize(cells.filter(is_skewed)), ITEMS)
    )
    sums = partial_sums.groupBy("id_a", "id_b").agg(
        *(F.sum(name).alias(name) for name in PAIR_SUMS)
    )
    return score_pairs(sums, pearson()).filter("similarity > 0")


def similar_items(cells: DataFrame, limit: int = 10) -> DataFrame:
    """Return each item's top positively correlated items, ranked by similarity, then support."""
    positive_pairs = _positive_item_pairs(cells, _find_skewed_user(cells))
    neighbors = pairs.symmetrize_pairs(positive_pairs, "item_id", "other_id")
    order = order_by_score_desc("similarity", desc("n"), "other_id")
    top = top_n_per_group(neighbors, ["item_id"], order, limit)
    return top.select("item_id", "rank", "other_id", "n", "similarity")


def top_item_pairs(cells: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most highly correlated item pairs, with no minimum number of shared users."""

    def select_top_pairs(candidates: DataFrame) -> DataFrame:
        top = top_n_per_group(
            candidates, [], order_by_score_desc("similarity", "id_a", "id_b"), limit
        )
        return top.select("rank", "id_a", "id_b", "n", "similarity")

    if (skewed_user_id := _find_skewed_user(cells)) is not None:
        positive_pairs = materialize(
            select_top_pairs(_positive_item_pairs(cells, skewed_user_id))
        )
        if positive_pairs.filter(quantize_score("similarity") > 0).count() == limit:
            return positive_pairs
    return select_top_pairs(scored_pairs(cells, ITEMS, pearson()))
