"""Exact neighbor search when a publisher has too many clickers for a pairwise self-join.

A *crowd* is a group of users with identical cells on all such *hot* publishers. Two users who share
no other publisher have the same similarity as their crowds, so crowds are paired instead of users.
Any other shared publisher that the two did not both click can only lower that similarity.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, desc, expr, struct, when

from reachgraph.functions.measures import quantize_score, cosine
from reachgraph.operators import pairs
from reachgraph.operators.pairs import USERS
from reachgraph.operators.ranking import order_by_score_desc, top_n_per_group
from reachgraph.operators.similarity import (
    NEIGHBOR_THRESHOLD,
    build_neighbor_edges,
    rescore_candidates,
)
from reachgraph.operators.skew import fanout_join, lookup_join
from reachgraph.workspace import materialize

# The top CROWDED_ITEMS publishers with more than CROWD_CLICKERS clickers are treated as hot.
# Both values only select between two exact plans. CROWDED_ITEMS also caps a crowd's profile size.
CROWD_CLICKERS = 200
CROWDED_ITEMS = 16


class Crowds(NamedTuple):
    members: (
        DataFrame  # ``user_id, activity, crowd`` for users who clicked a hot publisher
    )
    links: DataFrame  # ``crowd, other, similarity`` above the threshold; symmetric, with self-links
    elsewhere: DataFrame  # all cells on non-hot publishers


def _find_crowds(cells: DataFrame, threshold: float) -> Crowds | None:
    clicker_counts = cells.filter("squares > 0").groupBy("item_id").count()
    most_clicked = clicker_counts.filter(col("count") > CROWD_CLICKERS).orderBy(
        desc("count")
    )
    if not (hot_item_ids := [row.item_id for row in most_clicked.take(CROWDED_ITEMS)]):
        return None
    is_hot = col("item_id").isin(hot_item_ids)
    profiles = materialize(
        cells.filter(is_hot)
        .groupBy("user_id", "activity")
        .agg(
            expr(
                "sort_array(collect_list((item_id, n_rows, total, squares))) AS profile"
            )
        )
        .filter("array_max(profile.squares) > 0")
    )
    crowd_profiles = materialize(
        profiles.groupBy("profile").agg(F.min("user_id").alias("crowd"))
    )
    crowd_cells = crowd_profiles.selectExpr("crowd AS user_id", "inline(profile)")
    join_sides = (pairs.to_pair_side(crowd_cells, USERS, suffix) for suffix in "ab")
    links = pairs.aggregate_pair_sums(
        fanout_join(*join_sides, ["item_id"], ["id_a"])
    ).select(
        col("id_a").alias("crowd"),
        col("id_b").alias("other"),
        cosine().alias("similarity"),
    )
    return Crowds(
        materialize(lookup_join(profiles, crowd_profiles, ["profile"]).drop("profile")),
        materialize(links.filter(col("similarity") > threshold)),
        cells.filter(~is_hot),
    )


def _as_edges(scored_pairs: DataFrame) -> DataFrame:
    return pairs.symmetrize_pairs(scored_pairs.drop("n"), "user_id", "neighbor_id")


def top_neighbors(
    cells: DataFrame, limit: int = 10, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Return each user's most similar neighbors. ``cells`` must have an ``activity`` column.

    Candidates are users who clicked the same non-hot publisher, plus the top-ranked neighbors of
    the user's crowd. The last of those is an upper bound for all remaining users. The search is
    repeated at a greater depth for the few users whose results do not meet that bound.
    """
    order = order_by_score_desc("similarity", "neighbor_id")

    def select_top_n(edges: DataFrame) -> DataFrame:
        top = top_n_per_group(
            edges.filter(col("similarity") > threshold), ["user_id"], order, limit
        )
        return top.select("user_id", "rank", "neighbor_id", "similarity")

    if not (crowds := _find_crowds(cells, threshold)):
        return select_top_n(build_neighbor_edges(cells, threshold))
    coclicks = pairs.copairs(crowds.elsewhere.filter("squares > 0"), USERS)
    neighbors = select_top_n(_as_edges(rescore_candidates(coclicks, cells)))
    pending_users = crowds.members
    depth = limit + 4
    sort_key = struct(-quantize_score("similarity"), "neighbor_id")
    while not pending_users.isEmpty():
        crowd_neighbors = materialize(
            _top_crowd_neighbors(crowds, pending_users, depth)
        )
        candidates = fanout_join(pending_users, crowd_neighbors, ["crowd"]).selectExpr(
            "user_id AS id_a",
            "neighbor_id AS id_b",
            "activity AS activity_a",
            "activity_b",
        )
        new_edges = _as_edges(
            rescore_candidates(candidates.filter("id_a != id_b"), cells)
        )
        neighbors = materialize(
            select_top_n(new_edges.unionByName(neighbors.drop("rank")).distinct())
        )
        crowd_bounds = crowd_neighbors.filter(col("rank") == depth).select(
            "crowd", sort_key.alias("bar")
        )
        user_cutoffs = neighbors.filter(col("rank") == limit).select(
            "user_id", sort_key.alias("reached")
        )
        pending_users = materialize(
            lookup_join(pending_users, crowd_bounds, ["crowd"])
            .join(user_cutoffs, "user_id", "left")
            .filter("reached IS NULL OR reached > bar")
            .select(*pending_users.columns)
        )
        depth *= 16
    return neighbors


def _top_crowd_neighbors(crowds: Crowds, users: DataFrame, depth: int) -> DataFrame:
    """Return the top ``depth`` neighbors per crowd in ``users``. Its id is its lowest user id."""
    links = crowds.links.join(users.select("crowd").distinct(), "crowd", "left_semi")
    top_links = top_n_per_group(
        links, ["crowd"], order_by_score_desc("similarity", "other"), depth
    )
    first_members = top_n_per_group(
        crowds.members, ["crowd"], ["user_id"], depth
    ).selectExpr("crowd AS other", "user_id AS neighbor_id", "activity AS activity_b")
    candidates = fanout_join(
        materialize(top_links.drop("rank")), materialize(first_members), ["other"]
    )
    return top_n_per_group(
        candidates, ["crowd"], order_by_score_desc("similarity", "neighbor_id"), depth
    )


def neighbor_ids(cells: DataFrame, threshold: float = NEIGHBOR_THRESHOLD) -> DataFrame:
    """Return ``user_id, activity, neighbor_ids`` per user, with all neighbors in a sorted array.

    The neighbor list is built once per crowd. User pairs are generated only on non-hot publishers
    and are used to correct that list for each user.
    """
    users = cells.select("user_id", "activity").distinct()
    if crowds := _find_crowds(cells, threshold):
        unclicked_cells = crowds.elsewhere.filter("squares = 0").join(
            crowds.members, "user_id", "left_semi"
        )
        candidates = pairs.copairs(
            crowds.elsewhere.filter("squares > 0"), USERS, materialize(unclicked_cells)
        )
        edges = _as_edges(rescore_candidates(candidates, cells))
        members = crowds.members.selectExpr("crowd AS other", "user_id")
        linked_members = fanout_join(crowds.links, members, ["other"]).groupBy("crowd")
        crowd_neighbors = linked_members.agg(collect_list("user_id").alias("shared"))
        users = materialize(
            users.join(crowds.members.drop("activity"), "user_id", "left")
        )
        users = lookup_join(users, crowd_neighbors, ["crowd"], "left")
    else:
        edges = build_neighbor_edges(cells, threshold)
        users = users.withColumn("shared", array())
    is_neighbor = col("similarity") > threshold
    corrections = edges.groupBy("user_id").agg(
        collect_list(when(is_neighbor, col("neighbor_id"))).alias("close"),
        collect_list(when(~is_neighbor, col("neighbor_id"))).alias("far"),
    )
    retained_ids_sql = (
        "array_except(nvl(shared, array()), nvl(far, array()) || array(user_id))"
    )
    return users.join(corrections, "user_id", "left").selectExpr(
        "user_id",
        "activity",
        f"sort_array(array_union({retained_ids_sql}, nvl(close, array()))) AS neighbor_ids",
    )
