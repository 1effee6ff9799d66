"""Iterative algorithms on the neighbor graph: multi-hop reach, PageRank and clustering.

Each iteration sends one message per user along the edges and combines the messages with a regular
aggregate, so a hub's messages are partially aggregated before the shuffle. Every iteration is
checkpointed, which keeps plans short and limits recomputation after executor loss to the current
iteration.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from reachgraph.operators.pairs import symmetrize_pairs
from reachgraph.operators.skew import CachedLookupJoin, lookup_join
from reachgraph.workspace import checkpoint, materialize


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("user_id", "neighbor_id")).alias("user_id"))


def _undirected_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, without self-loops or duplicates."""
    pairs = (
        edges.select("user_id", "neighbor_id")
        .toDF("id_a", "id_b")
        .filter("id_a != id_b")
    )
    return symmetrize_pairs(pairs, "user_id", "neighbor_id").distinct()


def _breadth_first_search(
    edges: DataFrame,
    seeds: DataFrame,
    message: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Return ``user_id, hops, value`` for all users reachable from ``seeds`` (``user_id, value``).

    ``message`` is the value sent along each edge. ``agg_func`` selects one of the values that
    reach a user in the fewest hops.
    """
    edges = materialize(edges.select("user_id", "neighbor_id", "similarity"))
    sources = seeds.groupBy("user_id").agg(agg_func(col("value")).alias("value"))
    visited = sources.join(_nodes(edges).distinct(), "user_id", "left_semi").selectExpr(
        "user_id", "0 AS hops", "value", "true AS fresh"
    )
    existing_value = agg_func(expr("if(fresh, NULL, value)"))
    with CachedLookupJoin(edges, ["user_id"]) as outgoing:
        while True:
            visited = checkpoint(visited)
            frontier = visited.filter("fresh")
            if frontier.isEmpty():
                return visited.drop("fresh")
            messages = outgoing.join(frontier).select(
                "neighbor_id", expr("hops + 1"), message, "fresh"
            )
            visited = (
                visited.withColumn("fresh", lit(False))
                .union(messages)
                .groupBy("user_id")
                .agg(
                    expr("min(hops) AS hops"),
                    coalesce(existing_value, agg_func(col("value"))).alias("value"),
                    expr("bool_and(fresh) AS fresh"),
                )
            )


def lookalike_hops(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from a seed to each reachable user.

    ``strength`` is the maximum product of similarities over the shortest paths.
    """
    sources = seeds.select("user_id", lit(1.0).alias("value"))
    reachable = _breadth_first_search(edges, sources, expr("value * similarity"), F.max)
    return reachable.withColumnRenamed("value", "strength")


def nearest_segment(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find each reachable user's nearest segment from seeds ``name, user_id``, ties by name."""
    sources = seeds.selectExpr("user_id", "name AS value")
    reachable = _breadth_first_search(edges, sources, col("value"), F.min)
    return reachable.selectExpr("user_id", "value AS name", "hops")


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute personalized PageRank from the seeds over ``steps`` iterations.

    With probability ``damping``, the random walk follows an edge, weighted by similarity.
    Otherwise, and always at a dangling node, it restarts at a random seed. The result is empty if
    there are no seeds.
    """
    edges = materialize(edges.select("user_id", "neighbor_id", "similarity"))
    node_rows = (
        edges.selectExpr("user_id", "similarity", "false AS is_seed")
        .union(edges.selectExpr("neighbor_id", "0D", "false"))
        .union(seeds.selectExpr("user_id", "NULL", "true"))
    )
    nodes = checkpoint(
        node_rows.groupBy("user_id")
        .agg(expr("sum(similarity) AS out_weight"), expr("bool_or(is_seed) AS is_seed"))
        .filter("out_weight IS NOT NULL")
        .withColumn("inflow", lit(0.0))
    )
    n_seeds = nodes.filter("is_seed").count()
    if not n_seeds:
        return nodes.selectExpr("user_id", "is_seed", "inflow AS score").limit(0)

    def score(total_inflow: float) -> Column:
        """Add the restart mass to the inflow, split evenly across seeds so scores sum to 1."""
        return col("inflow") + when(
            col("is_seed"), (1 - total_inflow) / n_seeds
        ).otherwise(0)

    total_inflow = 0.0
    with CachedLookupJoin(edges, ["user_id"]) as outgoing:
        for _ in range(steps):
            rate = try_divide(damping * score(total_inflow), "out_weight")
            senders = nodes.select("user_id", rate.alias("rate")).filter("rate > 0")
            messages = outgoing.join(senders).selectExpr(
                "neighbor_id", "0D", "false", "rate * similarity"
            )
            nodes = checkpoint(
                nodes.withColumn("inflow", lit(0.0))
                .union(messages)
                .groupBy("user_id")
                .agg(
                    expr("max(out_weight) AS out_weight"),
                    expr("bool_or(is_seed) AS is_seed"),
                    expr("sum(inflow) AS inflow"),
                )
            )
            total_inflow = nodes.agg(F.sum("inflow")).first()[0]
    return nodes.select("user_id", "is_seed", score(total_inflow).alias("score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``user_id, component_id, size`` for each user connected to another user.

    ``component_id`` is the lowest user id in the component.

    Uses graph contraction: each user is labeled with a hash and takes the minimum label in its
    neighborhood, then users with the same label are merged. The graph shrinks geometrically, so
    even a long chain needs few levels. The 64-bit hash of a single bigint is collision-free, so
    disconnected users are never merged.
    """
    links = materialize(_undirected_edges(edges))
    levels: list[DataFrame] = []
    to_label = xxhash64
    while not levels or not links.isEmpty():
        min_label = least(to_label("user_id"), F.min(to_label("neighbor_id")))
        labels = materialize(links.groupBy("user_id").agg(min_label.alias("label")))
        contracted = (
            links.filter("user_id < neighbor_id")
            .join(labels, "user_id")
            .join(labels.toDF("neighbor_id", "neighbor_label"), "neighbor_id")
            .selectExpr("label AS user_id", "neighbor_label AS neighbor_id")
        )
        links = materialize(_undirected_edges(contracted))
        to_label = col
        levels.append(labels)

    # Propagate the final labels back to the users, starting from the most contracted level.
    resolved = levels.pop()
    for labels in reversed(levels):
        merged = labels.join(resolved.toDF("label", "merged_into"), "label", "left")
        resolved = merged.selectExpr("user_id", "nvl(merged_into, label) AS label")
    resolved = materialize(resolved)
    components = resolved.groupBy("label").agg(
        F.min("user_id").alias("component_id"), count("*").alias("size")
    )
    return lookup_join(resolved, components, ["label"], sizes="size").drop("label")


def core(edges: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the k-core for k = ``min_degree``, with each user's in-core and total degree.

    Repeatedly removes users below ``min_degree`` and decrements their neighbors' degrees, until
    every remaining user meets the minimum.
    """
    links = materialize(_undirected_edges(edges))
    users = links.groupBy("user_id").agg(
        count("*").alias("core_links"), count("*").alias("all_links")
    )
    below_min_degree = col("core_links") < min_degree
    with CachedLookupJoin(links, ["user_id"]) as outgoing:
        while True:
            users = checkpoint(users)
            to_remove = users.filter(below_min_degree).select("user_id")
            if to_remove.isEmpty():
                return users
            users = (
                users.filter(~below_min_degree)
                .union(
                    outgoing.join(to_remove).selectExpr("neighbor_id", "-1L", "NULL")
                )
                .groupBy("user_id")
                .agg(
                    expr("sum(core_links) AS core_links"),
                    expr("max(all_links) AS all_links"),
                )
                .filter("all_links IS NOT NULL")
            )


def detect_communities(edges: DataFrame) -> DataFrame:
    """Detect communities by label propagation and return ``user_id, links, community_id``.

    ``community_id`` is the lowest user id in the community.

    Each user adopts the most common label among their neighbors and themselves until modularity
    stops improving. Counting a user's own label keeps two users from swapping labels forever. Ties
    go to the label that originated from the highest-degree user, so communities converge around
    their centers in a few iterations. A hub whose degree exceeds the square root of the total
    degree connects unrelated communities, so its label loses every tie to keep it from spreading
    across the graph.
    """
    links = materialize(_undirected_edges(edges))
    degrees = checkpoint(links.groupBy("user_id").agg(count("*").alias("links")))
    deg_sum = degrees.agg(F.sum("links")).first()[0] or 1
    priority = f"if(links <= {math.isqrt(deg_sum)}, links, 0) AS standing"
    users = degrees.withColumn(
        "label", expr(f"struct({priority}, xxhash64(user_id) AS origin)")
    )
    best, best_modularity = users, -math.inf
    with CachedLookupJoin(links, ["user_id"]) as outgoing:
        while True:
            votes = outgoing.join(users.select("user_id", "label"))
            # Only a user's own vote has non-null ``links``, which identifies their current label.
            vote_results = checkpoint(
                users.union(votes.selectExpr("neighbor_id", "NULL", "label"))
                .groupBy("user_id", "label")
                .agg(expr("count(*) AS votes"), expr("max(links) AS links"))
                .groupBy("user_id")
                .agg(
                    expr("max((links, label, votes)) AS held"),
                    expr("max((votes, label)).label AS winner"),
                )
            )
            gain = expr(
                f"sum(held.votes - 1) / {deg_sum} - pow(sum(held.links) / {deg_sum}, 2)"
            )
            gains = vote_results.groupBy("held.label").agg(gain.alias("gain"))
            modularity = round(gains.agg(F.sum("gain")).first()[0] or 0.0, 9)
            if modularity <= best_modularity:
                break
            best, best_modularity = users, modularity
            users = vote_results.selectExpr("user_id", "held.links", "winner AS label")
    community_ids = best.groupBy("label").agg(F.min("user_id").alias("community_id"))
    return lookup_join(best, community_ids, ["label"]).select(
        "user_id", "links", "community_id"
    )
