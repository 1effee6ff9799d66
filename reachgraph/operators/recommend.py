"""Item-based recommendations (Sarwar, Karypis, Konstan and Riedl, 2001).

A user's prediction for an item is the mean of their ratings of other items, each weighted by its
similarity to that item. ``ratings`` holds one ``user_id, item_id, rating`` row per cell, and
``edges`` the positive similarities ``item_id, other_id, similarity`` in both directions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, pmod, sequence, xxhash64

from reachgraph.functions.kernels import best_by_similarity, running_best
from reachgraph.functions.measures import in_test_fold
from reachgraph.operators.interactions import mean_ratings
from reachgraph.operators.ranking import (
    order_by_score_desc,
    get_max_value,
    top_n_per_group,
)
from reachgraph.operators.similarity import build_item_edges
from reachgraph.operators.skew import fanout_join, lookup_join, cogroup_tiles
from reachgraph.workspace import run_concurrently, materialize

# Target rating count and target maximum edge count for one tile of ``recommend_top_n``.
GROUP_RATINGS = 250_000
TILE_EDGES = 4_000_000
# Target number of top-N slots across a tile's users, held in memory along with their ratings.
GROUP_PLACES = 250_000
# Approximate number of a tile's edges passed to Python per batch.
PART_EDGES = 250_000


def _compute_predictions(
    targets: DataFrame, ratings: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute ``prediction, n_items`` for distinct ``user_id, item_id`` targets.

    Targets with no similar rated item are omitted. Each target is joined to its user's ratings
    first, then to individual similarities. Joining on the item first would fan a popular item out
    to nearly the whole catalog.
    """
    other_ratings = ratings.withColumnRenamed("item_id", "other_id")
    neighbors = fanout_join(targets, other_ratings, ["user_id"]).join(
        edges, ["item_id", "other_id"]
    )
    return neighbors.groupBy(*targets.columns).agg(
        expr("sum(similarity * rating) / sum(similarity) AS prediction"),
        count("*").alias("n_items"),
    )


def predict_ratings(
    requests: DataFrame, ratings: DataFrame, edges: DataFrame
) -> DataFrame:
    """Predict a rating for each request with an ``item_id``; null if no rated item is similar."""
    join_keys = ["user_id", "item_id"]
    item_requests = requests.filter("item_id IS NOT NULL")
    predictions = _compute_predictions(
        item_requests.select(*join_keys).distinct(), ratings, edges
    )
    results = lookup_join(item_requests, predictions, join_keys, "left")
    return results.select("request_id", *join_keys, "prediction", "n_items").fillna(
        {"n_items": 0}
    )


def holdout_error(cells: DataFrame, folds: int = 5) -> DataFrame:
    """Hold out one in ``folds`` cells and return one row of prediction counts, MAE and RMSE."""
    is_holdout = in_test_fold("user_id", "item_id", folds=folds)
    train = cells.filter(~is_holdout)
    test = mean_ratings(cells.filter(is_holdout)).withColumnRenamed("rating", "actual")
    errors = _compute_predictions(
        test, mean_ratings(train), build_item_edges(train)
    ).selectExpr("prediction - actual AS error")
    return errors.unionByName(
        test.select("actual"), allowMissingColumns=True
    ).selectExpr(
        "count(actual) AS cases",
        "count(error) AS predicted",
        "avg(abs(error)) AS mae",
        "sqrt(avg(error * error)) AS rmse",
    )


def max_top_count_per_user(requests: DataFrame) -> DataFrame:
    """Return ``user_id, top_count`` with the largest positive count requested for each user."""
    top_n_requests = requests.filter("top_count > 0")
    return top_n_requests.groupBy("user_id").agg(F.max("top_count").alias("top_count"))


def answer_recommendation_requests(requests: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the first ``top_count`` of the user's ranked recommendations for each request."""
    top_n_requests = requests.filter("top_count > 0").select(
        "request_id", "user_id", "top_count"
    )
    results = fanout_join(top_n_requests, materialize(ranked), ["user_id"])
    return results.filter("rank <= top_count").select("request_id", *ranked.columns)


def recommend_top_n(
    users: DataFrame, ratings: DataFrame, edges: DataFrame, above: float = float("-inf")
) -> DataFrame:
    """For each ``user_id, top_count``, return the top unrated items scoring more than ``above``.

    One popular item makes nearly the whole catalog a candidate for all who rated it, so ratings
    and edges are not joined row by row. Users are hashed into groups and candidates into blocks.
    Each tile receives its group's ratings and one copy of the edges from those items into its
    block, and returns only each user's top items. Edges are read in batches, each containing all
    the edges for a subset of the candidates. Every candidate is scored.
    """
    spark = ratings.sparkSession
    user_ratings, edges = run_concurrently(
        spark,
        lambda: materialize(lookup_join(ratings, users, ["user_id"])),
        lambda: materialize(edges),
    )
    (n_edges, n_candidates), (n_ratings, max_top_count) = run_concurrently(
        spark,
        edges.selectExpr("count(*)", "approx_count_distinct(other_id)").first,
        user_ratings.selectExpr("count(*)", "nvl(max(top_count), 0)").first,
    )
    top_counts = user_ratings.select("user_id", "top_count").distinct()
    (n_slots,) = top_counts.selectExpr(
        f"nvl(sum(least(top_count, {n_candidates})), 0)"
    ).first()
    # Groups replicate edges and blocks replicate ratings, so split a small job on its larger input.
    cores = spark.sparkContext.defaultParallelism
    min_groups = max(n_ratings // GROUP_RATINGS, n_slots // GROUP_PLACES) + 1
    n_groups = max(min_groups, cores if n_ratings > n_edges else 1)
    user_ratings = user_ratings.withColumn(
        "group", pmod(F.hash("user_id"), lit(n_groups))
    )
    group_items = user_ratings.select("group", "item_id").distinct()
    if n_edges > TILE_EDGES:
        edge_counts = group_items.join(
            edges.groupBy("item_id").count(), "item_id"
        ).groupBy("group")
        n_edges = get_max_value(edge_counts.agg(F.sum("count").alias("edges")), "edges")
    n_blocks = max(n_edges // TILE_EDGES + 1, cores // n_groups)
    n_batches = n_edges // n_blocks // PART_EDGES + 1

    edges = edges.withColumn("block", pmod(F.hash("other_id"), lit(n_blocks)))
    scores = cogroup_tiles(
        user_ratings.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1)))),
        fanout_join(edges, group_items, ["item_id"]),
        n_groups,
        n_blocks,
        pmod(xxhash64("other_id"), lit(n_batches)),
        partial(
            running_best, search=partial(best_by_similarity, above=above), rounded=True
        ),
        "user_id bigint, top_count int, item_id bigint, score double",
    )
    top = top_n_per_group(
        scores, ["user_id"], order_by_score_desc("score", "item_id"), max_top_count
    )
    return top.filter("rank <= top_count").selectExpr(
        "user_id", "rank", "item_id", "score AS prediction"
    )
