"""Look-alike expansion: use the neighbor graph to find users similar to a segment.

The *seeds* of a segment are its members that are users. A candidate's ``score`` is the mean
similarity of its incoming edges from seeds, and ``n_seeds`` is the number of those edges.

A ``graph`` may be given as edges or as adjacency lists. Only the seeds' lists are exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
)

from reachgraph.functions.measures import in_test_fold
from reachgraph.functions.parsing import visitor_as_user
from reachgraph.operators.neighbors import filter_neighbors, unpack_lists
from reachgraph.operators.ranking import (
    Order,
    order_by_score_desc,
    top_n_per_group,
    with_rank,
)
from reachgraph.operators.segments import Segments, with_sizes
from reachgraph.operators.similarity import NEIGHBOR_THRESHOLD
from reachgraph.operators.skew import fanout_join, is_broadcastable, lookup_join
from reachgraph.workspace import run_concurrently, materialize

REACH_LEVELS = (0.5, 0.6, 0.7, 0.8, 0.9)


def to_seeds(members: DataFrame, id_col: str = "member_id") -> DataFrame:
    """Replace the visitor id in ``id_col`` with ``user_id``, dropping cookie-only visitors."""
    users = members.withColumn("user_id", visitor_as_user(col(id_col)))
    return users.filter("user_id IS NOT NULL").drop(id_col)


def segment_seeds(segments: Segments) -> DataFrame:
    """Return all seeds as ``name, user_id``, materialized so a small result can be broadcast."""
    return materialize(to_seeds(segments.members))


def _to_edges(graph: DataFrame) -> DataFrame:
    return unpack_lists(graph).rows if "similars" in graph.columns else graph


def edges_from(seeds: DataFrame, graph: DataFrame) -> DataFrame:
    """Return the outgoing edges of the seeds."""
    return _to_edges(
        graph.join(seeds.select("user_id").distinct(), "user_id", "left_semi")
    )


def seed_edges(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Join seeds to their outgoing edges, keeping other seed columns such as the segment."""
    return fanout_join(seeds, edges, ["user_id"])


def lookalike_scores(edges: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate seed edges into ``user_id, score, n_seeds`` for each candidate in each group."""
    return edges.groupBy(*group_cols, col("neighbor_id").alias("user_id")).agg(
        avg("similarity").alias("score"), count("*").alias("n_seeds")
    )


def _lookalike_order() -> Order:
    return order_by_score_desc("score", "user_id")


def rank_lookalikes(scores: DataFrame, *group_cols: str) -> DataFrame:
    """Add each candidate's ``rank`` within its group, by descending score."""
    ranked = with_rank(materialize(scores), group_cols, _lookalike_order())
    return ranked.withColumn("rank", col("rank").cast("int"))


def lookalike(
    edges: DataFrame,
    seeds: DataFrame,
    min_similarity: float = NEIGHBOR_THRESHOLD,
    exclude_seeds: bool = False,
) -> DataFrame:
    """Return ranked look-alikes for one set of ``user_id`` seeds. Duplicate seeds count once."""
    outgoing = filter_neighbors(edges, min_similarity).join(
        seeds, "user_id", "left_semi"
    )
    scores = lookalike_scores(outgoing)
    return rank_lookalikes(
        scores.join(seeds, "user_id", "left_anti") if exclude_seeds else scores
    )


def _get_requested_edges(
    requests: DataFrame, segments: Segments, graph: DataFrame
) -> DataFrame:
    """Return the seed edges above ``min_similarity`` for each request's segment ``name``."""
    seeds = materialize(fanout_join(to_seeds(segments.members), requests, ["name"]))
    if not is_broadcastable(graph):
        min_threshold = seeds.agg(F.min("min_similarity")).first()[0]
        graph = materialize(filter_neighbors(edges_from(seeds, graph), min_threshold))
    return seed_edges(seeds, _to_edges(graph)).filter("similarity > min_similarity")


def seed_neighbors(
    requests: DataFrame, segments: Segments, graph: DataFrame
) -> DataFrame:
    """Return the seed, neighbor and similarity of each edge behind a request's look-alikes."""
    return _get_requested_edges(requests, segments, graph).selectExpr(
        "request_id", "user_id AS seed_id", *_to_edges(graph).drop("user_id").columns
    )


def answer_lookalike_requests(
    requests: DataFrame, segments: Segments, graph: DataFrame
) -> DataFrame:
    """Return all ranked look-alikes for each request (``request_id, name, min_similarity``).

    Requests with the same ``name`` and ``min_similarity`` are scored and ranked once.
    """
    request_keys = ["name", "min_similarity"]
    edges = _get_requested_edges(
        requests.select(*request_keys).distinct(), segments, graph
    )
    ranked = rank_lookalikes(lookalike_scores(edges, *request_keys), *request_keys)
    results = fanout_join(ranked, requests, request_keys)
    return results.select("request_id", "user_id", "score", "n_seeds", "rank")


def unknown_requests(requests: DataFrame, segments: Segments) -> DataFrame:
    """Return requests whose segment is not in the catalog. Empty segments count as known."""
    return requests.join(segments.catalog, "name", "left_anti")


def _aggregate_seeds_and_candidates(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per segment and user, covering the seeds and their neighbors.

    Seeds are flagged in the same shuffle that scores the candidates, which avoids a join.
    """
    reached = seed_edges(seeds, edges).selectExpr(
        "name", "neighbor_id AS user_id", "similarity"
    )
    return (
        reached.unionByName(seeds, allowMissingColumns=True)
        .groupBy("name", "user_id")
        .agg(
            avg("similarity").alias("score"),
            F.max("similarity").alias("strongest"),
            count("similarity").alias("n_seeds"),
            bool_or(isnull("similarity")).alias("is_seed"),
        )
    )


def find_prospects(segments: Segments, edges: DataFrame, limit: int = 100) -> DataFrame:
    """Return each segment's top ``limit`` look-alikes, excluding existing members."""
    candidates = _aggregate_seeds_and_candidates(segment_seeds(segments), edges).filter(
        "NOT is_seed"
    )
    top = top_n_per_group(candidates, ["name"], _lookalike_order(), limit)
    return top.select("name", "rank", "user_id", "score", "n_seeds")


def extended_segments(segments: Segments, new_members: DataFrame) -> Segments:
    """Return the segments with ``new_members`` (``name, user_id``), such as prospects, added."""
    members = segments.members.union(
        new_members.select("name", col("user_id").cast("string"))
    )
    return Segments(with_sizes(segments.catalog.select("name"), members), members)


def reach_curve(
    segments: Segments, edges: DataFrame, thresholds: Sequence[float] = REACH_LEVELS
) -> DataFrame:
    """Count the total and new users reached for each segment and similarity threshold."""

    def make_point(threshold: float, reach: Column, new_reach: Column) -> Column:
        return struct(
            lit(float(threshold)).alias("min_similarity"),
            reach.alias("reach"),
            new_reach.alias("new_reach"),
        )

    def count_reach(threshold: float) -> Column:
        reached = col("strongest") > threshold
        return make_point(
            threshold, count_if(reached), count_if(reached & ~col("is_seed"))
        )

    users = _aggregate_seeds_and_candidates(
        segment_seeds(segments), filter_neighbors(edges, min(thresholds))
    )
    curves = users.groupBy("name").agg(
        array(*map(count_reach, thresholds)).alias("curve")
    )
    zero_curve = array(
        *(make_point(threshold, lit(0), lit(0)) for threshold in thresholds)
    )
    catalog = segments.catalog.join(curves, "name", "left")
    return catalog.select("name", inline(coalesce("curve", zero_curve)))


def backtest(
    segments: Segments, edges: DataFrame, known_users: DataFrame, folds: int = 5
) -> DataFrame:
    """Hold out one in ``folds`` of each segment's known users and measure recall from the rest."""
    known = materialize(
        to_seeds(segments.members).join(known_users, "user_id", "left_semi")
    )
    is_test = in_test_fold("user_id", folds=folds)
    reached = seed_edges(known.filter(~is_test), edges).select(
        "name", "neighbor_id", lit(False)
    )
    users = (
        known.select("name", "user_id", lit(True).alias("member"))
        .union(reached)
        .groupBy("name", "user_id")
        .agg(expr("bool_or(member) AS member"), expr("bool_or(NOT member) AS reached"))
    )
    is_seed = col("member") & ~is_test
    is_holdout = col("member") & is_test
    return (
        users.groupBy("name")
        .agg(
            count_if(is_seed).alias("seeds"),
            count_if(is_holdout).alias("hidden"),
            count_if(col("reached") & ~is_seed).alias("candidates"),
            count_if(col("reached") & is_holdout).alias("found"),
        )
        .filter("hidden > 0")
        .withColumn("recall", col("found") / col("hidden"))
    )


def click_lift(
    requests: DataFrame, segments: Segments, graph: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Compute the click rate and lift of each request's ``seeds`` and new ``lookalikes``.

    Lift is relative to the overall click rate. Requests with the same ``name`` and
    ``min_similarity`` are computed once. A request for an unknown segment returns no rows, and
    the rate is null for an audience without interactions.
    """
    keys = ["name", "min_similarity"]
    metrics = ["users", "shown_users", "n_interactions", "n_clicks"]
    by_user = interactions.groupBy("user_id").agg(
        expr("count(*) AS n_interactions"), expr("sum(rating) AS n_clicks")
    )
    activity, seeds, reached = run_concurrently(
        requests.sparkSession,
        lambda: materialize(by_user),
        lambda: segment_seeds(segments),
        lambda: _get_requested_edges(
            requests.select(*keys).distinct(), segments, graph
        ),
    )
    baseline = activity.selectExpr("sum(n_clicks) / sum(n_interactions)").first()[0]
    reached = reached.selectExpr(*keys, "neighbor_id AS user_id").distinct()
    new_users = materialize(reached.join(seeds, ["name", "user_id"], "left_anti"))
    valid_requests = lookup_join(requests, segments.catalog.select("name"), ["name"])

    def summarize(audience: str, users: DataFrame, by: list[str]) -> DataFrame:
        aggs = count("*"), count("n_clicks"), F.sum("n_interactions"), F.sum("n_clicks")
        totals = (
            lookup_join(users, activity, ["user_id"], "left").groupBy(*by).agg(*aggs)
        )
        results = lookup_join(
            valid_requests, totals.toDF(*by, *metrics), by, "left"
        ).fillna(0, metrics)
        return results.select("request_id", lit(audience).alias("audience"), *metrics)

    rate = try_divide("n_clicks", "n_interactions")
    audiences = summarize("seeds", seeds, ["name"]).union(
        summarize("lookalikes", new_users, keys)
    )
    return audiences.withColumns(
        {"click_rate": rate, "lift": try_divide(rate, lit(baseline))}
    )
