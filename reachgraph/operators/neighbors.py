"""Conversion and validation for the two representations of the neighbor graph.

*Edges* are rows ``user_id, neighbor_id, similarity`` and are used for computation. *Adjacency
lists* are rows ``user_id, similars, stated_len`` and are the interchange format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    expr,
    greatest,
    least,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from reachgraph.functions.parsing import is_finite
from reachgraph.operators.lines import ParseResult
from reachgraph.operators.similarity import NEIGHBOR_THRESHOLD

# Similarities that differ by no more than this count as equal.
TOLERANCE = 1e-6


def _is_valid_edge(entry: Column) -> Column:
    return entry["neighbor_id"].isNotNull() & is_finite(entry["similarity"]).eqNullSafe(
        True
    )


def unpack_lists(lists: DataFrame) -> ParseResult:
    """Explode adjacency lists into edges with their ``position`` in the list.

    Entries without a neighbor or a finite score are rejected. Edges are not symmetrized or
    deduplicated.
    """
    entries = lists.select("user_id", posexplode("similars").alias("position", "entry"))
    is_valid = _is_valid_edge(col("entry"))
    columns = ("user_id", "position", "entry.neighbor_id", "entry.similarity")
    return ParseResult(
        entries.filter(is_valid).select(*columns),
        entries.filter(~is_valid).select(*columns),
    )


def neighbor_lists(edges: DataFrame) -> DataFrame:
    """Build one adjacency list per user, sorted by neighbor id.

    Lists are never truncated or split, so the job fails if one exceeds Spark's 2 GB value limit.
    """
    entries = sort_array(collect_list(struct("neighbor_id", "similarity")))
    # Repartition first to avoid a map-side partial aggregation, which cannot shrink lists.
    by_user = edges.repartition("user_id").groupBy("user_id")
    return by_user.agg(F.count("*").alias("stated_len"), entries.alias("similars"))


def filter_neighbors(
    edges: DataFrame, min_similarity: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Return the edges with similarity strictly above ``min_similarity``."""
    return edges.filter(col("similarity") > min_similarity)


def neighbor_summary(edges: DataFrame) -> DataFrame:
    """Return each user's neighbor count, comma-separated neighbor ids and mean similarity.

    Row size grows with the neighbor count. Jobs that only need the graph should use the edges.
    """
    ids = array_join(sort_array(collect_list("neighbor_id")).cast("array<string>"), ",")
    return edges.groupBy("user_id").agg(
        F.count("*").alias("len"),
        ids.alias("neighbor_ids"),
        avg("similarity").alias("mean_similarity"),
    )


def audit_lists(lists: DataFrame, threshold: float = NEIGHBOR_THRESHOLD) -> DataFrame:
    """Check each list's length and count invalid, self-loop, out-of-range and one-way entries."""
    # Group both directions of an edge under the same key to avoid a self-join.
    pairs = (
        unpack_lists(lists)
        .rows.filter("user_id != neighbor_id")
        .groupBy(least("user_id", "neighbor_id"), greatest("user_id", "neighbor_id"))
        .agg(
            F.min("user_id").alias("user_id"),
            expr("min(user_id) < max(user_id) AS both_ways"),
            F.count("*").alias("n"),
        )
    )
    one_way = (
        pairs.filter("NOT both_ways")
        .groupBy("user_id")
        .agg(F.sum("n").alias("one_way"))
    )

    def count(entries: Column | str) -> Column:
        return size(entries).cast("bigint")

    def is_out_of_range(edge: Column) -> Column:
        return (edge["similarity"] <= threshold) | (edge["similarity"] > 1 + TOLERANCE)

    list_stats = lists.withColumn("edges", F.filter("similars", _is_valid_edge)).select(
        "user_id",
        count("similars").alias("listed"),
        count("similars").eqNullSafe(col("stated_len")).alias("len_ok"),
        (count("similars") - count("edges")).alias("broken"),
        count(expr("filter(edges, edge -> edge.neighbor_id = user_id)")).alias(
            "self_links"
        ),
        count(F.filter("edges", is_out_of_range)).alias("out_of_range"),
    )
    return list_stats.join(one_way, "user_id", "left").fillna({"one_way": 0})


def diff_edges(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return each edge's old and new similarity, labeled added, removed, changed or same."""
    old = old_edges.selectExpr("user_id", "neighbor_id", "similarity AS old_similarity")
    new = new_edges.selectExpr("user_id", "neighbor_id", "similarity AS new_similarity")
    before = F.max("old_similarity")
    after = F.max("new_similarity")
    change = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(F.abs(after - before) > TOLERANCE, "changed")
        .otherwise("same")
    )
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy("user_id", "neighbor_id")
        .agg(
            before.alias("old_similarity"),
            after.alias("new_similarity"),
            change.alias("change"),
        )
    )
