"""Tests that item-based recommendations stay complete when tiles are chunked to limit memory."""

from pyspark.sql.functions import lit

from reachgraph.functions.kernels import best_by_similarity
from reachgraph.operators import recommend
from tests.support import to_multiset


def lists(spark, n_users, top_count):
    ratings = spark.range(n_users * 2).selectExpr(
        "id div 2 AS user_id", "id * 7 % 60 AS item_id", "double(id % 5) AS rating"
    )
    edges = spark.range(3600).selectExpr(
        "id div 60 AS item_id",
        "id % 60 AS other_id",
        "(pmod(hash(id), 4) + 1) / 4 AS similarity",
    )
    users = spark.range(n_users).toDF("user_id").withColumn("top_count", lit(top_count))
    return to_multiset(recommend.recommend_top_n(users, ratings, edges))


def test_tile_edges_are_read_in_chunks(spark, monkeypatch):
    def search_with_edge_limit(ratings, edges, above):
        if len(edges) > 300:
            raise MemoryError(f"{len(edges)} edges at once")
        return best_by_similarity(ratings, edges, above)

    baseline = lists(spark, 20, 5)
    monkeypatch.setattr(recommend, "PART_EDGES", 30)
    monkeypatch.setattr(recommend, "best_by_similarity", search_with_edge_limit)
    assert len(baseline) == 100 and lists(spark, 20, 5) == baseline


def test_users_with_few_ratings_are_batched_by_output_size(spark, monkeypatch):
    def search_with_user_limit(ratings, edges, above):
        if ratings["user_id"].nunique() > 50:
            raise MemoryError("too many lists at once")
        return best_by_similarity(ratings, edges, above)

    baseline = lists(spark, 200, 10)
    monkeypatch.setattr(recommend, "GROUP_PLACES", 200)
    monkeypatch.setattr(recommend, "best_by_similarity", search_with_user_limit)
    assert len(baseline) == 2000 and lists(spark, 200, 10) == baseline
