"""Tests that browsing models use every host and are independent of partitioning."""

from pyspark.sql.functions import lit

from reachgraph.operators import browsing
from reachgraph.operators.ranking import with_rank
from tests.support import to_multiset


def test_clustering_uses_hosts_beyond_top_1000(spark):
    # All 40 visitors share 1,100 hosts, and each half visits another 30 unique to that half.
    visits = spark.range(40 * 1130).selectExpr(
        "string(id % 40) AS visitor_id",
        "id div 40 || if(id div 40 < 1100, '', '-' || id % 2) AS host",
    )
    actual = browsing.visitor_clusters(visits).selectExpr(
        "int(visitor_id) % 2", "cluster"
    )
    groups, clusters = zip(*actual.distinct().collect())
    assert sorted(groups) == [0, 1] and len(set(clusters)) == 2


def test_empty_input_returns_no_clusters(spark):
    visits = spark.range(0).selectExpr("string(id) AS visitor_id", "string(id) AS host")
    assert browsing.visitor_clusters(visits).isEmpty()


def test_high_cardinality_hosts_have_no_feature_collisions(spark):
    # Both visitors of each even-numbered host are members, so no two hosts may share a weight.
    visitors = spark.range(140_000).selectExpr(
        "string(id) AS visitor_id", "id div 2 AS number"
    )
    members = visitors.filter("number % 2 = 0").select(
        "visitor_id", lit("target").alias("host")
    )
    visits = members.union(visitors.selectExpr("visitor_id", "string(number)"))
    scores = browsing.learned_lookalike(visits, "target", lit(False))
    assert scores.filter("is_member != (score > 0.5)").isEmpty()


def test_neighbors_are_independent_of_partitioning(spark, large_plans, monkeypatch):
    visits = spark.range(1500).selectExpr(
        "string(id div 5) AS visitor_id", "hash(id) % 6 AS host"
    )
    results = []
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions, run_length in ((1, 4096), (4, 50), (32, 3)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            monkeypatch.setattr(browsing, "RUN_LENGTH", run_length)
            results.append(to_multiset(browsing.browsing_neighbors(visits.distinct())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert results[0] and results[0] == results[1] == results[2]


def test_reranks_only_batch_boundaries_without_losing_neighbors(spark, monkeypatch):
    def counting_rank(df, *args):
        ranked_counts.append(df.count())
        return with_rank(df, *args)

    visits = spark.range(2500).selectExpr(
        "string(id div 5) AS visitor_id", "hash(id) % 9 AS host"
    )
    ranked_counts, results = [], []
    monkeypatch.setattr(browsing, "with_rank", counting_rank)
    monkeypatch.setattr(browsing, "task_count", lambda df: 4)
    try:
        for batch_size in (10_000, 11, 1):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
            neighbors = browsing.browsing_neighbors(
                visits.distinct(), orderings=2, tolerance=1.0
            )
            results.append(to_multiset(neighbors))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert ranked_counts[0] <= 32 and ranked_counts[2] > 900
    assert results[0] == results[1] == results[2]
