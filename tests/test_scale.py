"""Tests for skew handling and the query plan properties required for large inputs."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number, size, spark_partition_id

from reachgraph.operators import skew
from reachgraph.operators.audiences import section_audiences
from reachgraph.operators.lists import with_group_size
from reachgraph.operators.lookalike import edges_from
from reachgraph.operators.neighbors import neighbor_lists
from reachgraph.operators.ranking import top_n_per_group, with_rank
from reachgraph.operators.segments import segment_summary
from reachgraph.queries import audiences, impressions, inputs, similarity
from reachgraph.workspace import materialize
from tests.support import to_multiset, get_data_folder


def make_skewed_df(spark, num_rows):
    """Return ``id, key`` rows where a third have key 0 and some have a null key."""
    return spark.range(num_rows, numPartitions=32).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id div 4), 5) AS key"
    )


def max_partition_share(df):
    counts = to_multiset(df.select(spark_partition_id())).values()
    return max(counts) / sum(counts)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def separate_tasks(spark, large_plans):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, large_plans, how):
    df = make_skewed_df(spark, 300)
    lookup_df = spark.range(0, 60, 2).selectExpr("id AS key", "id * 10 AS value")
    assert to_multiset(skew.lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_identical_rows_across_partitions(
    spark, separate_tasks
):
    df = make_skewed_df(spark, 30_000).select("key")
    assert max_partition_share(df.join(df.groupBy("key").count(), "key")) > 0.33
    assert max_partition_share(with_group_size(df, ["key"], "size")) < 0.25


def test_fanout_join_distributes_hot_key_and_matches_plain_join(spark, separate_tasks):
    left = make_skewed_df(spark, 600)
    right = make_skewed_df(spark, 450).withColumnRenamed("id", "other")
    joined = skew.fanout_join(left, right, ["key"])
    assert to_multiset(joined) == to_multiset(left.join(right, "key"))
    assert max_partition_share(left.join(right, "key")) > 0.9
    assert max_partition_share(joined) < 0.3


@pytest.mark.parametrize("small_side", ["left", "right"])
def test_fanout_join_shuffles_only_matching_rows_of_large_side(
    spark, capsys, small_side
):
    large_df = spark.range(3_000_000).selectExpr("id % 1000000 AS key", "id AS far")
    small_df = make_skewed_df(spark, 30)
    left, right = (small_df, large_df) if small_side == "left" else (large_df, small_df)
    joined = skew.fanout_join(left, right, ["key"])
    plan = get_query_plan(joined, capsys)
    assert "LeftSemi" in plan[plan.index("Exchange RoundRobin") :]
    assert to_multiset(joined) == to_multiset(left.join(right, "key"))


def test_is_broadcastable_respects_size_limit(spark):
    assert skew.is_broadcastable(materialize(spark.range(1000)))
    assert not skew.is_broadcastable(spark.range(10**9))


def test_cached_lookup_join_does_not_reshuffle_large_side(spark, large_plans, capsys):
    df = materialize(make_skewed_df(spark, 300))
    lookup_df = spark.range(40).toDF("key")
    with skew.CachedLookupJoin(df, ["key"]) as cached_join:
        assert to_multiset(cached_join.join(lookup_df)) == to_multiset(
            df.join(lookup_df, "key")
        )
        plan = get_query_plan(cached_join.join(lookup_df), capsys)
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


@pytest.mark.parametrize("group", [[], ["key"]])
def test_skewed_group_ranks_match_window_row_number(spark, separate_tasks, group):
    df = make_skewed_df(spark, 3000).withColumn("score", col("id") % 7)
    order = [desc("score"), "id"]
    window = Window.partitionBy(*group).orderBy(*order)
    expected = df.withColumn("rank", row_number().over(window))
    assert to_multiset(with_rank(df, group, order)) == to_multiset(expected)
    for limit in (0, 2, 1500):
        assert to_multiset(top_n_per_group(df, group, order, limit)) == to_multiset(
            expected.where(f"rank <= {limit}")
        )


def test_top_n_applies_group_limit_before_shuffle(spark, capsys):
    plan = get_query_plan(
        top_n_per_group(make_skewed_df(spark, 100), ["key"], ["id"], 5), capsys
    )
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_list_with_over_a_million_elements_stays_in_one_row(spark):
    ids = spark.range(1_000_001)
    members = ids.selectExpr(
        "1 AS request_id", "'a' AS name", "id AS visitor_id", "1 AS size"
    )
    assert to_multiset(segment_summary(members).select(size("IDs"))) == {
        (1_000_001,): 1
    }
    lists = neighbor_lists(
        ids.selectExpr("1 AS user_id", "id AS neighbor_id", "1D AS similarity")
    )
    assert to_multiset(lists.select("stated_len", size("similars"))) == {
        (1_000_001, 1_000_001): 1
    }


def test_only_seed_neighbor_lists_are_exploded(spark, large_plans, capsys):
    lists = inputs.read_neighbor_lists(spark, get_data_folder("sf0.001"))
    plan = get_query_plan(edges_from(spark.range(100).toDF("user_id"), lists), capsys)
    assert plan.index("Generate") < plan.index("LeftSemi")


def test_aqe_splits_skewed_joins_of_materialized_tables(spark, separate_tasks):
    """Cover the join pattern used by ``connected_components`` and ``set_overlap``."""
    conf_overrides = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    df = materialize(make_skewed_df(spark, 300_000))
    labels = materialize(spark.range(300_000))
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        joined = df.join(labels, "id").join(labels.toDF("key"), "key")
        by_task = materialize(joined.withColumn("task", spark_partition_id())).groupBy(
            "task"
        )
        assert by_task.count().where("count > 30000").isEmpty()
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def test_scans_prune_columns_and_push_down_filters(spark, capsys):
    folder = get_data_folder("sf0.001")
    frequency_plan = get_query_plan(audiences.visit_frequency(spark, folder), capsys)
    assert "ReadSchema: struct<visitor_id:string,url:string>" in frequency_plan
    active_users_plan = get_query_plan(impressions.active_users(spark, folder), capsys)
    assert (
        "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id)]" in active_users_plan
    )


def test_pairs_are_scored_in_the_jvm(spark, capsys):
    plan = get_query_plan(
        similarity.user_pearson(spark, get_data_folder("sf0.001")), capsys
    )
    assert not any(
        slow_op in plan for slow_op in ("Python", "Pandas", "NestedLoop", "Cartesian")
    )


def test_section_audiences_deduplicates_visitors_in_bounded_partitions(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("reachgraph.operators.audiences.TASK_PAGEVIEWS", 2)
    rows = [("a", str(n % 10), str(n % 2), "x") for n in range(400)]
    pageviews = spark.createDataFrame(rows, ["host", "visitor_id", "path1", "path2"])
    sections = section_audiences(pageviews)
    plan = get_query_plan(sections, capsys)
    assert "201), REPARTITION_BY_NUM" in plan and plan.count("Exchange") == 2
    section_keys = [(1, "a", path1, None) for path1 in "01"] + [
        (2, "a", path1, "x") for path1 in "01"
    ]
    expected = [
        (0, "a", None, None, 400, 10),
        *((*key, 200, 5) for key in section_keys),
    ]
    assert to_multiset(sections) == dict.fromkeys(expected, 1)
