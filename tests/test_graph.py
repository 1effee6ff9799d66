"""Tests for graph algorithms on topologies that need many iterations or have a high-degree hub."""

import pytest

from reachgraph.operators import graph
from tests.support import assert_rows_equal


def make_edges_df(spark, edges):
    rows = [(a, b, 0.75) for a, b in edges]
    return spark.createDataFrame(
        rows, "user_id bigint, neighbor_id bigint, similarity double"
    )


def make_chain(start, stop):
    return [(node, node + 1) for node in range(start, stop - 1)]


def make_clique(start, stop):
    return [(a, b) for a in range(start, stop) for b in range(a + 1, stop)]


def test_connected_components_of_long_chain_and_star(spark):
    star = [(9000, leaf) for leaf in range(5000, 6000)]
    actual = graph.connected_components(
        make_edges_df(spark, make_chain(0, 2000) + star + [(-1, -1)])
    )
    expected = [(node, 0, 2000) for node in range(2000)]
    assert_rows_equal(
        actual, expected + [(node, 5000, 1001) for node in (*range(5000, 6000), 9000)]
    )


def test_hops_follow_directed_edges_without_depth_limit(spark):
    seeds = spark.createDataFrame([(2,), (99,)], ["user_id"])
    actual = graph.lookalike_hops(make_edges_df(spark, make_chain(0, 40)), seeds)
    assert_rows_equal(actual, [(2 + hops, hops, 0.75**hops) for hops in range(38)])


def test_k_core_prunes_until_convergence(spark):
    triangle_strip = (
        make_chain(10, 24)
        + [(node, node + 2) for node in range(10, 22)]
        + [(0, 10), (1, 10)]
    )
    actual = graph.core(make_edges_df(spark, make_clique(0, 4) + triangle_strip))
    assert_rows_equal(actual, [(0, 3, 4), (1, 3, 4), (2, 3, 3), (3, 3, 3)])


def test_pagerank_restarts_at_seeds_from_dangling_nodes(spark):
    seeds = spark.createDataFrame([(0,)], ["user_id"])
    scores = graph.personalized_pagerank(
        make_edges_df(spark, [(0, 1), (2, 0)]), seeds, steps=2
    )
    assert_rows_equal(
        scores,
        [(0, True, 0.85 + 0.15 * 0.15), (1, False, 0.15 * 0.85), (2, False, 0.0)],
    )


@pytest.mark.parametrize("bridge", [[], [(5, 10)]])
def test_detects_cliques_as_communities(spark, bridge):
    actual = graph.detect_communities(
        make_edges_df(spark, make_clique(0, 6) + make_clique(10, 16) + bridge)
    )
    expected = [(node, node // 10 * 10) for node in (*range(6), *range(10, 16))]
    assert_rows_equal(actual.select("user_id", "community_id"), expected)


def test_hub_node_does_not_merge_communities(spark):
    start_ids = range(0, 200, 10)
    edges = [edge for start in start_ids for edge in make_clique(start, start + 4)]
    users = sorted({user for edge in edges for user in edge})
    actual = graph.detect_communities(
        make_edges_df(spark, edges + [(999, user) for user in users])
    )
    members = actual.filter("user_id != 999").select("user_id", "community_id")
    assert_rows_equal(members, [(user, user // 10 * 10) for user in users])
