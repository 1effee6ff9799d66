"""Tests that pruned top-N results match those computed from all pairs."""

import random

import pytest
from pyspark.sql.functions import desc

from reachgraph.functions.measures import cosine, pearson
from reachgraph.operators import best_pairs, crowds, pairs
from reachgraph.operators.interactions import active_cells, to_cells
from reachgraph.operators.pairs import ITEMS, USERS, symmetrize_pairs
from reachgraph.operators.ranking import order_by_score_desc, top_n_per_group
from reachgraph.operators.similarity import scored_pairs
from reachgraph.plans import user_model
from reachgraph.sources.store import Store
from tests.support import assert_tables_equal


def assert_dataframes_equal(actual, expected):
    assert_tables_equal(actual.toArrow(), expected.select(*actual.columns).toArrow())


@pytest.fixture(scope="module")
def interactions(spark):
    """Skewed interactions: all users see publishers 0 and 1, and a bot (-1) sees all publishers."""
    rng = random.Random(3)
    cells = [
        (user, item)
        for user in range(150)
        for item in (0, 1, *rng.sample(range(2, 60), 2))
    ]
    cells += [(-1, item) for item in range(70)]
    rows = [
        (*cell, rng.randint(0, 1))
        for cell in cells
        for _ in range(rng.choice([1, 1, 2, 4]))
    ]
    return spark.createDataFrame(rows, ["user_id", "item_id", "rating"])


def compute_all_edges(cells):
    neighbors = scored_pairs(cells, USERS, cosine()).filter("similarity > 0.5")
    return symmetrize_pairs(neighbors, "user_id", "neighbor_id")


def make_mixed_click_users(spark, n_users):
    """Generate three impressions per user on a single publisher, with one to three clicks."""
    return spark.range(3 * n_users).selectExpr(
        "id div 3 AS user_id", "7L AS item_id", "int(id % 3 <= user_id % 3) AS rating"
    )


@pytest.fixture
def formed_pairs(monkeypatch):
    """Record the output row count of each fan-out join that pairs cells."""
    counts, original_join = [], pairs.fanout_join

    def counting_join(*args, **kwargs):
        counts.append((joined := original_join(*args, **kwargs)).count())
        return joined

    for module in (pairs, crowds):
        monkeypatch.setattr(module, "fanout_join", counting_join)
    return counts


@pytest.mark.parametrize(("clickers", "limit"), [(2, 3), (30, 3), (30, 40), (1000, 3)])
def test_top_neighbors(interactions, monkeypatch, clickers, limit):
    monkeypatch.setattr(crowds, "CROWD_CLICKERS", clickers)
    cells = active_cells(interactions)
    order = order_by_score_desc("similarity", "neighbor_id")
    expected = top_n_per_group(compute_all_edges(cells), ["user_id"], order, limit)
    assert_dataframes_equal(crowds.top_neighbors(cells, limit), expected)


def test_top_neighbors_avoids_quadratic_join_on_hot_item(spark, formed_pairs):
    actual = crowds.top_neighbors(
        active_cells(make_mixed_click_users(spark, 100_000)), limit=2
    )
    assert actual.count() == 200_000
    assert actual.filter("user_id > 5 AND neighbor_id != 3 * rank - 1").isEmpty()
    assert sum(formed_pairs) < 20 * 100_000


@pytest.mark.parametrize("clickers", [2, 30])
def test_shared_neighbor_lists_match_all_pairs_result(
    interactions, monkeypatch, clickers
):
    monkeypatch.setattr(crowds, "CROWD_CLICKERS", clickers)
    cells = active_cells(interactions)
    actual = crowds.neighbor_ids(cells).selectExpr(
        "user_id", "explode(neighbor_ids) AS neighbor_id"
    )
    assert_dataframes_equal(actual, compute_all_edges(cells))


def test_shared_lists_and_small_merges_join_fewer_pairs_than_full_build(
    spark, tmp_path, formed_pairs
):
    def count_joined_pairs(job):
        formed_pairs.clear()
        job()
        return sum(formed_pairs)

    log = make_mixed_click_users(spark, 400)
    store = Store(spark, str(tmp_path))
    build_count = count_joined_pairs(
        lambda: user_model.merge_similarity_model(store, log, "first")
    )
    batch = spark.range(10).selectExpr(
        "id AS user_id", "id + 8 AS item_id", "1 AS rating"
    )
    merge_count = count_joined_pairs(
        lambda: user_model.merge_similarity_model(store, batch, "second")
    )
    assert merge_count < build_count / 50
    assert (
        count_joined_pairs(lambda: crowds.neighbor_ids(active_cells(log)))
        < build_count / 50
    )


def test_top_pairs_and_similar_items_with_bot_user(interactions, monkeypatch):
    monkeypatch.setattr(best_pairs, "WIDE_USER_ITEMS", 10)
    cells = to_cells(interactions)
    all_pairs = scored_pairs(cells, ITEMS, pearson())
    for limit in (20, 900):
        expected = top_n_per_group(
            all_pairs, [], order_by_score_desc("similarity", "id_a", "id_b"), limit
        )
        assert_dataframes_equal(best_pairs.top_item_pairs(cells, limit), expected)
    edges = symmetrize_pairs(all_pairs.filter("similarity > 0"), "item_id", "other_id")
    order = order_by_score_desc("similarity", desc("n"), "other_id")
    assert_dataframes_equal(
        best_pairs.similar_items(cells), top_n_per_group(edges, ["item_id"], order, 10)
    )
