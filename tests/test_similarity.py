import pytest

from reachgraph.functions.measures import cosine, pearson
from reachgraph.operators import pairs, similarity
from reachgraph.operators.interactions import active_cells, to_cells
from reachgraph.operators.lookalike import lookalike
from reachgraph.operators.pairs import ITEMS, USERS, pair_sums
from reachgraph.workspace import materialize
from tests.support import assert_rows_equal, to_multiset, large_input_plans

# Users 1 and 3 have a cosine similarity of exactly 0.5. User 2 has zero variance, user 4 has no
# clicks, user 5 has too few rows, and user 6 has enough rows only because of a duplicate item.
RATINGS = {
    1: [(10, 1), (20, 1), (30, 0)],
    2: [(10, 1), (20, 1), (30, 1)],
    3: [(10, 1), (20, 0), (30, 1)],
    4: [(10, 0), (20, 0), (30, 0)],
    5: [(10, 1), (20, 1)],
    6: [(10, 1), (10, 0), (40, 1)],
}


@pytest.fixture(scope="module")
def interactions(spark):
    rows = [
        (user, *item_rating)
        for user, user_ratings in RATINGS.items()
        for item_rating in user_ratings
    ]
    return spark.createDataFrame(rows, ["user_id", "item_id", "rating"])


@pytest.fixture(scope="module")
def cells(interactions):
    return active_cells(interactions)


@pytest.fixture(scope="module")
def edges(cells):
    return materialize(similarity.build_neighbor_edges(cells))


def select_similarity_measures(sums_df):
    measures = cosine().alias("cosine"), pearson().alias("pearson")
    return sums_df.select("id_a", "id_b", "n", "dot", "sum_a", "sum_b", *measures)


def test_user_pairs(cells):
    expected = [
        (1, 2, 3, 2, 2, 3, 0.816497, 0.0),
        (1, 3, 3, 1, 2, 2, 0.5, -0.5),
        (1, 4, 3, 0, 2, 0, 0.0, 0.0),
        (1, 6, 2, 1, 2, 1, 0.707107, 0.0),
        (2, 3, 3, 2, 3, 2, 0.816497, 0.0),
        (2, 4, 3, 0, 3, 0, 0.0, 0.0),
        (2, 6, 2, 1, 2, 1, 0.707107, 0.0),
        (3, 4, 3, 0, 2, 0, 0.0, 0.0),
        (3, 6, 2, 1, 2, 1, 0.707107, 0.0),
        (4, 6, 2, 0, 0, 1, 0.0, 0.0),
    ]
    assert_rows_equal(select_similarity_measures(pair_sums(cells, USERS)), expected)


def test_item_pairs_include_inactive_users(interactions):
    expected = [
        (10, 20, 5, 3, 4, 3, 0.866025, 0.612372),
        (10, 30, 4, 2, 3, 2, 0.816497, 0.57735),
        (10, 40, 2, 1, 1, 2, 0.707107, 0.0),
        (20, 30, 4, 1, 2, 2, 0.5, 0.0),
    ]
    assert_rows_equal(
        select_similarity_measures(pair_sums(to_cells(interactions), ITEMS)), expected
    )


@pytest.mark.parametrize("threshold", [0.0, 0.5, 0.75])
def test_pruned_search_matches_exhaustive_search(cells, threshold):
    all_pairs = similarity.scored_pairs(cells, USERS, cosine()).collect()
    expected = [tuple(pair) for pair in all_pairs if pair.similarity > threshold]
    assert_rows_equal(similarity.find_similar_pairs(cells, threshold), expected)


@pytest.mark.parametrize("formula_keys", [1, 3, 16])
@pytest.mark.parametrize("axis", [USERS, ITEMS])
def test_count_pairs_matches_enumerated_pair_count(
    spark, monkeypatch, axis, formula_keys
):
    monkeypatch.setattr(pairs, "FORMULA_KEYS", formula_keys)
    df = spark.range(150).selectExpr(
        "pmod(hash(id), 50) AS user_id",
        "pmod(hash(-id), id % 30 + 1) AS item_id",
        "0 AS rating",
    )
    cells = to_cells(df)
    assert pairs.count_pairs(cells, axis) == pair_sums(cells, axis).count()


def test_negative_threshold_is_rejected(cells):
    with pytest.raises(ValueError):
        similarity.build_neighbor_edges(cells, -0.1)


def test_lookalike_averages_similarity_over_adjacent_seeds(spark, edges):
    seeds = spark.createDataFrame([(1,), (6,), (6,)], ["user_id"])
    expected = [
        (2, 0.761802, 2, 1),
        (1, 0.707107, 1, 2),
        (3, 0.707107, 1, 3),
        (6, 0.707107, 1, 4),
    ]
    assert_rows_equal(lookalike(edges, seeds), expected)
    assert_rows_equal(
        lookalike(edges, seeds, min_similarity=0.75), [(2, 0.816497, 1, 1)]
    )
    assert_rows_equal(
        lookalike(edges, seeds, exclude_seeds=True), [expected[0], (3, 0.707107, 1, 2)]
    )


def test_lookalike_without_seeds_returns_empty_df_with_schema(spark, edges):
    result = lookalike(edges, spark.createDataFrame([], "user_id bigint"))
    assert result.isEmpty() and result.columns == [
        "user_id",
        "score",
        "n_seeds",
        "rank",
    ]


def test_pairs_are_aggregated_in_bounded_partitions_without_being_shuffled(
    spark, monkeypatch, capsys
):
    df = spark.range(400).selectExpr(
        "id div 4 AS user_id",
        "pmod(hash(id), 7) AS item_id",
        "pmod(hash(-id), 2) AS rating",
    )
    cells = active_cells(df)
    expected = to_multiset(similarity.compute_pair_stats(cells, USERS))
    monkeypatch.setattr(pairs, "LIST_CELLS", 10)
    monkeypatch.setattr(pairs, "TASK_COMBINATIONS", 1000)
    with large_input_plans(spark):
        stats = similarity.compute_pair_stats(cells, USERS)
        stats.explain()
        plan = capsys.readouterr().out
        assert plan.index("Generate inline") < plan.index("Exchange")
        assert to_multiset(stats) == expected and stats.rdd.getNumPartitions() > 12


def test_sums_for_pairs_prunes_non_matching_cells_before_lookup(
    spark, large_plans, capsys
):
    df = spark.range(600).selectExpr(
        "id div 20 AS user_id",
        "pmod(hash(id), 200) AS item_id",
        "pmod(hash(-id), 2) AS rating",
    )
    cells = to_cells(df)
    all_pair_sums = materialize(pair_sums(cells, USERS))
    result = pairs.sums_for_pairs(all_pair_sums, cells, USERS)
    result.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert "shiftleft" in joins[1]
    assert to_multiset(result) == to_multiset(all_pair_sums)
