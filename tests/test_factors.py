import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from reachgraph.functions.kernels import Ridge
from reachgraph.operators import factor_search, factors, least_squares
from reachgraph.operators.factors import FactorModel
from reachgraph.workspace import materialize
from tests.support import assert_rows_equal

RANK = 3


def make_random_factors(count, seed):
    """Return random ``[bias, *features]`` rows with widely varying norms; the last two are equal."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(count, RANK + 1)) * rng.exponential(size=(count, 1))
    rows[-1] = rows[-2]
    return rows


USERS = make_random_factors(25, 1)
ITEMS = make_random_factors(60, 2)


@pytest.fixture(scope="module")
def model(spark):
    def make_factor_df(rows, id_column):
        records = [(index, row[0], row[1:]) for index, row in enumerate(rows.tolist())]
        return spark.createDataFrame(records, [id_column, "bias", "features"])

    return FactorModel(
        make_factor_df(USERS, "user_id"),
        make_factor_df(ITEMS, "item_id"),
        RANK,
        3.0,
        1.0,
        5.0,
    )


def score(user, item):
    return 3.0 + USERS[user, 0] + ITEMS[item, 0] + USERS[user, 1:] @ ITEMS[item, 1:]


@pytest.mark.parametrize(("block_items", "steps"), [(1000, 256), (4, 256), (4, 3)])
def test_best_items_equal_a_full_comparison(
    spark, model, monkeypatch, block_items, steps
):
    monkeypatch.setattr(factor_search, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(factor_search, "MAX_LENGTH_STEPS", steps)
    top_counts = {user: (1, 3, 10, 100)[user % 4] for user in range(len(USERS))}
    seen = [
        (u, i)
        for u in top_counts
        for i in range(len(ITEMS))
        if (u + i) % 5 == 0 or u == 0 and i > 1
    ]
    expected = []
    for user, count in top_counts.items():
        unseen = [item for item in range(len(ITEMS)) if (user, item) not in seen]
        top_items = sorted((-score(user, item), item) for item in unseen)[:count]
        expected += [
            (user, rank, item, -value)
            for rank, (value, item) in enumerate(top_items, 1)
        ]

    users = spark.createDataFrame(
        [*top_counts.items(), (999, 5)], "user_id bigint, top_count int"
    )
    actual = factor_search.get_top_items(
        model, users, spark.createDataFrame(seen, ["user_id", "item_id"])
    )
    assert_rows_equal(actual, expected)


def test_predictions_are_clipped_and_unknown_ids_fall_back_to_mean(spark, model):
    known_pairs = [(user, item) for user in range(10) for item in range(10)]
    pairs = spark.createDataFrame(
        [*known_pairs, (999, 0), (0, 999)], ["user_id", "item_id"]
    )
    expected = [(*pair, np.clip(score(*pair), 1, 5)) for pair in known_pairs]
    assert_rows_equal(
        factors.predict(model, pairs), [*expected, (999, 0, 3.0), (0, 999, 3.0)]
    )


def test_fold_in_solves_ridge_regression(spark, model):
    item_ratings = {3: 500.0, 8: 1.0, 20: 4.5, 21: 2.0, 40: 3.0}
    inputs = np.array([[1.0, *ITEMS[item, 1:]] for item in item_ratings])
    targets = np.array(
        [rating - 3.0 - ITEMS[item, 0] for item, rating in item_ratings.items()]
    )
    reg_per_rating = factors.RATING_REGULARIZATION * (5.0 - 1.0) / factors.RATING_SPAN
    penalty = np.diag(
        [factors.BIAS_DAMPING] + [reg_per_rating * len(item_ratings)] * RANK
    )
    expected = np.linalg.solve(inputs.T @ inputs + penalty, inputs.T @ targets)

    # Ratings outside the training range are not clipped, and unknown items are ignored.
    rows = [(77, item, rating) for item, rating in {**item_ratings, 999: 5.0}.items()]
    ratings = spark.createDataFrame(rows, ["user_id", "item_id", "rating"])
    (actual,) = factors.fold_in(model, ratings, "user_id").collect()
    assert [actual.bias, *actual.features] == pytest.approx(expected)


@pytest.fixture(scope="module")
def tastes(spark):
    return spark.range(3600).selectExpr(
        "id div 12 AS user_id",
        "id % 12 AS item_id",
        "if(user_id % 2 = item_id % 2, 5D, 1D) AS rating",
    )


def compute_score_matrix(model):
    users, items = (
        np.array([[row.bias, *row.features] for row in sorted(factor_df.collect())])
        for factor_df in (model.users, model.items)
    )
    return model.mean + users[:, :1] + items[:, 0] + users[:, 1:] @ items[:, 1:].T


def test_partial_aggregation_of_hot_items_does_not_change_model(tastes, monkeypatch):
    def train_and_score():
        rating_model = factors.train_on_ratings(tastes, rank=2, iterations=3)
        click_model = factors.train_on_clicks(
            tastes.filter("rating = 5"), rank=2, iterations=2
        )
        return np.array(
            [compute_score_matrix(rating_model), compute_score_matrix(click_model)]
        )

    baseline = train_and_score()
    monkeypatch.setattr(least_squares, "PART_CELLS", 20)
    assert train_and_score() == pytest.approx(baseline, abs=1e-9)
    assert baseline[0].ravel() == pytest.approx(
        [row.rating for row in tastes.collect()], abs=0.5
    )


def test_large_ratings_are_rescaled_and_not_clipped(tastes):
    scaled = tastes.withColumn("rating", tastes.rating * 1e6)
    scores = compute_score_matrix(
        factors.train_on_ratings(scaled, rank=2, iterations=3)
    )
    assert scores.ravel() == pytest.approx(
        [row.rating for row in scaled.collect()], abs=5e5
    )


def test_training_with_extreme_outlier_produces_finite_factors(spark):
    ratings = spark.range(120).selectExpr(
        "id div 6 AS user_id",
        "id % 6 AS item_id",
        "if(id = 7, 1e300, id % 5) AS rating",
    )
    model = factors.train_on_ratings(ratings)
    for row in model.users.collect() + model.items.collect():
        assert np.isfinite([row.bias, *row.features]).all()


@pytest.mark.parametrize("block_items", [1000, 25])
def test_chunked_blocks_return_same_top_items(spark, model, monkeypatch, block_items):
    monkeypatch.setattr(factor_search, "PART_ITEMS", 4)
    test_best_items_equal_a_full_comparison(spark, model, monkeypatch, block_items, 256)


def test_prunes_low_norm_item_blocks_for_low_norm_users_with_zero_bias(
    spark, monkeypatch
):
    monkeypatch.setattr(factor_search, "BLOCK_ITEMS", 1)
    users = spark.createDataFrame(
        [(1, [0.01], 0.0)], ["user_id", "features", "to_beat"]
    )
    top_scores = spark.createDataFrame(
        [(1, 1, 0.01)], ["user_id", "top_count", "score"]
    )
    items = spark.range(3).selectExpr(
        "id AS block", "0 AS slot", "if(id < 2, 1D, 0.5D) AS length"
    )
    candidates = factor_search._find_candidate_blocks(
        users, top_scores, items, 3, top_bias=0.0
    )
    assert_rows_equal(candidates.select("block"), [(1,)])


def test_features_are_shuffled_once_per_fit(tastes, capsys):
    als = least_squares.AlternatingLeastSquares(tastes, col("rating"))
    users = materialize(als.first_users(array(lit(1.0))))
    items = als.fit("item_id", users, Ridge(np.zeros((1, 1)), np.zeros((1, 1))))
    items.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_rows_equal(
        items.selectExpr("id", "solution[0]"), [(item, 3.0) for item in range(12)]
    )
