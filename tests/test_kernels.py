"""Compare vectorized kernels with a brute-force reference, using small batches of users."""

import random
from collections import defaultdict

import pandas as pd
import pytest

from reachgraph.functions import kernels


def brute_force_recommendations(ratings, edges, above):
    expected = {}
    for user, user_rows in ratings.groupby("user_id"):
        item_ratings, contributions = dict(
            zip(user_rows["item_id"], user_rows["rating"])
        ), defaultdict(list)
        for item, neighbor, similarity in edges.itertuples(index=False):
            if item in item_ratings and neighbor not in item_ratings:
                contributions[neighbor].append((similarity, item_ratings[item]))
        scores = {
            item: sum(weight * rating for weight, rating in pairs)
            / sum(w for w, _ in pairs)
            for item, pairs in contributions.items()
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[
            : user_rows["top_count"].max()
        ]
        expected |= {
            (user, item): scores[item] for item in top_items if scores[item] > above
        }
    return expected


@pytest.mark.parametrize("seed", range(40))
def test_best_by_similarity(monkeypatch, seed):
    rng = random.Random(seed)
    monkeypatch.setattr(kernels, "_BATCH_USERS", rng.choice([1, 3, 128]))
    monkeypatch.setattr(kernels, "_BATCH_EDGES", rng.choice([1, 20, 10_000]))
    monkeypatch.setattr(kernels, "_BATCH_SLOTS", rng.choice([1, 50, 10_000]))
    grid = [(a, b) for a in range(-3, 12) for b in range(-3, 12)]
    # Multiples of 0.5 and 0.25 sum exactly in floating point, so rounding cannot affect ties.
    ratings = pd.DataFrame(
        [
            (*cell, rng.randint(-2, 4) / 2, cell[0] % 4 + 1)
            for cell in rng.sample(grid, 50)
        ],
        columns=["user_id", "item_id", "rating", "top_count"],
    )
    edges = pd.DataFrame(
        [
            (*pair, rng.randint(1, 4) / 4)
            for pair in rng.sample(grid, rng.choice([1, 15, 150]))
        ],
        columns=["item_id", "other_id", "similarity"],
    )
    threshold = rng.choice([float("-inf"), 0.0, 9.0])

    actual = kernels.best_by_similarity(ratings, edges, threshold)
    scores = actual.set_index(["user_id", "item_id"], verify_integrity=True)[
        "score"
    ].to_dict()
    assert scores == brute_force_recommendations(ratings, edges, threshold)
