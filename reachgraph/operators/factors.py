"""Matrix factorization: ``mean + user bias + item bias + dot(user features, item features)``.

Features are learned by alternating least squares (ALS). Spark's built-in ALS solves each item in a
single task, which a skewed publisher with a third of all cells would overload, so each step is
implemented here as an aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    expr,
    forall,
    greatest,
    least,
    lit,
    nanvl,
    struct,
    transform,
)

from reachgraph.functions.kernels import Ridge, outer_products
from reachgraph.functions.parsing import is_finite
from reachgraph.operators.least_squares import AlternatingLeastSquares, fit_regressions
from reachgraph.operators.skew import lookup_join
from reachgraph.workspace import ScratchScope, materialize

# Shrinks each bias toward zero, as if there were this many additional average ratings.
BIAS_DAMPING = 2.0
RATING_REGULARIZATION = 0.1
# The rating range that the regularization is tuned for. Other ranges are rescaled for training.
RATING_SPAN = 4.5


@dataclass(frozen=True)
class FactorModel:
    """A trained model. ``users`` and ``items`` hold an id, ``bias`` and ``rank`` ``features``.

    ``mean``, ``lowest`` and ``highest`` describe the training ratings; None if there were none.
    """

    users: DataFrame
    items: DataFrame
    rank: int
    mean: float | None
    lowest: float | None = None
    highest: float | None = None


def _rating_scale(min_rating: float | None, max_rating: float | None) -> float:
    """Return the divisor that normalizes ratings. Features are scaled back by its square root."""
    return (
        1.0
        if min_rating == max_rating
        else max_rating / RATING_SPAN - min_rating / RATING_SPAN
    )


def _scale_features(features: Column | str, multiplier: float) -> Column:
    return transform(features, lambda feature: feature * multiplier)


def train_on_ratings(
    ratings: DataFrame,
    rank: int = 8,
    iterations: int = 5,
    regularization: float = RATING_REGULARIZATION,
) -> FactorModel:
    """Fit biases, then ALS on the residuals, from one ``user_id, item_id, rating`` row per cell."""
    mean, min_rating, max_rating = ratings.selectExpr(
        "avg(rating)", "min(rating)", "max(rating)"
    ).first()
    scale = _rating_scale(min_rating, max_rating)
    biases = {}
    residuals = ratings.withColumn(
        "rating", col("rating") / scale - (mean or 0.0) / scale
    )
    for id_col in ("item_id", "user_id"):
        bias = F.sum("rating") / (count("*") + BIAS_DAMPING)
        biases[id_col] = materialize(residuals.groupBy(id_col).agg(bias.alias("bias")))
        residuals = lookup_join(residuals, biases[id_col], [id_col])
        residuals = materialize(
            residuals.selectExpr("user_id", "item_id", "rating - bias AS rating")
        )
    ridge = Ridge(np.zeros((rank, rank)), regularization * np.eye(rank))
    factors = _fit_als(residuals, col("rating"), rank, iterations, lambda _: ridge)
    users, items = (
        features.join(biases[id_col], id_col).select(
            id_col,
            (col("bias") * scale).alias("bias"),
            _scale_features("features", math.sqrt(scale)).alias("features"),
        )
        for id_col, features in zip(("user_id", "item_id"), factors)
    )
    return FactorModel(users, items, rank, mean, min_rating, max_rating)


def train_on_clicks(
    clicks: DataFrame,
    rank: int = 32,
    iterations: int = 8,
    regularization: float = 1.0,
    confidence: float = 40.0,
) -> FactorModel:
    """Fit implicit-feedback ALS (Hu, Koren and Volinsky, 2008) to distinct clicked cells."""

    def build_ridge(fixed_factors: DataFrame) -> Ridge:
        """Build the penalty. All entities share one Gram matrix of all factors, clicked or not."""
        terms = fixed_factors.select("features").mapInPandas(
            outer_products, "term int, value double"
        )
        gram_matrix = np.zeros(rank * rank)
        for term, value in terms.groupBy("term").sum("value").collect():
            gram_matrix[term] = value
        return Ridge(
            gram_matrix.reshape(rank, rank), regularization * np.eye(rank), confidence
        )

    target = lit((1 + confidence) / confidence)
    factors = _fit_als(
        clicks.select("user_id", "item_id"), target, rank, iterations, build_ridge
    )
    users, items = (
        df.select(df[0], lit(0.0).alias("bias"), "features") for df in factors
    )
    return FactorModel(users, items, rank, mean=0.0)


def _fit_als(
    cells: DataFrame,
    target: Column,
    rank: int,
    iterations: int,
    build_ridge: Callable[[DataFrame], Ridge],
) -> tuple[DataFrame, DataFrame]:
    """Fit the user and item ``features``, initializing each user from a hash of their id.

    Only item factors are materialized in each iteration. User factors are cached, and are
    recomputed from the latest item factors if the cache is lost.
    """
    init_sql = f"transform(sequence(1, {rank}), n -> hash(id, n) / pow(2, 31) * sqrt(3 / {rank}))"

    def select_features(solutions: DataFrame, id_col: str) -> DataFrame:
        return solutions.where("is_first").selectExpr(
            f"id AS {id_col}", "solution AS features"
        )

    with ScratchScope(cells.sparkSession) as scope:
        als = AlternatingLeastSquares(cells, target)
        users = als.first_users(expr(init_sql))
        for _ in range(iterations):
            users.persist()
            try:
                items = materialize(
                    als.fit(
                        "item_id", users, build_ridge(select_features(users, "user_id"))
                    )
                )
            finally:
                users.unpersist()
            users = als.fit(
                "user_id", items, build_ridge(select_features(items, "item_id"))
            )
        return scope.keep(select_features(users, "user_id")), scope.keep(
            select_features(items, "item_id")
        )


def predict(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` to ``user_id, item_id`` rows, clipped to the training rating range.

    Falls back to the global mean for an unknown user or item.
    """
    users = model.users.select("user_id", struct("bias", "features").alias("u"))
    items = model.items.select("item_id", struct("bias", "features").alias("i"))
    dot_product_sql = " + ".join(
        f"u.features[{index}] * i.features[{index}]" for index in range(model.rank)
    )
    mean = lit(model.mean).cast("double")
    estimate = coalesce(
        nanvl(mean + expr(f"u.bias + i.bias + {dot_product_sql}"), mean), mean
    )
    clipped = least(greatest(estimate, lit(model.lowest)), lit(model.highest))
    joined = lookup_join(
        lookup_join(pairs, users, ["user_id"], "left"), items, ["item_id"], "left"
    )
    return joined.select(*pairs.columns, clipped.alias("prediction"))


def fold_in(
    model: FactorModel,
    ratings: DataFrame,
    id_col: str,
    regularization: float = RATING_REGULARIZATION,
) -> DataFrame:
    """Fit new factors for the users or items in ``ratings``, holding the other side fixed.

    ``ratings`` must contain all cells of those entities, and may have any finite value. An entity
    is omitted if the model knows none of its rated items (or raters), or if its factors overflow.
    """
    fixed_factors = model.items if id_col == "user_id" else model.users
    scale = _rating_scale(model.lowest, model.highest)
    zeros = [0.0] * model.rank
    # The bias penalty is constant, while the feature penalty scales with the number of ratings.
    ridge = Ridge(
        np.diag([BIAS_DAMPING, *zeros]), np.diag([0.0] + [regularization] * model.rank)
    )
    inputs = array_prepend(_scale_features("features", 1 / math.sqrt(scale)), 1.0)
    target = (col("rating") - (model.mean or 0.0) - col("bias")) / scale
    fitted = materialize(
        fit_regressions(
            materialize(ratings), id_col, fixed_factors, inputs, target, ridge
        )
    )
    return fitted.where(forall("solution", is_finite)).select(
        id_col,
        (col("solution")[0] * scale).alias("bias"),
        _scale_features(F.slice("solution", 2, model.rank), math.sqrt(scale)).alias(
            "features"
        ),
    )
