"""Minimum covariance determinant (MCD) estimation for many groups, using DataFrame operations.

The estimate is the mean and covariance of the subset of a group's points whose covariance has the
smallest determinant, which makes it robust to outliers. It is computed with the concentration
steps (C-steps) of Rousseeuw and Van Driessen (1999). As in Boudt et al. (2020), the covariance is
regularized by adding the identity matrix, which keeps it invertible when a feature is constant.
Callers should therefore scale each feature so that a difference of 1 is negligible.

Points have the columns ``cohort, x0, x1, ...``. A model has ``cohort``, the center ``m0, m1, ...``
and the lower Cholesky factor ``l0_0, l1_0, l1_1, ...`` of its covariance.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reachgraph.operators.skew import lookup_join
from reachgraph.workspace import materialize

# A model has converged when a step lowers its log-determinant by less than this.
TOLERANCE = 0.01
# Distances are grouped into bins about 3% wide to avoid sorting each group's points.
BINS_PER_LOG = 32
MODELS_PER_FILE = 100_000


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i + 1)]


def _consistency_factor(dimensions: int, support: float) -> float:
    """Return the bias correction for a trimmed normal covariance (Wilson-Hilferty quantiles)."""
    normal = NormalDist()
    var_d = 2 / (9 * dimensions)
    var_d2 = 2 / (9 * (dimensions + 2))
    chi2_quantile = (
        dimensions * (1 - var_d + normal.inv_cdf(support) * math.sqrt(var_d)) ** 3
    )
    z_score = ((chi2_quantile / (dimensions + 2)) ** (1 / 3) - 1 + var_d2) / math.sqrt(
        var_d2
    )
    return support / normal.cdf(z_score)


def with_distance(df: DataFrame, dimensions: int) -> DataFrame:
    """Add the Mahalanobis ``distance`` to rows that contain both a point and a model."""
    z_exprs = [
        f"(x{i} - m{i}{''.join(f' - l{i}_{k} * z{k}' for k in range(i))}) / l{i}_{i} AS z{i}"
        for i in range(dimensions)
    ]
    squared_sum = " + ".join(f"z{i} * z{i}" for i in range(dimensions))
    return df.selectExpr("*", *z_exprs).selectExpr(
        *df.columns, f"sqrt({squared_sum}) AS distance"
    )


def fit_mcd(
    points: DataFrame, dimensions: int, support: float, min_points: int
) -> DataFrame:
    """Fit a model to the ``support`` fraction of each cohort with at least ``min_points`` points.

    Runs C-steps from two initializations until convergence and keeps the lower-determinant model.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least 0.5 and below 1.")
    initial_models = materialize(_build_initial_models(points, dimensions, min_points))
    num_files = 1 + initial_models.count() // MODELS_PER_FILE
    models = materialize(initial_models.repartition(num_files))
    while not (unconverged := models.filter("NOT settled")).isEmpty():
        updated = _run_concentration_step(points, unconverged, dimensions, support)
        models = materialize(
            models.filter("settled").unionByName(updated).repartition(num_files)
        )
    best = models.groupBy("cohort").agg(
        expr("min_by(struct(*), (log_det, start)) AS model")
    )
    return materialize(
        best.select("model.*").drop("start", "settled").repartition(num_files)
    )


def _build_initial_models(
    points: DataFrame, dimensions: int, min_points: int
) -> DataFrame:
    """Build two diagonal models per cohort: one from mean and variance, one from median and IQR."""
    axes = range(dimensions)
    summary = points.groupBy("cohort").agg(
        expr("count(*) AS n"),
        *(expr(f"array(avg(x{i}), var_pop(x{i})) AS moments{i}") for i in axes),
        # Rounding limits the number of distinct values that the exact percentile must buffer.
        *(
            expr(f"percentile(rint(x{i} * 8) / 8, array(0.25, 0.5, 0.75)) AS q{i}")
            for i in axes
        ),
    )
    initial = summary.filter(f"n >= {min_points}").selectExpr(
        "*", "explode(array(0, 1)) AS start"
    )
    variance_template = (
        "if(start = 0, moments{0}[1], pow((q{0}[2] - q{0}[0]) / 1.349, 2))"
    )
    return initial.selectExpr(
        "cohort",
        "start",
        *(f"if(start = 0, moments{i}[0], q{i}[1]) AS m{i}" for i in axes),
        *(
            (
                f"sqrt(1 + {variance_template.format(i)}) AS l{i}_{j}"
                if i == j
                else f"0D AS l{i}_{j}"
            )
            for i, j in _lower_triangle_indices(dimensions)
        ),
        "double('inf') AS log_det",
        "false AS settled",
    )


def _run_concentration_step(
    points: DataFrame, models: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Run one C-step: refit each model to its closest points in a single pass over the data."""
    axes = range(dimensions)
    triangle = _lower_triangle_indices(dimensions)
    terms = {f"m{i}": f"x{i}" for i in axes} | {
        f"p{i}_{j}": f"x{i} * x{j}" for i, j in triangle
    }
    points_by_start = points.selectExpr("*", "explode(array(0, 1)) AS start")
    bins = (
        with_distance(
            lookup_join(points_by_start, models, ["cohort", "start"]), dimensions
        )
        .withColumn("bin", expr(f"floor(log1p(distance * distance) * {BINS_PER_LOG})"))
        .groupBy("cohort", "start", col("log_det").alias("before"), "bin")
        .agg(
            expr("count(*) AS n"),
            *(expr(f"sum({x}) AS {name}") for name, x in terms.items()),
        )
    )
    # Bins within the support get full weight; the bin at the cutoff gets a fractional weight.
    remaining_support = f"""{support}D * sum(n) OVER (PARTITION BY cohort, start)
        - sum(n) OVER (PARTITION BY cohort, start ORDER BY bin) + n"""
    moments = (
        bins.withColumn(
            "weight", expr(f"least(greatest(({remaining_support}) / n, 0), 1)")
        )
        .groupBy("cohort", "start", "before")
        .agg(
            *(
                expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in terms
            )
        )
    )
    scale = _consistency_factor(dimensions, support)
    for j in axes:
        residuals = [
            f"{scale}D * (p{i}_{j} - m{i} * m{j})"
            + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            for i in range(j, dimensions)
        ]
        off_diagonal = (
            f"({x}) / l{j}_{j} AS l{i}_{j}" for i, x in enumerate(residuals[1:], j + 1)
        )
        moments = moments.selectExpr(
            "*", f"sqrt(1 + {residuals[0]}) AS l{j}_{j}", *off_diagonal
        )
    return moments.selectExpr(
        "cohort",
        "start",
        *(f"m{i}" for i in axes),
        *(f"l{i}_{j}" for i, j in triangle),
        f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in axes)}) AS log_det",
        f"log_det > before - {TOLERANCE} AS settled",
    )
