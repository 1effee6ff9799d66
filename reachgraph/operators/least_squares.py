"""Per-user and per-item ridge regressions, with skew handling for entities with many cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    xxhash64,
)

from reachgraph.functions.kernels import Ridge
from reachgraph.operators.skew import lookup_join
from reachgraph.workspace import run_concurrently, materialize

# An entity with more cells than this is salted into parts of about this size, so its normal
# equations are summed across tasks. The sum does not depend on how the cells are split.
PART_CELLS = 20_000
# Target number of cells per task in an ALS step. Each cell carries the other side's features.
TASK_CELLS = 250_000


def fit_regressions(
    cells: DataFrame,
    id_col: str,
    features: DataFrame,
    inputs: Column,
    target: Column,
    ridge: Ridge,
) -> DataFrame:
    """Fit a ridge regression for each entity and return its ``solution``.

    ``inputs`` and ``target`` are evaluated on ``cells`` joined to ``features``, which has one row
    for each id of the other side. ``cells`` must be materialized.
    """
    join_key = "item_id" if id_col == "user_id" else "user_id"
    skewed = _find_skewed_entities(cells, id_col)
    joined = lookup_join(
        _with_part(cells, skewed, join_key, "part"), features, [join_key]
    )
    samples = joined.groupBy(col(id_col).alias("id"), "part").agg(_rows(inputs, target))
    solved = _solve_regressions(samples, ridge, has_parts=skewed is not None)
    return solved.where("is_first").select(col("id").alias(id_col), "solution")


class AlternatingLeastSquares:
    """Alternately fits item and user factors, with one shuffle per fit.

    A *factor table* has rows ``id, solution, is_first, links``, one for each part of each entity.
    ``links`` holds the part's cells, which route its solution to the other side without a join.
    """

    def __init__(self, cells: DataFrame, target: Column) -> None:
        spark = cells.sparkSession
        users, items, n_cells = run_concurrently(
            spark,
            lambda: _find_skewed_entities(cells, "user_id"),
            lambda: _find_skewed_entities(cells, "item_id"),
            cells.count,
        )
        self._has_parts = {"user_id": users is not None, "item_id": items is not None}
        self._tasks = max(
            n_cells // TASK_CELLS + 1, spark.sparkContext.defaultParallelism
        )
        cells = _with_part(
            _with_part(cells, users, "item_id", "part"), items, "user_id", "back"
        )
        self._cells = cells.withColumn("target", target).selectExpr(
            "user_id AS id", "part", "item_id AS sender", "back", "target"
        )

    def first_users(self, start: Column) -> DataFrame:
        """Initialize the user factor table with solution ``start``, which may reference ``id``."""
        users = self._gathered(self._cells).withColumn("solution", start)
        if not self._has_parts["user_id"]:
            return users.withColumn("is_first", lit(True))
        min_parts = (
            self._cells.where("part IS NOT NULL").groupBy("id").agg(_first_part())
        )
        return users.join(min_parts, "id", "left").withColumn(
            "is_first", expr("part <=> first")
        )

    def fit(self, id_col: str, fixed_factors: DataFrame, ridge: Ridge) -> DataFrame:
        """Fit the factor table for ``id_col``, holding the other side's factors fixed."""
        messages = fixed_factors.selectExpr("id AS sender", "solution", "inline(links)")
        samples = self._gathered(messages, _rows(col("solution"), col("target")))
        return _solve_regressions(samples, ridge, self._has_parts[id_col])

    def _gathered(self, cells: DataFrame, *aggs: Column) -> DataFrame:
        links = expr(
            "collect_list((sender AS id, back AS part, part AS back, target)) AS links"
        )
        return (
            cells.repartition(self._tasks, "id", "part")
            .groupBy("id", "part")
            .agg(links, *aggs)
        )


def _find_skewed_entities(cells: DataFrame, id_col: str) -> DataFrame | None:
    """Return the entities that need multiple ``parts``, or None if there are none."""
    part_counts = cells.groupBy(id_col).agg(
        ceil(count("*") / PART_CELLS).alias("parts")
    )
    skewed = materialize(part_counts.where("parts > 1"))
    return None if skewed.isEmpty() else skewed


def _with_part(
    cells: DataFrame, skewed: DataFrame | None, partner: str, name: str
) -> DataFrame:
    """Add the salt column ``name`` with each cell's part, or null if its entity is not skewed."""
    if skewed is None:
        return cells.withColumn(name, lit(None).cast("bigint"))
    joined = lookup_join(cells, skewed, skewed.columns[:1], "left")
    return materialize(
        joined.withColumn(name, pmod(xxhash64(partner), "parts")).drop("parts")
    )


def _rows(inputs: Column, target: Column) -> Column:
    return flatten(collect_list(array_append(inputs, target))).alias("rows")


def _first_part() -> Column:
    return F.min("part").alias("first")


def _solve_regressions(samples: DataFrame, ridge: Ridge, has_parts: bool) -> DataFrame:
    """Replace each part's ``rows`` with its entity's ``solution``.

    ``is_first`` is true for exactly one part per entity.
    """
    fit, equations, solve = (
        pandas_udf(func, "array<double>") for func in ridge.functions()
    )
    columns = samples.drop("rows").columns
    unsalted = samples.where("part IS NULL").select(
        *columns, fit("rows").alias("solution"), lit(True).alias("is_first")
    )
    if not has_parts:
        return unsalted
    salted = samples.where("part IS NOT NULL")
    solved = (
        salted.select(
            "id", "part", posexplode(equations("rows")).alias("term", "value")
        )
        .groupBy("id", "term")
        .agg(F.sum("value").alias("value"), F.min("part").alias("part"))
        .groupBy("id")
        .agg(
            expr("sort_array(collect_list((term, value))).value AS equations"),
            _first_part(),
        )
        .select("id", "first", solve("equations").alias("solution"))
    )
    return unsalted.union(
        salted.join(solved, "id").selectExpr(*columns, "solution", "part = first")
    )
