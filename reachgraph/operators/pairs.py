"""Pairs of users that share an item, or of items that share a user, and their rating sums.

Two entities have one *match* for each combination of their rows on a shared key. With x and y the
ratings of a match, a pair ``id_a < id_b`` is aggregated into ``n`` (match count), ``dot`` (sum of
x*y), ``sum_a`` and ``sum_b`` (sums of x and y), and ``sq_a`` and ``sq_b`` (sums of their squares).
Each is computed from products of cell totals, so individual matches are never generated.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    inline_outer,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reachgraph.operators.skew import (
    fanout_join,
    is_broadcastable,
    lookup_join,
    task_count,
)
from reachgraph.workspace import run_concurrently, materialize


class Axis(NamedTuple):
    """The column of entities to compare (``entity``) and the key to join them on (``shared``)."""

    entity: str
    shared: str


USERS = Axis("user_id", "item_id")
ITEMS = Axis("item_id", "user_id")

# The contribution of two cells with the same shared key to each of their pair's sums.
PAIR_SUMS = {
    "n": "n_rows_a * n_rows_b",
    "dot": "total_a * total_b",
    "sum_a": "total_a * n_rows_b",
    "sum_b": "n_rows_a * total_b",
    "sq_a": "squares_a * n_rows_b",
    "sq_b": "n_rows_a * squares_b",
}

# Number of hot shared keys whose pairs ``count_pairs`` counts analytically.
FORMULA_KEYS = 16
# Target number of cells per partner list, and of cell combinations per task.
LIST_CELLS = 128
TASK_COMBINATIONS = 1_500_000
# Partner lists are only worthwhile when the average cell has more partners than this.
MIN_PARTNERS = 16


def to_pair_side(cells: DataFrame, axis: Axis, suffix: str) -> DataFrame:
    """Rename the entity column to ``id`` and add ``suffix`` to all columns but the join key."""
    renames = {name: "id" if name == axis.entity else name for name in cells.columns}
    del renames[axis.shared]
    return cells.withColumnsRenamed(
        {name: f"{new}_{suffix}" for name, new in renames.items()}
    )


def orient_pairs(pairs: DataFrame, swap_if: str = "id_a > id_b") -> DataFrame:
    """Swap all ``*_a`` and ``*_b`` columns in the rows where ``swap_if`` is true."""
    opposite = {"_a": "_b", "_b": "_a"}
    return pairs.selectExpr(
        *(
            (
                f"if({swap_if}, {name[:-2]}{opposite[name[-2:]]}, {name}) AS {name}"
                if name[-2:] in opposite
                else name
            )
            for name in pairs.columns
        )
    )


def copairs(
    cells: DataFrame, axis: Axis, other_cells: DataFrame | None = None
) -> DataFrame:
    """Self-join cells on the shared key, returning each pair of distinct entities once per key.

    Rows in ``other_cells`` are paired with those in ``cells`` but not with each other. This lets
    callers skip pairs that they have already computed or do not need.
    """
    left = to_pair_side(cells, axis, "a")
    if other_cells is None:
        if (
            not is_broadcastable(cells)
            and (paired := _copairs_by_entity(cells, axis)) is not None
        ):
            return paired
        joined = fanout_join(
            left, to_pair_side(cells, axis, "b"), [axis.shared], ["id_a"]
        )
        return joined.filter("id_a < id_b")
    all_cells = cells.withColumn("other", lit(False)).unionByName(
        other_cells.withColumn("other", lit(True))
    )
    joined = fanout_join(
        left, to_pair_side(all_cells, axis, "b"), [axis.shared], ["id_a"]
    )
    return orient_pairs(
        joined.filter("if(other_b, id_a != id_b, id_a < id_b)").drop("other_b")
    )


def _copairs_by_entity(cells: DataFrame, axis: Axis) -> DataFrame | None:
    """Compute ``copairs`` in tasks of bounded size, partitioned by ``id_a``.

    Each cell is shuffled with lists of its partners, which are then exploded into pairs, so
    aggregating the pairs needs no further shuffle. Returns None if the lists are too short to be
    worthwhile, or if one entity has too many pairs for a task; a tiled join handles that skew.
    """
    key_sizes = materialize(cells.groupBy(axis.shared).agg(count("*").alias("_size")))
    n_cells, combinations = key_sizes.selectExpr(
        "sum(_size)", "sum(double(_size) * _size)"
    ).first()
    if not n_cells or combinations <= max(TASK_COMBINATIONS, MIN_PARTNERS * n_cells):
        return None
    sized_cells = lookup_join(
        cells, key_sizes.filter("_size > 1"), [axis.shared], sizes="_size"
    )
    entity_loads = sized_cells.groupBy(axis.entity).agg(F.sum("_size").alias("load"))
    if not entity_loads.filter(col("load") > TASK_COMBINATIONS).isEmpty():
        return None

    cols_a, cols_b = (
        to_pair_side(cells, axis, suffix).drop(axis.shared).columns for suffix in "ab"
    )
    bucket = pmod(xxhash64("id_b"), ceil(col("_size_b") / LIST_CELLS)).alias("piece")
    partners = to_pair_side(sized_cells, axis, "b").groupBy(axis.shared, bucket)
    partners = materialize(
        partners.agg(sort_array(collect_list(struct(*cols_b))).alias("partners"))
    )
    return (
        fanout_join(to_pair_side(cells, axis, "a"), partners, [axis.shared])
        .selectExpr(
            axis.shared, *cols_a, "filter(partners, b -> id_a < b.id_b) AS partners"
        )
        # One array per field is more compact than an array of structs.
        .select(
            axis.shared,
            *cols_a,
            *(col("partners")[name].alias(name) for name in cols_b),
        )
        .repartition(
            max(int(combinations // TASK_COMBINATIONS) + 1, task_count(cells)), "id_a"
        )
        .select(axis.shared, *cols_a, inline_outer(arrays_zip(*cols_b)))
        .filter("id_b IS NOT NULL")
    )


def aggregate_pair_sums(paired_cells: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate the sums for each pair. ``extra_cols`` must be constant within a pair."""
    sums = (expr(f"sum({product}) AS {name}") for name, product in PAIR_SUMS.items())
    return paired_cells.groupBy("id_a", "id_b", *extra_cols).agg(*sums)


def pair_sums(
    cells: DataFrame, axis: Axis, other_cells: DataFrame | None = None
) -> DataFrame:
    """Compute pair sums over the matches involving at least one of ``cells``; see ``copairs``."""
    return aggregate_pair_sums(copairs(cells, axis, other_cells))


def key_bit(axis: Axis) -> Column:
    """Hash the shared key to one of 64 bits. Entities with disjoint bitmasks share no key."""
    return expr(f"shiftleft(1L, pmod(hash({axis.shared}), 64))")


def sums_for_pairs(pairs: DataFrame, cells: DataFrame, axis: Axis) -> DataFrame:
    """Compute sums for only the given distinct ``id_a, id_b`` pairs, in either orientation.

    Expands each pair to the cells of ``id_a`` and looks each up for ``id_b``, so put the less
    active entity first. No step is keyed by the shared column alone, which avoids hot-key skew.
    When the lookup needs a shuffle, cells are pre-filtered against the key bitmask of ``id_b``.
    """
    pair_cols = ["id_a", "id_b"]
    pairs = pairs.select(*pair_cols)
    cells_a = to_pair_side(cells, axis, "a")
    if is_broadcastable(cells):
        expanded = fanout_join(pairs, cells_a, ["id_a"], spread_by=pair_cols)
    else:
        masks = (
            to_pair_side(cells, axis, "b")
            .groupBy("id_b")
            .agg(bit_or(key_bit(axis)).alias("bits"))
        )
        pairs = materialize(pairs.join(materialize(masks), "id_b"))
        expanded = fanout_join(pairs, cells_a, ["id_a"], spread_by=pair_cols)
        expanded = expanded.filter(key_bit(axis).bitwiseAND(col("bits")) != 0).drop(
            "bits"
        )
    return orient_pairs(
        aggregate_pair_sums(
            expanded.join(to_pair_side(cells, axis, "b"), ["id_b", axis.shared])
        )
    )


def copair_counts(cells: DataFrame, axis: Axis) -> DataFrame:
    """Count the ``entities``, ``pairs`` and ``matches`` that each shared key adds to a pair job.

    The counts are computed analytically in one linear pass, and are null if they overflow bigint.
    """

    def pair_count_sql(size: str) -> str:
        dec_size = f"CAST({size} AS decimal(20, 0))"
        return f"try_cast((sum({dec_size}) * sum({dec_size}) - sum({dec_size} * {dec_size})) / 2 AS bigint)"

    return cells.groupBy(axis.shared).agg(
        count("*").alias("entities"),
        expr(pair_count_sql("1")).alias("pairs"),
        expr(pair_count_sql("n_rows")).alias("matches"),
    )


def count_pairs(cells: DataFrame, axis: Axis) -> int:
    """Count matched pairs exactly, without generating the pairs of the hottest shared keys.

    Each entity's hot keys are encoded as a bitmask. Two entities share a hot key when their masks
    overlap, so those pairs can be counted from the number of entities per mask. Only pairs that
    share no hot key have to be generated.
    """
    key_sizes = cells.groupBy(axis.shared).count()
    hot_keys = [key for key, _ in key_sizes.orderBy(desc("count")).take(FORMULA_KEYS)]
    if not hot_keys:
        return 0
    position = array_position(lit(hot_keys), col(axis.shared)).cast("int")
    indexed = cells.select(*axis, position.alias("place"))
    mask_expr = expr("bit_or(shiftleft(1, place) div 2) AS mask")
    masks = materialize(indexed.filter("place > 0").groupBy(axis.entity).agg(mask_expr))

    def count_hot_key_pairs() -> int:
        mask_counts = dict(masks.groupBy("mask").count().collect())
        subset_counts = np.zeros([2] * FORMULA_KEYS, np.int64)
        subset_counts.flat[list(mask_counts)] = list(mask_counts.values())
        for bit in range(FORMULA_KEYS):
            subset_counts = subset_counts.cumsum(bit)
        # ``subset_counts`` sums over each mask's subsets; reversed, it counts the disjoint masks.
        disjoint = subset_counts.ravel()[::-1].tolist()
        total = sum(mask_counts.values())
        return (
            sum(
                n * (total - disjoint[mask] - 1)
                for mask, n in mask_counts.items()
                if mask
            )
            // 2
        )

    def count_remaining_pairs() -> int:
        remaining = lookup_join(
            indexed.filter("place = 0").drop("place"), masks, [axis.entity], "left"
        )
        paired = copairs(materialize(remaining.fillna({"mask": 0})), axis).filter(
            "mask_a & mask_b = 0"
        )
        return paired.select("id_a", "id_b").distinct().count()

    return sum(
        run_concurrently(cells.sparkSession, count_hot_key_pairs, count_remaining_pairs)
    )


def symmetrize_pairs(pairs: DataFrame, source: str, target: str) -> DataFrame:
    """Return each pair in both directions, with its other columns. ``pairs`` is evaluated once."""
    directions = (("id_a", "id_b"), ("id_b", "id_a"))
    directed_pairs = array(
        *(struct(col(a).alias(source), col(b).alias(target)) for a, b in directions)
    )
    return pairs.select(inline(directed_pairs), *pairs.drop("id_a", "id_b").columns)


def set_overlap(memberships: DataFrame, set_col: str, member_col: str) -> DataFrame:
    """Compute the overlap of all intersecting sets, from distinct ``set_col, member_col`` rows.

    Returns ``<set_col>_a < <set_col>_b``, both set sizes, ``size_all`` (intersection) and
    ``size_any`` (union).
    """
    memberships = materialize(memberships.select(set_col, member_col))
    paired, sizes = run_concurrently(
        memberships.sparkSession,
        lambda: copairs(memberships, Axis(set_col, member_col)),
        lambda: materialize(memberships.groupBy(set_col).count()),
    )
    return (
        paired.groupBy("id_a", "id_b")
        .agg(count("*").alias("size_all"))
        .join(sizes.toDF("id_a", "size_a"), "id_a")
        .join(sizes.toDF("id_b", "size_b"), "id_b")
        .selectExpr(
            f"id_a AS {set_col}_a",
            f"id_b AS {set_col}_b",
            "size_a",
            "size_b",
            "size_all",
            "size_a + size_b - size_all AS size_any",
        )
    )
