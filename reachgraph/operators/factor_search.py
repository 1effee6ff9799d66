"""Exact top-N item retrieval for a factor model, without a full user-item cross join.

A score is bounded by the product of the two vector norms, so items are split into blocks by
descending norm (as in LEMP: Teflioudi, Gemulla and Mykytiuk, 2015). The first block sets a cutoff
score for each user, and later blocks whose norms are too small to reach it are pruned.
Each task scores a bounded group of users against one block and returns only their top items.
Items are replicated per group and users per block, so groups and blocks are both large. A task
reads its block in chunks by descending norm, and skips a user once no remaining chunk can improve
their results.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    hypot,
    least,
    lit,
    pmod,
    sequence,
    size,
)

from reachgraph.functions.kernels import best_by_factors, running_best
from reachgraph.operators.factors import FactorModel
from reachgraph.operators.ranking import top_n_per_group, with_rank
from reachgraph.operators.skew import lookup_join, cogroup_tiles
from reachgraph.workspace import run_concurrently, materialize

PART_ITEMS = 8_192
BLOCK_ITEMS = 32 * PART_ITEMS
GROUP_USERS = 65_536
# Target number of top-N entries per group. They are held in memory along with the group's users.
GROUP_PLACES = 1_000_000
# Maximum number of evenly spaced blocks whose norms are checked against each user's cutoff.
MAX_LENGTH_STEPS = 256

_SQUARED_FEATURES = "aggregate(features, 0D, (total, x) -> total + x * x)"


def get_top_items(model: FactorModel, users: DataFrame, seen: DataFrame) -> DataFrame:
    """Return ``user_id, rank, item_id, score`` for each ``user_id, top_count`` known to the model.

    The distinct ``user_id, item_id`` pairs in ``seen`` are excluded.
    """
    query_users = users.join(model.users, "user_id").withColumn(
        "to_beat", lit(float("-inf"))
    )
    spark = users.sparkSession
    items, query_users = run_concurrently(
        spark,
        lambda: materialize(_build_item_blocks(model.items)),
        lambda: materialize(query_users),
    )
    n_items, top_bias = items.selectExpr("count(*)", "greatest(max(bias), 0D)").first()
    n_users, max_top_count, n_results = query_users.selectExpr(
        "count(*)",
        "nvl(max(top_count), 0)",
        f"nvl(sum(least(top_count, {n_items})), 0)",
    ).first()
    seen = lookup_join(
        seen.select("user_id", "item_id"), query_users.select("user_id"), ["user_id"]
    )
    excluded = (
        lookup_join(seen, items.select("item_id", "block", "slot"), ["item_id"])
        .groupBy("user_id", "block")
        .agg(collect_list("slot").alias("excluded"))
    )
    min_groups = math.ceil(max(n_users / GROUP_USERS, n_results / GROUP_PLACES))
    n_groups = max(min_groups, spark.sparkContext.defaultParallelism)

    def search_blocks(
        user_blocks: DataFrame,
        item_blocks: DataFrame,
        group_count: Column,
        n_blocks: int,
    ) -> DataFrame:
        """Return the top items for each user and block, scored without the user bias."""
        user_blocks = user_blocks.join(excluded, ["user_id", "block"], "left")
        return cogroup_tiles(
            user_blocks.withColumn("group", pmod(F.hash("user_id"), group_count)),
            item_blocks.withColumn(
                "group", explode(sequence(lit(0), group_count - 1))
            ).drop("length"),
            n_groups,
            n_blocks,
            expr(f"slot div {PART_ITEMS}"),
            partial(running_best, search=best_by_factors),
            "user_id bigint, bias double, top_count int, item_id bigint, score double",
        )

    first_block = items.filter("block = 0")
    candidates = search_blocks(
        query_users.withColumn("block", lit(0)), first_block, lit(n_groups), 1
    )
    if n_items > BLOCK_ITEMS and n_users:
        candidates = materialize(candidates)
        user_blocks = materialize(
            _find_candidate_blocks(query_users, candidates, items, n_items, top_bias)
        )
        # Replicate each block in proportion to the number of users who search it.
        group_count = ceil(count("*") * n_groups / n_users).cast("int").alias("groups")
        groups_per_block = broadcast(user_blocks.groupBy("block").agg(group_count))
        user_blocks, item_blocks = user_blocks.join(
            groups_per_block, "block"
        ), items.join(groups_per_block, "block")
        extra_candidates = search_blocks(
            user_blocks, item_blocks, col("groups"), math.ceil(n_items / BLOCK_ITEMS)
        )
        candidates = candidates.unionByName(extra_candidates)
    top = top_n_per_group(
        candidates, ["user_id"], [desc("score"), "item_id"], max_top_count
    )
    score = col("score") + (col("bias") + (model.mean or 0.0))
    return top.filter("rank <= top_count").select(
        "user_id", "rank", "item_id", score.alias("score")
    )


def _build_item_blocks(items: DataFrame) -> DataFrame:
    """Split items into blocks by descending norm, treating bias as a feature with user weight 1."""
    norm = expr(f"sqrt({_SQUARED_FEATURES} + pow(greatest(bias, 0), 2))")
    ranked = with_rank(
        items.withColumn("length", norm), [], [desc("length"), "item_id"]
    )
    return ranked.selectExpr(
        *items.columns,
        "length",
        f"int((rank - 1) div {BLOCK_ITEMS}) AS block",
        f"int((rank - 1) % {BLOCK_ITEMS}) AS slot",
    )


def _find_candidate_blocks(
    query_users: DataFrame,
    candidates: DataFrame,
    items: DataFrame,
    n_items: int,
    top_bias: float,
) -> DataFrame:
    """Return one row per user and remaining block that could improve on ``candidates``."""
    last_block = (n_items - 1) // BLOCK_ITEMS
    stride = math.ceil(last_block / MAX_LENGTH_STEPS)
    sampled_blocks = items.filter(
        f"slot = 0 AND block > 0 AND (block - 1) % {stride} = 0"
    ).select("length")
    block_norms = lit([row.length for row in sampled_blocks.collect()])
    cutoffs = candidates.groupBy("user_id").agg(
        expr("if(count(*) < max(top_count), NULL, min(score)) AS bar")
    )
    # Pad the norm slightly so that rounding error in the bound cannot prune a tie.
    user_norm = expr(f"sqrt({_SQUARED_FEATURES} + 1e-300) * (1 + 1e-9)")

    def can_reach_cutoff(block_norm: Column) -> Column:
        """Check two score bounds against the cutoff. The second is tighter for small or no bias."""
        upper_bound = least(
            block_norm * hypot("length", 1 + 1e-9),
            block_norm * col("length") + top_bias,
        )
        return upper_bound >= col("to_beat")

    candidate_norms = F.filter(block_norms, can_reach_cutoff)
    return (
        query_users.join(cutoffs, "user_id", "left")
        .withColumns({"to_beat": coalesce("bar", "to_beat"), "length": user_norm})
        .withColumn("last", least(size(candidate_norms) * stride, lit(last_block)))
        .filter("last > 0")
        .select(*query_users.columns, expr("explode(sequence(1, last)) AS block"))
    )
