"""Cluster similar texts into connected components without generating all pairs per LSH bucket.

A *node* is a distinct shingle set, and a *bucket* holds the nodes that collide in one band.

1. Compare each node with the leader of each of its buckets. This takes linear time and connects
   almost all of a near-duplicate cluster, regardless of its size.
2. Only nodes with the same leader but different components can add an edge. Compare them in
   size-bounded tiles, emitting only edges that merge two components. When boilerplate groups many
   such nodes together, first prune those that an exact similarity bound rules out.

As a result, every similar pair that collides ends up in the same component.

Aggregates are materialized before being joined back, so that adaptive query execution can split
joins that are skewed on a bucket, leader, shingle set or component.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    first,
    monotonically_increasing_id,
    row_number,
    sort_array,
)

from reachgraph.llm.minhash import (
    HASH_TYPE,
    Banding,
    are_similar,
    hash_shingle_sets,
    meets_jaccard_threshold,
    shingles,
    signature_matrix,
)
from reachgraph.llm.runs import rank_duplicate_keys
from reachgraph.llm.tasks import batch_udf, job_step, map_batches, run_starts
from reachgraph.operators.graph import connected_components
from reachgraph.workspace import materialize

# Approximate limits on nodes and text bytes per block. Each tile compares two blocks.
BLOCK_NODES = 128
BLOCK_BYTES = 1 << 20
# Tiling replicates each text once per block of unconnected followers. Above this many blocks, it
# is cheaper to prune those followers first.
CROWD_BLOCKS = 2

# Takes two row-aligned signature matrices and returns a mask of the candidate pairs to verify.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def deduplicate_sketches(
    sketches: DataFrame, position: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches without signatures, and one node per distinct shingle set.

    Each node has its ``digest``, a ``node`` id, its ``signature`` and its ``first`` position.
    """
    with job_step(sketches.sparkSession) as step:
        sketches = materialize(sketches)
        distinct_sets = sketches.groupBy("digest").agg(
            F.min(position).alias("first"), first("signature").alias("signature")
        )
        # Sort so that node ids are deterministic across task retries.
        nodes = distinct_sets.sortWithinPartitions("digest")
        nodes = nodes.withColumn("node", monotonically_increasing_id())
        return step.keep(sketches.drop("signature")), step.keep(nodes)


def assign_lsh_buckets(nodes: DataFrame, banding: Banding) -> DataFrame:
    """Return ``bucket, node, reach`` for buckets shared by several ``nodes`` (``node, signature``).

    Each node skips its ``banding.spare`` largest buckets, which come from boilerplate. All nodes
    rank buckets the same way, so a pair with more collisions than that still shares its smallest
    bucket. ``reach`` is the sum of a node's bucket sizes, which ranks originals above their copies.
    """
    band_bytes = banding.rows * HASH_TYPE.itemsize
    band_keys = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {banding.bands - 1})) AS band"
    ).selectExpr(
        "node",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS key",
    )
    node_window = Window.partitionBy("node")
    members = rank_duplicate_keys(band_keys, ["key"]).select(
        col("rank").alias("bucket"),
        "node",
        F.sum("size").over(node_window).alias("reach"),
        row_number().over(node_window.orderBy(desc("size"), "rank")).alias("crowding"),
    )
    return materialize(members.filter(col("crowding") > banding.spare).drop("crowding"))


def link_components(
    members: DataFrame,
    nodes: DataFrame,
    prefilter: CandidateFilter,
    width: int,
    threshold: float,
) -> DataFrame:
    """Return ``node, component`` for the ``nodes`` (``node, signature, data``) with any edge."""
    min_jaccard = Fraction(threshold).limit_denominator(10**6)

    def is_candidate(left: pa.Array, right: pa.Array) -> np.ndarray:
        return prefilter(
            signature_matrix(left.to_pylist()), signature_matrix(right.to_pylist())
        )

    def is_similar(left: pa.Array, right: pa.Array) -> list[bool]:
        mask = []
        for leader, pairs in groupby(
            zip(left.to_pylist(), right.to_pylist()), lambda x: x[1]
        ):
            leader_set = shingles(leader, width)
            mask += [
                are_similar(shingles(data, width), leader_set, min_jaccard)
                for data, _ in pairs
            ]
        return mask

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for batch in batches:
            tiles = (tile.values for tile in batch["tile"])
            yield [
                edge
                for tile in tiles
                for edge in _find_tile_links(tile, prefilter, width, min_jaccard)
            ]

    def filter_pairs(pairs: DataFrame, column: str, predicate: Callable) -> DataFrame:
        values = nodes.select("node", column)
        joined = pairs.join(values.toDF("node", "ours"), "node")
        joined = joined.join(values.toDF("leader", "theirs"), "leader")
        return joined.filter(batch_udf(predicate, "boolean")("ours", "theirs")).select(
            "node", "leader"
        )

    leaders = members.groupBy("bucket").agg(
        expr("max_by(node, (reach, node)) AS leader")
    )
    followers = members.join(materialize(leaders), "bucket").select("node", "leader")
    followers = materialize(followers.filter("node != leader").distinct())
    candidates = materialize(filter_pairs(followers, "signature", is_candidate))
    components = _find_components(filter_pairs(candidates, "data", is_similar))

    placed = _with_component_and_fill(followers, components, nodes)
    layouts = _plan_block_layouts(placed)
    hot_leaders = layouts.filter(col("outer_blocks") > CROWD_BLOCKS).select("leader")
    if not hot_leaders.isEmpty():
        unmatchable = _find_unmatchable_followers(
            placed.join(hot_leaders, "leader"), nodes, width, min_jaccard
        )
        placed = materialize(placed.join(unmatchable, ["leader", "node"], "left_anti"))
        layouts = _plan_block_layouts(placed)
    tiles = _tiles(placed, layouts, nodes)
    new_edges = materialize(
        map_batches(tiles, find_tile_edges, "node bigint, partner bigint")
    )
    return (
        components
        if new_edges.isEmpty()
        else _find_components(new_edges.union(components))
    )


def first_position_per_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each node's ``digest`` to the minimum ``first`` position in its component."""
    placed = nodes.select("node", "digest", "first").join(components, "node", "left")
    placed = materialize(
        placed.selectExpr("digest", "first", "nvl(component, node) AS component")
    )
    first_positions = materialize(
        placed.groupBy("component").agg(F.min("first").alias("first"))
    )
    return (
        placed.drop("first")
        .join(first_positions, "component")
        .select("digest", "first")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    labels = connected_components(edges.toDF("user_id", "neighbor_id"))
    return materialize(
        labels.selectExpr("user_id AS node", "component_id AS component")
    )


def _with_component_and_fill(
    followers: DataFrame, components: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add each follower's current ``component`` and ``fill``, the fraction of a block it uses."""
    fill_expr = (
        f"least(greatest(1 / {BLOCK_NODES}, length(data) / {BLOCK_BYTES}), 1) AS fill"
    )
    return materialize(
        followers.join(nodes.selectExpr("node", fill_expr), "node")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )


def _plan_block_layouts(placed: DataFrame) -> DataFrame:
    """Count the blocks needed per leader for its ``largest`` component and for the remaining ones.

    Only leaders whose followers span multiple components are returned.
    """
    return materialize(
        placed.groupBy("leader", "component")
        .agg(F.sum("fill").alias("fill"))
        .groupBy("leader")
        .agg(
            expr("max_by(component, (fill, component)) AS largest"),
            expr("ceil(max(fill)) AS inner_blocks"),
            expr("ceil(sum(fill) - max(fill)) AS outer_blocks"),
        )
        .filter("outer_blocks > 0")
    )


def _find_unmatchable_followers(
    followers: DataFrame, nodes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the followers with too many unshared shingles to be similar to any other follower."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            shingle_sets = hash_shingle_sets(batch["data"].to_pylist(), width)
            sizes = [len(hashes) for hashes in shingle_sets]
            yield {
                "node": np.repeat(batch["node"].to_numpy(), sizes),
                "n_shingles": np.repeat(sizes, sizes),
                "shingle": np.concatenate(shingle_sets).view(np.int64),
            }

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            # The first and last shingles may also occur in other batches, so treat them as shared.
            boundaries = run_starts(batch, ["shingle"])[1:]
            is_unique = np.append(False, boundaries) & np.append(boundaries, False)
            by_node = pa.table(batch.filter(~is_unique)).group_by(
                group_cols, use_threads=False
            )
            yield by_node.aggregate([([], "count_all")]).to_pydict()

    group_cols = ["node", "n_shingles"]
    texts = nodes.join(followers.select("node").distinct(), "node").select(
        "node", "data"
    )
    exploded = map_batches(
        texts, explode_shingles, "node bigint, n_shingles bigint, shingle bigint"
    )
    ordered = exploded.orderBy("shingle", "node")
    counts = map_batches(
        ordered, count_shared, "node bigint, n_shingles bigint, count_all bigint"
    )
    counts = counts.groupBy(*group_cols).agg(F.sum("count_all").alias("shared"))
    n_shared = col("shared")
    size = col("n_shingles")
    # Upper-bound the Jaccard similarity: the best possible match holds only the shared shingles.
    # Then tighten the bound, since no match is smaller than the leader's smallest candidate.
    counts = counts.filter(
        meets_jaccard_threshold(threshold, n_shared, size + n_shared)
    )
    candidates = materialize(followers.join(counts, "node"))
    min_sizes = materialize(
        candidates.groupBy("leader").agg(F.min(size).alias("smallest"))
    )
    can_match = meets_jaccard_threshold(threshold, n_shared, size + col("smallest"))
    matchable = candidates.join(min_sizes, "leader").filter(can_match)
    return followers.select("leader", "node").subtract(
        matchable.select("leader", "node")
    )


def _tiles(placed: DataFrame, layouts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build tiles (lists of nodes) covering every cross-component pair of a leader's followers.

    Followers in the leader's largest component get negative block ids, and the rest get
    non-negative ids. There is one tile per pair of blocks, unless both ids are negative.
    """
    block_expr = """if(component = largest,
        -1 - pmod(xxhash64(node), inner_blocks), pmod(xxhash64(node), outer_blocks))"""
    paired_block_expr = (
        "explode(sequence(if(block < 0, 0, -inner_blocks), outer_blocks - 1))"
    )
    return (
        placed.join(layouts, "leader")
        .join(nodes, "node")
        .withColumn("block", expr(block_expr))
        .withColumn("opposite", expr(paired_block_expr))
        .withColumn("blocks", sort_array(array("block", "opposite")))
        # Repartition first to avoid map-side aggregation, which cannot shrink collected lists.
        .repartition("leader", "blocks")
        .groupBy("leader", "blocks")
        .agg(
            expr(
                "collect_list((node, component, block, opposite, signature, data)) AS tile"
            )
        )
        .select("tile")
    )


def _find_tile_links(
    tile: pa.Array, prefilter: CandidateFilter, width: int, threshold: Fraction
) -> Iterator[dict]:
    """Yield enough verified edges to merge all components joined by similar pairs in the tile."""
    *id_columns, signatures, texts = tile.flatten()
    node, component, block, paired_block = (column.to_numpy() for column in id_columns)
    pairs = np.argwhere(
        (component[:, None] < component) & (paired_block[:, None] == block)
    )
    pairs = pairs[prefilter(*signature_matrix(signatures.to_pylist())[pairs.T])]
    sets = {i: shingles(texts[i].as_py(), width) for i in np.unique(pairs).tolist()}

    # An intersection cannot exceed either set's count of shared shingles. This prunes most pairs.
    counts = Counter(chain.from_iterable(sets.values()))
    sizes, n_shared = np.zeros((2, len(node)), np.int64)
    for i, shingle_set in sets.items():
        sizes[i], n_shared[i] = len(shingle_set), sum(
            counts[shingle] > 1 for shingle in shingle_set
        )
    can_match = meets_jaccard_threshold(
        threshold, n_shared[pairs].min(axis=1), sizes[pairs].sum(axis=1)
    )

    for a, b in pairs[can_match].tolist():
        if component[a] != component[b] and are_similar(sets[a], sets[b], threshold):
            component = np.where(component == component[a], component[b], component)
            yield {"node": node[a], "partner": node[b]}
