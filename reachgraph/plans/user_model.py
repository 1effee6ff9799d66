"""Jobs that build, import and update the user neighbor graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, when

from reachgraph.operators.interactions import (
    CELL_SUMS,
    MIN_INTERACTIONS,
    parse_lines_to_cells,
    to_cells,
    with_activity,
)
from reachgraph.operators.neighbors import unpack_lists
from reachgraph.operators.pairs import USERS, copairs, key_bit
from reachgraph.operators.similarity import (
    NEIGHBOR_THRESHOLD,
    build_neighbor_edges,
    rescore_candidates,
    find_similar_pairs,
)
from reachgraph.sources.graph_store import (
    EDGES,
    Layout,
    read_neighbor_files,
    read_neighbors,
    write_neighbors,
)
from reachgraph.sources.logs import REJECTED_LINES, read_first_line, read_lines
from reachgraph.sources.store import TableChange, CommitMetadata, Store, Table
from reachgraph.workspace import run_concurrently, materialize

REJECTED_ENTRIES = Table("quarantine", EDGES.schema)
USER_CELLS = Table(
    "cells",
    "user_id bigint, item_id bigint, n_rows bigint, total bigint, squares bigint, activity bigint",
    key=("user_id", "item_id"),
)
NEIGHBOR_PAIRS = Table(
    "pairs",
    "id_a bigint, id_b bigint, n bigint, similarity double",
    key=("id_a", "id_b"),
)


def build_similarity_model(
    spark: SparkSession,
    source: str,
    model_path: str,
    header: str | None = None,
    min_interactions: int = MIN_INTERACTIONS,
    threshold: float = NEIGHBOR_THRESHOLD,
    layout: Layout = "lists",
    marks: CommitMetadata | None = None,
) -> DataFrame:
    """Rebuild the graph in ``model_path`` from the impression files under ``source``.

    Malformed lines are quarantined. Returns the stored edges. Readers see the previous graph
    until the build is committed.
    """
    header = read_first_line(spark, source) if header is None else header
    cells, rejected = parse_lines_to_cells(read_lines(spark, source), header)
    edges = build_neighbor_edges(
        with_activity(cells, "user_id", min_interactions), threshold
    )
    store = Store(spark, model_path)
    write_neighbors(
        store, edges, REJECTED_LINES.replace(rejected), layout=layout, marks=marks
    )
    return read_neighbors(store).drop("position")


def import_neighbors(spark: SparkSession, source: str, model_path: str) -> DataFrame:
    """Overwrite the graph in ``model_path`` with the JSON Lines neighbor lists under ``source``."""
    edges, rejected = unpack_lists(read_neighbor_files(spark, source))
    store = Store(spark, model_path)
    write_neighbors(store, edges, REJECTED_ENTRIES.replace(rejected))
    return read_neighbors(store)


def merge_similarity_model(
    store: Store,
    interactions: DataFrame,
    load_id: str,
    min_interactions: int = MIN_INTERACTIONS,
    threshold: float = NEIGHBOR_THRESHOLD,
) -> bool:
    """Incrementally merge one load into ``NEIGHBOR_PAIRS``, matching the result of a full rebuild.

    Only a click can increase cosine similarity, so candidate pairs are generated only for new
    clicks and newly active users. Stored pairs that may share a changed cell are also rescored.
    Only neighbor pairs are stored, so state size scales with the log and the graph rather than
    with all co-occurring pairs.
    """
    is_active = col("activity") >= min_interactions

    def build_initial_changes() -> list[TableChange]:
        cells = with_activity(to_cells(interactions), "user_id")
        pairs = find_similar_pairs(cells.filter(is_active), threshold)
        return [USER_CELLS.upsert(cells), NEIGHBOR_PAIRS.upsert(pairs)]

    def build_incremental_changes() -> list[TableChange]:
        cells = _get_affected_user_cells(store, interactions, min_interactions)
        affected_users = cells.select("user_id")
        active_cells = cells.filter(is_active)
        shared_item_cells = store.read(
            USER_CELLS, matching=active_cells.select("item_id")
        ).filter(is_active)
        unchanged_flags = {"changed": lit(False), "rising": lit(False)}
        unaffected_cells = shared_item_cells.join(
            affected_users, "user_id", "left_anti"
        ).withColumns(unchanged_flags)
        scoring_cells = materialize(active_cells.unionByName(unaffected_cells))

        def find_new_coclicks() -> DataFrame:
            existing_clicks = scoring_cells.filter("squares > 0 AND NOT rising")
            return copairs(scoring_cells.filter("rising"), USERS, existing_clicks)

        coclicks, stored_pairs = run_concurrently(
            store.spark,
            find_new_coclicks,
            lambda: _find_affected_pairs(store, scoring_cells),
        )
        rescored_pairs = rescore_candidates(
            coclicks.unionByName(stored_pairs, allowMissingColumns=True), scoring_cells
        )
        pair_changes = NEIGHBOR_PAIRS.revise(
            stored_pairs, rescored_pairs.filter(col("similarity") > threshold)
        )
        return [USER_CELLS.upsert(cells), pair_changes]

    return store.commit_once(
        load_id,
        (
            build_incremental_changes
            if store.folders(USER_CELLS)
            else build_initial_changes
        ),
    )


def _get_affected_user_cells(
    store: Store, interactions: DataFrame, min_interactions: int
) -> DataFrame:
    """Merge the incoming and stored cells of every user in the load.

    ``rising`` flags cells with clicks that have not yet been included in any pair's score.
    """
    incoming_cells = to_cells(interactions)
    stored_cells = store.read(USER_CELLS, matching=incoming_cells.select("user_id"))
    merged_cells = (
        incoming_cells.unionByName(stored_cells, allowMissingColumns=True)
        .groupBy("user_id", "item_id")
        .agg(
            *(F.sum(name).alias(name) for name in CELL_SUMS),
            expr("bool_or(activity IS NULL) AS changed"),
            expr(
                f"bool_or(squares > 0 AND nvl(activity < {min_interactions}, true)) AS rising"
            ),
        )
    )
    return with_activity(materialize(merged_cells), "user_id")


def _find_affected_pairs(store: Store, cells: DataFrame) -> DataFrame:
    """Return stored pairs in which either user may have a changed cell on a shared item.

    Users are compared by item bitmasks to avoid exploding pairs into cells. There are no false
    negatives, and false positives are harmless because rescoring gives the same result.
    """
    item_bit = key_bit(USERS)
    user_bitmasks = materialize(
        cells.groupBy("user_id").agg(
            F.max("activity").alias("activity"),
            bit_or(item_bit).alias("items"),
            bit_or(when(col("changed"), item_bit).otherwise(0)).alias("changes"),
        )
    )
    stored_pairs = store.read(NEIGHBOR_PAIRS)
    for side in "ab":
        aliases = (f"{name}_{side}" for name in ("id", "activity", "items", "changes"))
        stored_pairs = stored_pairs.join(user_bitmasks.toDF(*aliases), f"id_{side}")
    affected_pairs = stored_pairs.filter(
        "(changes_a & items_b) != 0 OR (items_a & changes_b) != 0"
    )
    columns = "id_a", "id_b", "activity_a", "activity_b", "n", "similarity"
    return materialize(affected_pairs.select(*columns))
