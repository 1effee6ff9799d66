"""Queries that build, store, update and validate the neighbor graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reachgraph.operators import crowds, neighbors
from reachgraph.operators.similarity import build_neighbor_edges
from reachgraph.plans import user_model
from reachgraph.queries import inputs
from reachgraph.sources import graph_store
from reachgraph.sources.replay import split_into_loads, stage_neighbor_files
from reachgraph.sources.store import Store
from reachgraph.sources.tables import read_table
from reachgraph.workspace import new_scratch_path

STRONG_SIMILARITY = 0.7


def symmetrize_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the neighbor graph from the impression log, with two directed edges per similar pair."""
    return build_neighbor_edges(inputs.read_active_user_cells(spark, sf_dir))


def _build_and_store_graph(
    spark: SparkSession, sf_dir: str, layout: graph_store.Layout
) -> DataFrame:
    store = inputs.create_scratch_store(spark, "graph")
    graph_store.write_neighbors(store, symmetrize_pairs(spark, sf_dir), layout=layout)
    return graph_store.read_neighbors(store).drop("position")


def write_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the impression log's neighbor graph as an edge table and read it back."""
    return _build_and_store_graph(spark, sf_dir, "edges")


def neighbor_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the neighbor graph as one JSON record per user, then read it back and summarize it."""
    return neighbors.neighbor_summary(_build_and_store_graph(spark, sf_dir, "lists"))


def build_similarity_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store the graph from raw impression files; return its edges and user count."""
    source_path, header = inputs.stage_impression_files(spark, sf_dir)
    graph_path = new_scratch_path(spark, "graph")
    edges = user_model.build_similarity_model(spark, source_path, graph_path, header)
    user_count = graph_store.count_users(Store(spark, graph_path))
    return edges.withColumn("model_users", lit(user_count).cast("bigint"))


def merge_similarity_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the impression log into the model in incremental loads and return the neighbor pairs."""
    store = inputs.create_scratch_store(spark, "user-model")
    for load_id, batch in split_into_loads(
        inputs.interactions(spark, sf_dir, "log_date")
    ):
        user_model.merge_similarity_model(store, batch, load_id)
    return store.read(user_model.NEIGHBOR_PAIRS)


def approx_similarity_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each active user's neighbors without enumerating user pairs for popular publishers."""
    return crowds.neighbor_ids(inputs.read_active_user_cells(spark, sf_dir)).selectExpr(
        "user_id",
        "activity AS n_interactions",
        "array_join(CAST(neighbor_ids AS array<string>), ',') AS neighbor_ids",
    )


def top_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most similar users for each user."""
    return crowds.top_neighbors(inputs.read_active_user_cells(spark, sf_dir))


def read_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the production graph from JSON Lines into an edge table."""
    source_path = stage_neighbor_files(read_table(spark, sf_dir, "neighbor_store"))
    edges = user_model.import_neighbors(
        spark, source_path, new_scratch_path(spark, "graph")
    )
    return edges.select("user_id", "position", "neighbor_id", "similarity")


def filter_neighbors(
    spark: SparkSession, sf_dir: str, min_similarity: float = STRONG_SIMILARITY
) -> DataFrame:
    """Filter the production graph's edges by a stricter similarity threshold."""
    return neighbors.filter_neighbors(
        inputs.stored_edges(spark, sf_dir), min_similarity
    )


def neighbor_store_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the production graph for length mismatches, invalid entries or scores, and one-way edges."""
    return neighbors.audit_lists(read_table(spark, sf_dir, "neighbor_store"))


def model_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff the production graph's edges against a full rebuild."""
    rebuilt_edges = symmetrize_pairs(spark, sf_dir)
    return neighbors.diff_edges(inputs.stored_edges(spark, sf_dir), rebuilt_edges)
