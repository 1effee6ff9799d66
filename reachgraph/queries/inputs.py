"""Readers that prepare the input tables for operators, and defaults for the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachgraph.operators.interactions import (
    active_cells,
    to_cells,
    to_interactions,
    filter_valid_ratings,
)
from reachgraph.operators.lines import first_numbered_line
from reachgraph.operators.neighbors import unpack_lists
from reachgraph.operators.pageviews import enrich_pageviews
from reachgraph.operators.segments import Segments, get_active_segments
from reachgraph.sources.replay import stage_text_files
from reachgraph.sources.segment_store import SegmentStore
from reachgraph.sources.store import Store
from reachgraph.sources.tables import read_table
from reachgraph.workspace import run_concurrently, new_scratch_path

# Default hosts and user/publisher ID for the predefined queries.
PORTAL_HOST = "www.zumbrela.example"
CAMPAIGN_HOST = "www.tavrino.example"
PARTNER_HOST = "www.quelmora.example"
TARGET_ENTITY_ID = 1111


def pageviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrich_pageviews(read_table(spark, sf_dir, "page_hits"))


def interactions(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    return to_interactions(read_table(spark, sf_dir, "impressions"), *extra_columns)


def read_click_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return to_cells(interactions(spark, sf_dir))


def read_active_user_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return active_cells(interactions(spark, sf_dir))


def read_rating_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return to_cells(filter_valid_ratings(read_table(spark, sf_dir, "ratings")))


def read_saved_segments(spark: SparkSession, sf_dir: str) -> Segments:
    return get_active_segments(read_table(spark, sf_dir, "segment_store"))


def read_neighbor_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "neighbor_store")


def stored_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unpack_lists(read_neighbor_lists(spark, sf_dir)).rows


def stage_navigation_files(spark: SparkSession, sf_dir: str) -> str:
    """Stage the archived navigation lines as text files and return the directory."""
    return stage_text_files(read_table(spark, sf_dir, "nav_lines"))


def stage_impression_files(spark: SparkSession, sf_dir: str) -> tuple[str, str | None]:
    """Stage the archived impression lines as text files and return the directory and header."""
    lines = read_table(spark, sf_dir, "impression_lines")
    path, header = run_concurrently(
        spark, lambda: stage_text_files(lines), lambda: first_numbered_line(lines)
    )
    return path, header


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    return Store(spark, new_scratch_path(spark, label))


def create_scratch_segment_store(spark: SparkSession) -> SegmentStore:
    return SegmentStore(spark, new_scratch_path(spark, "segments"))
