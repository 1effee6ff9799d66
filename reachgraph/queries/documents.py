"""Queries that search documents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reachgraph.operators import search
from reachgraph.plans.search_index import build_search_index
from reachgraph.sources.tables import read_table
from reachgraph.workspace import new_scratch_path

STANDING_QUERY = ("the", "with", "des", "zzzz")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def term_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and store the TF-IDF weight of each term in each document."""
    return build_search_index(
        _read_documents(spark, sf_dir), new_scratch_path(spark, "search-index")
    )


def score_documents(
    spark: SparkSession, sf_dir: str, query: Iterable[str] = STANDING_QUERY
) -> DataFrame:
    """Score every document against ``query``."""
    return search.score_documents(_read_documents(spark, sf_dir), query)


def top_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents for the default query."""
    return search.top_documents(score_documents(spark, sf_dir))


def fetch_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents for the default query, with their text."""
    return search.fetch_documents(
        top_documents(spark, sf_dir), _read_documents(spark, sf_dir)
    )


def search_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top-ranked documents for each search request, with their text."""
    requests = read_table(spark, sf_dir, "search_requests")
    return search.search_documents(_read_documents(spark, sf_dir), requests)
