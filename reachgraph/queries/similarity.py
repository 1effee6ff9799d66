"""Queries that compute pairwise similarity for users and for publishers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reachgraph.functions.measures import cosine, pearson
from reachgraph.operators import best_pairs, similarity
from reachgraph.operators.interactions import MIN_INTERACTIONS, to_cells, with_activity
from reachgraph.operators.pairs import ITEMS, USERS, copair_counts
from reachgraph.plans.impressions import load_interactions
from reachgraph.queries import inputs
from reachgraph.sources.logs import read_impression_log
from reachgraph.workspace import new_scratch_path

PERCENTILES = (1, 5, 10, 25, 50, 75, 90)


def user_copairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the user pairs and co-occurrences each publisher contributes to the user model."""
    return copair_counts(inputs.read_active_user_cells(spark, sf_dir), USERS)


def item_copairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the publisher pairs and co-occurrences each user contributes to the item model."""
    return copair_counts(inputs.read_click_cells(spark, sf_dir), ITEMS)


def user_pair_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the eight aggregate statistics for each pair of active users sharing a publisher."""
    return similarity.compute_pair_stats(
        inputs.read_active_user_cells(spark, sf_dir), USERS
    )


def item_pair_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the eight aggregate statistics for each pair of publishers sharing a user."""
    return similarity.compute_pair_stats(
        with_activity(inputs.read_click_cells(spark, sf_dir), "item_id"), ITEMS
    )


def user_cosine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity of active users' clicks over shared publishers."""
    return similarity.scored_pairs(
        inputs.read_active_user_cells(spark, sf_dir), USERS, cosine()
    )


def user_pearson(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlation of active users' clicks over shared publishers."""
    return similarity.scored_pairs(
        inputs.read_active_user_cells(spark, sf_dir), USERS, pearson()
    )


def item_cosine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity of publishers' clicks over shared users."""
    return similarity.scored_pairs(
        inputs.read_click_cells(spark, sf_dir), ITEMS, cosine()
    )


def item_pearson(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlation of publishers' clicks over shared users."""
    return similarity.scored_pairs(
        inputs.read_click_cells(spark, sf_dir), ITEMS, pearson()
    )


def similar_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return user pairs with cosine similarity above 0.5."""
    return similarity.find_similar_pairs(inputs.read_active_user_cells(spark, sf_dir))


def similar_pairs_min_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return user pairs with cosine similarity above 0.5 and at least three co-occurrences."""
    return similarity.find_similar_pairs(
        inputs.read_active_user_cells(spark, sf_dir), min_overlap=3
    )


def pairs_for_entity(
    spark: SparkSession, sf_dir: str, entity_id: int = inputs.TARGET_ENTITY_ID
) -> DataFrame:
    """Score all user pairs (cosine) and publisher pairs (Pearson) that include ``entity_id``."""
    cells = inputs.read_click_cells(spark, sf_dir)
    active_user_cells = with_activity(cells, "user_id", MIN_INTERACTIONS)
    user_pairs = similarity.pairs_for_entity(
        active_user_cells, USERS, cosine(), entity_id
    )
    item_pairs = similarity.pairs_for_entity(cells, ITEMS, pearson(), entity_id)
    return user_pairs.select(lit("user").alias("kind"), "*").union(
        item_pairs.select(lit("item"), "*")
    )


def similar_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each publisher's ten most similar publishers by click correlation."""
    return best_pairs.similar_items(inputs.read_click_cells(spark, sf_dir))


def top_item_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw impression files and return the top 50 publisher pairs by click correlation."""
    impression_log = read_impression_log(
        spark, *inputs.stage_impression_files(spark, sf_dir)
    )
    interactions = load_interactions(
        impression_log, new_scratch_path(spark, "impressions")
    )
    return best_pairs.top_item_pairs(to_cells(interactions))


def model_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return record counts for each stage of the user and publisher models."""
    return similarity.compute_model_counts(inputs.read_click_cells(spark, sf_dir))


def item_model_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return record counts for each stage of the publisher model."""
    return similarity.compute_item_model_counts(inputs.read_click_cells(spark, sf_dir))


def approx_similarity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of the positive user similarities to help choose a threshold."""
    positive_pairs = similarity.find_similar_pairs(
        inputs.read_active_user_cells(spark, sf_dir), threshold=0.0
    )
    return similarity.estimate_similarity_quantiles(positive_pairs, PERCENTILES)
