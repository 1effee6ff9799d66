"""Queries for the item-based and matrix factorization recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reachgraph.functions.measures import in_test_fold
from reachgraph.operators import factors, recommend
from reachgraph.operators.factor_search import get_top_items
from reachgraph.operators.interactions import MIN_INTERACTIONS, mean_ratings, to_cells
from reachgraph.operators.similarity import build_item_edges
from reachgraph.plans import item_model
from reachgraph.plans import ratings as rating_jobs
from reachgraph.plans.factor_model import write_factor_model
from reachgraph.queries import inputs
from reachgraph.sources.json_records import export_json_records
from reachgraph.sources.tables import read_table
from reachgraph.workspace import new_scratch_path

PUBLISHERS_PER_USER = 10


def _read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "rating_requests")


def predict_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a rating for each request that specifies an item."""
    cells = inputs.read_rating_cells(spark, sf_dir)
    return recommend.predict_ratings(
        _read_requests(spark, sf_dir), mean_ratings(cells), build_item_edges(cells)
    )


def recommend_top_n(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the highest-ranked unrated items for each top-N request as JSON records."""
    cells = inputs.read_rating_cells(spark, sf_dir)
    requests = _read_requests(spark, sf_dir)
    users = recommend.max_top_count_per_user(requests)
    ranked = recommend.recommend_top_n(
        users, mean_ratings(cells), build_item_edges(cells)
    )
    responses = recommend.answer_recommendation_requests(requests, ranked)
    return export_json_records(responses, new_scratch_path(spark, "recommendations"))


def recommend_publishers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend up to ten unseen publishers per active user, similar to those they clicked on."""
    cells = inputs.read_click_cells(spark, sf_dir)
    activity = cells.groupBy("user_id").agg(F.sum("n_rows").alias("activity"))
    active_users = activity.filter(col("activity") >= MIN_INTERACTIONS).select(
        "user_id", lit(PUBLISHERS_PER_USER).alias("top_count")
    )
    return recommend.recommend_top_n(
        active_users, mean_ratings(cells), build_item_edges(cells), above=0.0
    )


def rating_holdout_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the item-based recommender's prediction error on a holdout set."""
    return recommend.holdout_error(inputs.read_rating_cells(spark, sf_dir))


def add_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all uploads to the ratings table and return the updated table."""
    store = inputs.create_scratch_store(spark, "ratings")
    rating_jobs.load_ratings(store, read_table(spark, sf_dir, "ratings"))
    rating_jobs.add_ratings(store, read_table(spark, sf_dir, "rating_uploads"))
    return store.read(rating_jobs.RATINGS)


def rating_upload_receipts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all uploads and return the accepted ratings and rejected line count for each."""
    store = inputs.create_scratch_store(spark, "ratings")
    rating_jobs.add_ratings(store, read_table(spark, sf_dir, "rating_uploads"))
    receipt_lines = rating_jobs.read_receipts(store).selectExpr(
        "*", "posexplode_outer(ratings) AS (position, line)"
    )
    return receipt_lines.select(
        "upload_id", "user_id", "position", "line.*", "accepted", "rejected"
    )


def refresh_item_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the uploads into the item model and return the updated and previous similarities."""
    store = inputs.create_scratch_store(spark, "item-model")
    item_model.build_item_model(store, read_table(spark, sf_dir, "ratings"))
    item_model.refresh_item_model(store, read_table(spark, sf_dir, "rating_uploads"))
    return item_model.compute_similarity_drift(store)


def _save_factor_model(
    spark: SparkSession, model: factors.FactorModel
) -> factors.FactorModel:
    return write_factor_model(inputs.create_scratch_store(spark, "factors"), model)


def factor_predict_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a factor model and predict ratings for a 20% holdout of user-item pairs."""
    ratings = mean_ratings(inputs.read_rating_cells(spark, sf_dir))
    is_holdout = in_test_fold("user_id", "item_id")
    model = _save_factor_model(
        spark, factors.train_on_ratings(ratings.filter(~is_holdout))
    )
    return factors.predict(
        model, ratings.filter(is_holdout).withColumnRenamed("rating", "actual")
    )


def factor_recommend_top_n(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a factor model's highest-scoring unrated items for each top-N request."""
    ratings = mean_ratings(inputs.read_rating_cells(spark, sf_dir))
    requests = _read_requests(spark, sf_dir)
    model = _save_factor_model(spark, factors.train_on_ratings(ratings))
    ranked = get_top_items(model, recommend.max_top_count_per_user(requests), ratings)
    responses = recommend.answer_recommendation_requests(requests, ranked)
    return responses.select("request_id", "rank", "user_id", "item_id", "score")


def factor_publisher_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten new publishers per user, training on 80% of the clicked user-item pairs."""
    training = inputs.interactions(spark, sf_dir).filter(
        ~in_test_fold("user_id", "item_id")
    )
    clicks = to_cells(training.filter("rating = 1"))
    model = _save_factor_model(spark, factors.train_on_clicks(clicks))
    users = model.users.select("user_id", lit(PUBLISHERS_PER_USER).alias("top_count"))
    return get_top_items(model, users, clicks)
