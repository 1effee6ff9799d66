"""Queries that run a streaming job over all available input and return its output table.

Given the ``path`` of a previous run, a query resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reachgraph.operators import recommend
from reachgraph.operators.factor_search import get_top_items
from reachgraph.operators.interactions import to_interactions
from reachgraph.operators.pageviews import enrich_pageviews, aggregate_traffic
from reachgraph.plans.factor_model import read_factor_model
from reachgraph.plans.item_model import ITEM_PAIRS
from reachgraph.plans.pageviews import PAGEVIEWS
from reachgraph.queries import inputs
from reachgraph.sources.store import Store
from reachgraph.sources.tables import read_table, stream_table
from reachgraph.streaming import impressions, navigation, ratings
from reachgraph.workspace import new_scratch_path


def _store(spark: SparkSession, path: str | None) -> Store:
    return Store(spark, path or new_scratch_path(spark, "stream"))


def _run_stream_to_completion(
    store: Store, start: Callable[[str], StreamingQuery]
) -> Store:
    start(store.path).awaitTermination()
    return Store(store.spark, store.path)


def _read_pageview_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrich_pageviews(stream_table(spark, sf_dir, "page_hits"))


def stream_pageview_load(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Ingest navigation log lines as they arrive and return the loaded traffic per host and day."""
    job = partial(
        navigation.stream_pageview_load, stream_table(spark, sf_dir, "nav_lines")
    )
    return aggregate_traffic(
        _run_stream_to_completion(_store(spark, path), job).read(PAGEVIEWS),
        "host",
        "visit_date",
    )


def stream_new_visitors(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Incrementally count daily new visitors per host, accounting for late-arriving page views."""
    job = partial(navigation.stream_new_visitors, _read_pageview_stream(spark, sf_dir))
    return _run_stream_to_completion(_store(spark, path), job).read(
        navigation.NEW_VISITORS
    )


def stream_segment_members(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Track the members of each requested segment and the date each member qualified."""
    requests = read_table(spark, sf_dir, "segment_requests")
    job = partial(
        navigation.stream_segment_members,
        _read_pageview_stream(spark, sf_dir),
        requests,
    )
    return _run_stream_to_completion(_store(spark, path), job).read(
        navigation.SEGMENT_MEMBERS
    )


def stream_lookalike(
    spark: SparkSession,
    sf_dir: str,
    path: str | None = None,
    host: str = inputs.CAMPAIGN_HOST,
) -> DataFrame:
    """Update look-alike scores for a host's audience as new visitors arrive."""
    graph = inputs.read_neighbor_lists(spark, sf_dir)
    job = partial(
        navigation.stream_lookalike, _read_pageview_stream(spark, sf_dir), host, graph
    )
    return (
        _run_stream_to_completion(_store(spark, path), job)
        .read(navigation.LOOKALIKE_SCORES)
        .drop("total")
    )


def stream_active_users(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Track users with enough impressions for the similarity model and the date each qualified."""
    interaction_stream = to_interactions(
        stream_table(spark, sf_dir, "impressions"), "log_date"
    )
    job = partial(impressions.stream_active_users, interaction_stream)
    store = _run_stream_to_completion(_store(spark, path), job)
    return store.read(impressions.active_users_table()).drop("first_dates")


def stream_item_similarity(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Incrementally update publisher similarities as impressions arrive."""
    interaction_stream = to_interactions(stream_table(spark, sf_dir, "impressions"))
    store = _run_stream_to_completion(
        _store(spark, path),
        partial(impressions.stream_item_similarity, interaction_stream),
    )
    return store.read(ITEM_PAIRS).select("id_a", "id_b", "n", "cosine", "correlation")


def stream_rating_uploads(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Merge uploads as they arrive and return the current rating for each user-item pair."""
    store = _store(spark, path)
    ratings.load_current_ratings(store, read_table(spark, sf_dir, "ratings"))
    job = partial(
        ratings.stream_rating_uploads, stream_table(spark, sf_dir, "rating_uploads")
    )
    return _run_stream_to_completion(store, job).read(ratings.CURRENT_RATINGS)


def stream_factor_updates(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Fold all uploads into a factor model and return recommendations for the top-N requests.

    ``last_upload_id`` is the user's latest upload in the model, or null if they have no uploads.
    """
    store = _store(spark, path)
    ratings.initialize_factor_model(store, read_table(spark, sf_dir, "ratings"))
    job = partial(
        ratings.stream_factor_updates, stream_table(spark, sf_dir, "rating_uploads")
    )
    store = _run_stream_to_completion(store, job)

    requests = read_table(spark, sf_dir, "rating_requests")
    current_ratings = store.read(ratings.CURRENT_RATINGS)
    ranked = get_top_items(
        read_factor_model(store),
        recommend.max_top_count_per_user(requests),
        current_ratings,
    )
    latest_uploads = current_ratings.groupBy("user_id").agg(
        F.max("last_upload_id").alias("last_upload_id")
    )
    return recommend.answer_recommendation_requests(
        requests, ranked.join(latest_uploads, "user_id")
    )
