"""Queries that expand segments using the serving neighbor graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachgraph.operators import graph
from reachgraph.operators import lookalike as expansion
from reachgraph.operators.audiences import host_audience
from reachgraph.operators.neighbors import filter_neighbors
from reachgraph.plans import lookalike as jobs
from reachgraph.plans import refresh
from reachgraph.queries import inputs
from reachgraph.queries.inputs import (
    CAMPAIGN_HOST,
    PARTNER_HOST,
    read_saved_segments,
    stored_edges,
)
from reachgraph.queries.neighbors import STRONG_SIMILARITY
from reachgraph.sources.tables import read_table
from reachgraph.workspace import run_concurrently, new_scratch_path


def _read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "lookalike_requests")


def _read_neighbor_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_neighbors(stored_edges(spark, sf_dir))


def _read_campaign_seeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    audience = host_audience(inputs.pageviews(spark, sf_dir), CAMPAIGN_HOST)
    return expansion.to_seeds(audience, "visitor_id")


def lookalike(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all look-alikes for each request using the segment and neighbor stores.

    Also exports the results as JSON records, along with the requests that name an unknown segment.
    """
    return jobs.expand_requests(
        _read_requests(spark, sf_dir),
        read_saved_segments(spark, sf_dir),
        inputs.read_neighbor_lists(spark, sf_dir),
        new_scratch_path(spark, "lookalikes"),
    )


def seed_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the seed-to-candidate edges and their similarities for each request."""
    return expansion.seed_neighbors(
        _read_requests(spark, sf_dir),
        read_saved_segments(spark, sf_dir),
        inputs.read_neighbor_lists(spark, sf_dir),
    )


def lookalike_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each saved segment's candidates by mean similarity to their neighboring seeds."""
    seeds = expansion.segment_seeds(read_saved_segments(spark, sf_dir))
    seed_edges = expansion.seed_edges(seeds, _read_neighbor_edges(spark, sf_dir))
    return expansion.lookalike_scores(seed_edges, "name")


def rank_lookalikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all look-alikes of the campaign host's audience by descending score, excluding seeds."""
    seeds = _read_campaign_seeds(spark, sf_dir)
    return expansion.lookalike(stored_edges(spark, sf_dir), seeds, exclude_seeds=True)


def lookalike_from_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank look-alikes of campaign and partner host visitors from page views and impressions."""
    return jobs.build_lookalikes_from_logs(
        inputs.pageviews(spark, sf_dir),
        inputs.interactions(spark, sf_dir),
        name="campaign",
        hosts=[CAMPAIGN_HOST, PARTNER_HOST],
        target=new_scratch_path(spark, "campaign"),
        min_similarity=STRONG_SIMILARITY,
    )


def refresh_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline from raw files and return the look-alikes of each requested segment."""
    navigation_path, (impression_path, header) = run_concurrently(
        spark,
        lambda: inputs.stage_navigation_files(spark, sf_dir),
        lambda: inputs.stage_impression_files(spark, sf_dir),
    )
    requests = read_table(spark, sf_dir, "segment_requests")
    output_path = new_scratch_path(spark, "service")
    return refresh.refresh_audiences(
        navigation_path,
        impression_path,
        requests,
        output_path,
        run_id="history",
        header=header,
    )


def lookalike_prospects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each segment's top 100 non-member look-alikes and save the extended segments."""
    segment_store = inputs.create_scratch_segment_store(spark)
    return jobs.extend_segments(
        read_saved_segments(spark, sf_dir),
        _read_neighbor_edges(spark, sf_dir),
        segment_store,
    )


def lookalike_reach_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each segment's look-alike reach at each similarity threshold."""
    return expansion.reach_curve(
        read_saved_segments(spark, sf_dir), stored_edges(spark, sf_dir)
    )


def lookalike_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure recall on each segment's held-out members, using the remaining members as seeds."""
    known_users = read_table(spark, sf_dir, "neighbor_store").select("user_id")
    return expansion.backtest(
        read_saved_segments(spark, sf_dir),
        _read_neighbor_edges(spark, sf_dir),
        known_users,
    )


def lookalike_click_lift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute click-rate lift over all users for each request's seeds and non-seed look-alikes."""
    return expansion.click_lift(
        _read_requests(spark, sf_dir),
        read_saved_segments(spark, sf_dir),
        inputs.read_neighbor_lists(spark, sf_dir),
        inputs.interactions(spark, sf_dir),
    )


def lookalike_hops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each reachable user's hop distance from the campaign host's audience."""
    return graph.lookalike_hops(
        _read_neighbor_edges(spark, sf_dir), _read_campaign_seeds(spark, sf_dir)
    )


def lookalike_random_walk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score users by personalized PageRank, seeded with the campaign host's audience."""
    return graph.personalized_pagerank(
        _read_neighbor_edges(spark, sf_dir), _read_campaign_seeds(spark, sf_dir)
    )


def nearest_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the nearest saved segment for each reachable user."""
    seeds = expansion.to_seeds(read_saved_segments(spark, sf_dir).members)
    return graph.nearest_segment(_read_neighbor_edges(spark, sf_dir), seeds)


def audience_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the graph's connected components, which bound any look-alike expansion."""
    return graph.connected_components(_read_neighbor_edges(spark, sf_dir))


def audience_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the graph's k-core (k=3): users with at least three neighbors also in the core."""
    return graph.core(_read_neighbor_edges(spark, sf_dir))


def audience_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities of densely connected users that can serve as segments."""
    return graph.detect_communities(_read_neighbor_edges(spark, sf_dir))
