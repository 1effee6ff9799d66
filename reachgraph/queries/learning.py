"""Machine learning queries over browsing and click behavior."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from reachgraph.operators import browsing, propensity
from reachgraph.operators.audiences import host_visits
from reachgraph.plans.segments import save_clusters
from reachgraph.queries import inputs
from reachgraph.workspace import materialize


def _read_host_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return host_visits(inputs.pageviews(spark, sf_dir))


def learned_lookalike(
    spark: SparkSession, sf_dir: str, host: str = inputs.CAMPAIGN_HOST
) -> DataFrame:
    """Score visitors by similarity to a host's audience, holding out IDs ending in 0 or 1."""
    is_holdout = substring("visitor_id", -1, 1).isin("0", "1")
    return browsing.learned_lookalike(
        _read_host_visits(spark, sf_dir), host, is_holdout
    )


def visitor_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group visitors into at most eight clusters by visited hosts and save each as a segment."""
    clusters = materialize(browsing.visitor_clusters(_read_host_visits(spark, sf_dir)))
    save_clusters(clusters, inputs.create_scratch_segment_store(spark))
    return clusters


def approx_browsing_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find up to five approximate nearest neighbors for each visitor of at least three hosts."""
    return browsing.browsing_neighbors(_read_host_visits(spark, sf_dir))


def click_propensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the click probability for each user-publisher pair in the latest week."""
    return propensity.click_propensity(inputs.interactions(spark, sf_dir, "log_date"))
