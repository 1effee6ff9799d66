"""The end-to-end pipeline as one restartable batch job.

    navigation files -> pageviews -> segments --+
                                                +-> lookalikes
    impression files -> graph ------------------+

Each stage writes to a store of the same name under the output path and records the run ID in its
commit metadata.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from reachgraph.operators.lookalike import to_seeds, lookalike_scores, seed_edges
from reachgraph.operators.segments import request_members, with_sizes
from reachgraph.plans.pageviews import PAGEVIEWS, load_pageviews
from reachgraph.plans.user_model import build_similarity_model
from reachgraph.sources.graph_store import read_neighbors
from reachgraph.sources.store import Store, Table
from reachgraph.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

REQUEST_CATALOG = Table("catalog", "request_id bigint, name string, size bigint")
REQUEST_MEMBERS = Table("members", "request_id bigint, visitor_id string")
LOOKALIKES = Table(
    "lookalikes", "request_id bigint, user_id bigint, score double, n_seeds bigint"
)


def refresh_audiences(
    navigation_path: str,
    impression_path: str,
    requests: DataFrame,
    target: str,
    run_id: str,
    header: str | None = None,
) -> DataFrame:
    """Run the stages not yet completed for ``run_id`` and return the stored look-alikes.

    To resume an interrupted run, call again with the same ``run_id``. A new ID, such as the next
    day's date, rebuilds all stages.
    """
    spark = requests.sparkSession
    commit_metadata = {"run": run_id}

    def run_stage(name: str, write: Callable[[Store], object]) -> Store:
        store = Store(spark, f"{target}/{name}")
        if store.marks.get("run") == run_id:
            log.info("Stage %s of run %s is finished already.", name, run_id)
            return store
        log.info("Starting stage %s of run %s.", name, run_id)
        write(store)
        return Store(spark, store.path)

    def write_pageviews(store: Store) -> None:
        load_pageviews(
            spark, navigation_path, store.path, view=None, marks=commit_metadata
        )

    def write_segments(store: Store) -> None:
        pageviews = run_stage("pageviews", write_pageviews).read(PAGEVIEWS)
        members = materialize(request_members(pageviews, requests))
        catalog = with_sizes(requests, members, "request_id")
        store.commit(
            REQUEST_MEMBERS.replace(members),
            REQUEST_CATALOG.replace(catalog),
            marks=commit_metadata,
        )

    def write_graph(store: Store) -> None:
        build_similarity_model(
            spark,
            impression_path,
            store.path,
            header,
            layout="edges",
            marks=commit_metadata,
        )

    def write_lookalikes(store: Store) -> None:
        segment_store, graph_store = run_concurrently(
            spark,
            lambda: run_stage("segments", write_segments),
            lambda: run_stage("graph", write_graph),
        )
        seeds = to_seeds(segment_store.read(REQUEST_MEMBERS), "visitor_id")
        scores = lookalike_scores(
            seed_edges(seeds, read_neighbors(graph_store)), "request_id"
        )
        store.commit(LOOKALIKES.replace(scores), marks=commit_metadata)

    return run_stage("lookalikes", write_lookalikes).read(LOOKALIKES)
