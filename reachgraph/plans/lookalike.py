"""Jobs that expand segments into look-alikes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from reachgraph.operators import lookalike
from reachgraph.operators.interactions import active_cells
from reachgraph.operators.rules import segment_union
from reachgraph.operators.segments import Segments, as_segment
from reachgraph.operators.similarity import NEIGHBOR_THRESHOLD, build_neighbor_edges
from reachgraph.sources.graph_store import read_neighbors, write_neighbors
from reachgraph.sources.segment_store import SegmentStore
from reachgraph.sources.store import Store, Table
from reachgraph.workspace import run_concurrently, materialize

LOOKALIKE_EXPORT = Table(
    "lookalikes",
    "request_id bigint, user_id bigint, score double, n_seeds bigint, rank int",
    format="json",
)
UNKNOWN_REQUESTS = Table(
    "unknown_requests", "request_id bigint, name string", format="json"
)


def expand_requests(
    requests: DataFrame, segments: Segments, graph: DataFrame, export_path: str
) -> DataFrame:
    """Compute look-alikes for each request and export them as JSON, ordered by request and rank.

    Requests for unknown segments are written to a separate table instead of failing the batch.
    """
    results = materialize(
        lookalike.answer_lookalike_requests(requests, segments, graph)
    )
    Store(requests.sparkSession, export_path).commit(
        LOOKALIKE_EXPORT.replace(results.orderBy("request_id", "rank")),
        UNKNOWN_REQUESTS.replace(lookalike.unknown_requests(requests, segments)),
    )
    return results


def expand_segment(
    segment_store: SegmentStore,
    graph_store: Store,
    name: str,
    min_similarity: float = NEIGHBOR_THRESHOLD,
    exclude_seeds: bool = False,
) -> DataFrame:
    """Return ranked look-alikes for a saved segment. Raises immediately if ``name`` is unknown."""
    seeds = materialize(lookalike.to_seeds(segment_store.members_of(name)))
    return lookalike.lookalike(
        read_neighbors(graph_store), seeds, min_similarity, exclude_seeds
    )


def build_lookalikes_from_logs(
    pageviews: DataFrame,
    interactions: DataFrame,
    name: str,
    hosts: Iterable[str],
    target: str,
    min_similarity: float = NEIGHBOR_THRESHOLD,
) -> DataFrame:
    """Save visitors to any of ``hosts`` as a segment, rebuild the graph, and return look-alikes."""
    spark = pageviews.sparkSession
    segment_store = SegmentStore(spark, f"{target}/segments")
    graph_store = Store(spark, f"{target}/graph")
    run_concurrently(
        spark,
        lambda: segment_store.save(
            as_segment(segment_union(pageviews, hosts), name), "overwrite"
        ),
        lambda: write_neighbors(
            graph_store, build_neighbor_edges(active_cells(interactions))
        ),
    )
    return expand_segment(segment_store, graph_store, name, min_similarity)


def extend_segments(
    segments: Segments, edges: DataFrame, target: SegmentStore, limit: int = 100
) -> DataFrame:
    """Save each segment to ``target`` with its top prospects added, and return the prospects."""
    prospects = materialize(lookalike.find_prospects(segments, edges, limit))
    target.save(lookalike.extended_segments(segments, prospects), "overwrite")
    return prospects
