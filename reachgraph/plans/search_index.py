"""Build the term-weight index used by document search."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reachgraph.operators.search import term_weights
from reachgraph.sources.store import Store, Table

TERM_WEIGHTS = Table(
    "term_weights", "doc_id bigint, term string, tf bigint, weight double"
)


def build_search_index(documents: DataFrame, target: str) -> DataFrame:
    """Overwrite the index in ``target`` with the term weights of ``documents`` and return them."""
    store = Store(documents.sparkSession, target)
    store.commit(TERM_WEIGHTS.replace(term_weights(documents)))
    return store.read(TERM_WEIGHTS)
