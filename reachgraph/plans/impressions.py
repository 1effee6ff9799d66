"""Jobs that load the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reachgraph.operators.lines import ParseResult
from reachgraph.sources.logs import REJECTED_LINES
from reachgraph.sources.store import Store, Table

INTERACTIONS = Table("interactions", "user_id bigint, item_id bigint, rating int")


def load_interactions(parsed_log: ParseResult, target: str) -> DataFrame:
    """Overwrite the interactions and quarantine tables in ``target``; return the interactions."""
    store = Store(parsed_log.rows.sparkSession, target)
    store.commit(
        INTERACTIONS.replace(parsed_log.rows),
        REJECTED_LINES.replace(parsed_log.rejected),
    )
    return store.read(INTERACTIONS)
