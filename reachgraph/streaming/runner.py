"""Write a stream to a store, with one commit per micro-batch.

These jobs use no watermarks because arbitrarily late data can still change a result. Each batch
either writes partial aggregates that are merged on read, or looks up its keys in Spark's state
store. Only the two model streams also scan a table, to find existing ratings for the batch's users.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reachgraph.sources.store import TableChange, Store
from reachgraph.workspace import ScratchScope


def start_store_stream(
    stream_df: DataFrame,
    path: str,
    build_changes: Callable[[Store, DataFrame], Iterable[TableChange]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits ``build_changes(store, batch_df)`` to the store under ``path``.

    With an ``interval`` such as ``"1 minute"``, the query runs indefinitely; otherwise it stops
    after processing the available data. The batch ID is committed with the changes, so a batch
    replayed after a restart is applied exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, path)
        last_batch_id = store.marks.get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{path} holds batch {last_batch_id}, but its stream is back at {batch_id}."
            )
        if batch_id > last_batch_id:
            with ScratchScope(batch_df.sparkSession):
                store.commit(*build_changes(store, batch_df), marks={"batch": batch_id})
        else:
            # Stateful operators only commit their state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{path}/_stream")
        .trigger(**trigger)
        .start()
    )
