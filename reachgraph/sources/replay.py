"""Replay archived tables, row for row, in their original ingestion format.

This lets file-based and incremental jobs run over historical data, as in a backfill.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    struct,
    to_json,
    url_encode,
    when,
)

from reachgraph.sources.graph_store import lists_to_records
from reachgraph.sources.json_records import JSON_OPTIONS, write_json_records
from reachgraph.sources.logs import BUNDLE_PARTITION
from reachgraph.workspace import new_scratch_path

ENTRIES_PER_FILE = 1_000


def stage_text_files(lines: DataFrame) -> str:
    """Write ``file_name, line`` rows as bundled text files and return their folder."""
    path = new_scratch_path(lines.sparkSession, "lines")
    prefixed_line = concat_ws("\t", url_encode("file_name"), "line")
    lines.select(prefixed_line).write.text(f"{path}/{BUNDLE_PARTITION}")
    return path


def stage_neighbor_files(lists_df: DataFrame) -> str:
    """Write neighbor lists as JSON Lines and return their folder."""
    path = new_scratch_path(lists_df.sparkSession, "neighbor-files")
    write_json_records(lists_to_records(lists_df), path)
    return path


def stage_segment_files(entries: DataFrame, position_col: str) -> str:
    """Write segment entries as JSON array files and return their folder.

    Entries are ordered by ``position_col``, which must hold consecutive integers starting at 1.
    """
    record = struct(
        "name", col("member_ids").alias("IDs"), col("stated_size").alias("size")
    )
    pos = col(position_col)
    prefix = when((pos - 1) % ENTRIES_PER_FILE == 0, "[").otherwise("")
    suffix = when(
        (pos % ENTRIES_PER_FILE == 0) | (pos == entries.count()), "]"
    ).otherwise(",")
    path = new_scratch_path(entries.sparkSession, "segment-files")
    (
        entries.repartitionByRange(ceil(pos / ENTRIES_PER_FILE))
        .sortWithinPartitions(position_col)
        .select(concat(prefix, to_json(record, JSON_OPTIONS), suffix))
        .write.option("maxRecordsPerFile", ENTRIES_PER_FILE)
        .text(path)
    )
    return path


def split_into_loads(
    log_df: DataFrame, n_loads: int = 3
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(load_id, df)`` pairs covering equal ``log_date`` ranges, earliest first."""
    min_date, max_date = log_df.agg(F.min("log_date"), F.max("log_date")).first()
    if min_date is None:
        return
    log_date, start = col("log_date"), None
    for load_number in range(1, n_loads + 1):
        end = min_date + (max_date - min_date) * load_number // n_loads
        load_df = log_df.filter(log_date <= end)
        yield f"{load_number}-{end}", (
            load_df if start is None else load_df.filter(log_date > start)
        )
        start = end
