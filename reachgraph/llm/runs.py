"""Duplicate key detection using a single distributed sort.

Corpus keys are heavily skewed: most occur once, while a few occur in a third of all documents.
Range partitioning handles both cases: unique keys are dropped after a single shuffle, and hot keys
are spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from reachgraph.llm.tasks import map_batches, run_starts, take_columns
from reachgraph.workspace import materialize


def rank_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows with a duplicate non-null key, replacing ``key_cols`` with:

    ``rank``   a number that preserves key order and is equal for equal keys;
    ``size``   the number of rows with the key;
    ``leads``  true for the first row of each key, ordered by the remaining columns.
    """
    value_cols = [name for name in df.columns if name not in key_cols]

    def rank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            is_start = run_starts(batch, key_cols)
            run_ids = np.cumsum(is_start) - 1
            run_lengths = np.bincount(run_ids)[run_ids]
            # The first and last runs may cross a batch boundary, so their first rows keep the key.
            is_boundary = (run_ids == 0) | (run_ids == run_ids[-1])
            indices = np.flatnonzero((run_lengths > 1) | is_boundary)
            yield {
                **take_columns(batch, value_cols, indices),
                **take_columns(
                    batch,
                    key_cols,
                    pa.array(indices, mask=~(is_start & is_boundary)[indices]),
                ),
                "rank": batch["rank"].to_numpy()[is_start][run_ids[indices]],
                "size": run_lengths[indices],
                "leads": is_start[indices],
                "at_edge": is_boundary[indices],
            }

    sorted_df = df.orderBy(*key_cols, *value_cols).withColumn(
        "rank", monotonically_increasing_id()
    )
    schema = sorted_df.selectExpr(
        "*", "0L AS size", "true AS leads", "true AS at_edge"
    ).schema
    runs_df = materialize(map_batches(sorted_df, rank_runs, schema))
    # Each key contributes one row per batch to this window, however many rows share the key.
    key_window = Window.partitionBy(*key_cols)
    merged_runs_df = runs_df.filter(col(key_cols[0]).isNotNull()).select(
        "rank",
        F.min("rank").over(key_window).alias("first"),
        F.sum("size").over(key_window).alias("total"),
    )
    boundary_df = runs_df.filter("at_edge").join(
        merged_runs_df.filter("total > 1"), "rank"
    )
    return (
        runs_df.filter("NOT at_edge")
        .select(*value_cols, "rank", "size", "leads")
        .union(
            boundary_df.select(
                *value_cols, "first", "total", expr("leads AND rank = first")
            )
        )
    )
