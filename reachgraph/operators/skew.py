"""Joins that handle skewed keys.

Adaptive query execution (AQE) splits skewed joins automatically, and most joins in this library
rely on it. This module covers two cases that AQE does not handle:

* it cannot split a join against an aggregate on the same key (``lookup_join``);
* it detects skew by input bytes, so it misses a small key with a huge output (``fanout_join``).

If one side is within Spark's broadcast threshold, a broadcast join is enough. Otherwise rows are
counted per key, so pass inputs that are cheap to read twice. Each hot key is salted across a grid
of tiles: a left row is replicated across one grid row and a right row across one grid column, so
every combination is joined in exactly one tile. No rows are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachgraph.functions.kernels import iter_tile_parts
from reachgraph.workspace import materialize

# A key with more than HOT_ROWS output rows is split into tiles of about TILE_ROWS rows.
HOT_ROWS = 100_000
TILE_ROWS = 20_000
# Caps the broadcast list of tiled keys. Any key beyond the cap has less output than the listed
# keys, so it accounts for under 1/10,000 of the work and is joined without salting.
MAX_TILED_KEYS = 10_000
# More tiles per task would increase replication without improving load balance.
TILES_PER_TASK = 4

_TILE = ("_row", "_column")


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame, share: float = 1.0) -> bool:
    """Return whether Spark's size estimate is at most ``share`` times the broadcast threshold.

    The estimate is based on file sizes and does not trigger a job. After a join it is far too high,
    which errs on the safe side; materialize the result to check its actual size.
    """
    return (
        _estimate_size_bytes(df)
        <= share * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that handling skew would cost more than it saves."""
    return is_broadcastable(df, share=0.1)


def task_count(df: DataFrame) -> int:
    """Return the target partition count: one per core, or more if the input is large."""
    spark = df.sparkSession
    n_partitions = (
        1
        if is_broadcastable(df)
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_parallelism(df: DataFrame, by: str) -> DataFrame:
    """Repartition a scan that may have too few row groups, so costly per-row work uses all cores."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    uses_all_cores = (
        _estimate_size_bytes(df) >= n_cores * spark._jconf.filesMaxPartitionBytes()
    )
    return df if uses_all_cores or fits_one_task(df) else df.repartition(n_cores, by)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sizes: str | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key. ``how`` is inner or any left join.

    ``sizes`` names a ``lookup`` column with an upper bound on each key's row count, which avoids
    counting ``df`` by key.
    """
    if is_broadcastable(lookup) or fits_one_task(df):
        return df.join(lookup, list(on), how)
    # Spark estimates an aggregate at its input size, but the result is often broadcastable.
    lookup = materialize(lookup)
    if is_broadcastable(lookup):
        return df.join(lookup, list(on), how)
    tiling = (
        _Tiling.for_sizes(lookup, on, sizes) if sizes else _Tiling.for_lookup(df, on)
    )
    return tiling.left(df).join(tiling.right(lookup), tiling.keys, how).drop(*_TILE)


def fanout_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Run a many-to-many inner join with the output balanced across tasks.

    If one side is small, it is broadcast and the other side's matching rows are repartitioned
    across all tasks. Left rows are partitioned by ``spread_by``, if given, so a downstream
    aggregation on those columns avoids a shuffle. The partition count is always explicit;
    otherwise AQE would coalesce small inputs with a high fan-out into one task.
    """
    on = list(on)
    output_cols = [
        *on,
        *(name for name in left.columns + right.columns if name not in on),
    ]

    def broadcast_join(
        df: DataFrame, small_df: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        if not is_broadcastable(df):
            df = df.join(broadcast(small_df), on, "left_semi")
        repartitioned = df.repartition(task_count(df), *by)
        return repartitioned.join(broadcast(small_df), on).select(*output_cols)

    if is_broadcastable(right):
        return broadcast_join(left, right, spread_by)
    if is_broadcastable(left):
        return broadcast_join(right, left, ())
    tiling = _Tiling.for_fanout(left, right, on)
    n_partitions = task_count(left)
    left = tiling.left(left).repartition(n_partitions, *tiling.keys)
    right = tiling.right(right).repartition(n_partitions, *tiling.keys)
    return left.join(right, tiling.keys).select(*output_cols)


def cogroup_tiles(
    buffered: DataFrame,
    streamed: DataFrame,
    n_groups: int,
    n_blocks: int,
    part_index: Column,
    func: Callable[[pd.DataFrame, Iterator[pd.DataFrame]], pd.DataFrame | None],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile's ``buffered`` rows and an iterator over its ``streamed`` parts.

    The ``group`` and ``block`` columns identify a row's tile, and each tile runs in its own task.
    The Python worker keeps only the buffered rows and one part in memory. Parts arrive in
    ``part_index`` order. Group, block and part indices are zero-based.
    """
    input_cols = [df.drop("group", "block").columns for df in (buffered, streamed)]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffered_pdf, parts in iter_tile_parts(batches, *input_cols):
            if (result_pdf := func(buffered_pdf, parts)) is not None:
                yield pa.RecordBatch.from_pandas(
                    result_pdf, arrow_schema, preserve_index=False
                )

    tile_offset = shiftleft(col("block").cast("bigint") * n_groups + col("group"), 32)
    return (
        buffered.withColumn("_place", tile_offset)
        .unionByName(
            streamed.withColumn("_place", tile_offset + part_index + 1),
            allowMissingColumns=True,
        )
        .drop("group", "block")
        .repartitionById(n_groups * n_blocks, shiftright("_place", 32).cast("int"))
        .sortWithinPartitions("_place")
        .mapInArrow(process_partition, schema)
    )


class CachedLookupJoin(AbstractContextManager):
    """Joins one materialized DataFrame to successive lookup tables in an iterative algorithm.

    ``df`` is salted, shuffled and cached once, so later joins shuffle only the lookup tables. It is
    unpersisted when the context exits. If ``df`` is small enough, it is broadcast instead.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]) -> None:
        self._rows, self._on = df, list(on)
        self._tiling = None if is_broadcastable(df) else _Tiling.for_lookup(df, on)
        if self._tiling:
            salted = self._tiling.left(df).repartition(
                task_count(df), *self._tiling.keys
            )
            self._rows = salted.sortWithinPartitions(*self._tiling.keys).persist()

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join to a ``lookup`` table with one row per key."""
        if not self._tiling:
            return broadcast(self._rows).join(lookup, self._on)
        return self._rows.join(self._tiling.right(lookup), self._tiling.keys).drop(
            *_TILE
        )

    def __exit__(self, *exc_info: object) -> None:
        if self._tiling:
            self._rows.unpersist()


class _Tiling:
    """Salting plan that splits hot keys into grids and assigns each side's rows to tiles."""

    def __init__(self, key_counts: DataFrame, on: Sequence[str]) -> None:
        self._on = list(on)
        self._grids = _grids(key_counts, on)
        self.has_tiles = self._grids is not None
        self.keys = [*on, *_TILE] if self.has_tiles else self._on

    @classmethod
    def for_sizes(cls, df: DataFrame, on: Sequence[str], sizes: str) -> _Tiling:
        return cls(
            df.select(*on, col(sizes).alias("_left"), lit(1).alias("_right")), on
        )

    @classmethod
    def for_lookup(cls, df: DataFrame, on: Sequence[str]) -> _Tiling:
        return cls.for_sizes(df.groupBy(*on).count(), on, "count")

    @classmethod
    def for_fanout(
        cls, left: DataFrame, right: DataFrame, on: Sequence[str]
    ) -> _Tiling:
        tagged_keys = left.selectExpr(*on, "true AS _is_left").union(
            right.selectExpr(*on, "false")
        )
        count_exprs = expr("count_if(_is_left) AS _left"), expr(
            "count_if(NOT _is_left) AS _right"
        )
        return cls(tagged_keys.groupBy(*on).agg(*count_exprs), on)

    def left(self, df: DataFrame) -> DataFrame:
        return self._place(df, "_row", "_column")

    def right(self, df: DataFrame) -> DataFrame:
        return self._place(df, "_column", "_row")

    def _place(self, df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        if not self.has_tiles:
            return df
        n_salts, n_replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (salt_col, replica_col)
        )
        # Use a content hash instead of a random salt so a retried row maps to the same tile.
        # Include the partition ID so that duplicate rows are also spread across tiles.
        hash_cols = (
            to_json(name) if "map<" in dtype else name for name, dtype in df.dtypes
        )
        salt = xxhash64(*hash_cols, spark_partition_id())
        return (
            df.join(self._grids, self._on, "left")
            .withColumn(salt_col, pmod(salt, n_salts).cast("int"))
            .withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))
            .drop("_rows", "_columns")
        )


def _grids(key_counts: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the grid dimensions for each hot key, or None if there are no hot keys."""
    max_tiles = TILES_PER_TASK * task_count(key_counts)
    grids = materialize(
        key_counts.withColumn("_output", expr("double(_left) * _right"))
        .where(col("_output") > HOT_ROWS)
        .orderBy(desc("_output"))
        .limit(MAX_TILED_KEYS)
        .withColumn("_tiles", expr(f"least(ceil(_output / {TILE_ROWS}), {max_tiles})"))
        # Near-square tiles minimize input row replication.
        .withColumn(
            "_columns", expr("least(floor(sqrt(_tiles * _right / _left)), _tiles)")
        )
        .withColumn("_columns", expr("int(greatest(_columns, 1))"))
        .selectExpr(*on, "int(ceil(_tiles / _columns)) AS _rows", "_columns")
    )
    return None if grids.isEmpty() else broadcast(grids)
