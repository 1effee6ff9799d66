"""Ranking within groups of any size. ``order_by`` must end in columns that break every tie."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from reachgraph.functions.measures import quantize_score
from reachgraph.operators.skew import fits_one_task
from reachgraph.workspace import materialize

Order = Sequence[Column | str]


def order_by_score_desc(score_col: str, *tie_breakers: Column | str) -> Order:
    """Build a sort order: descending by score at six decimal places, then by the tie breakers."""
    return [quantize_score(score_col).desc(), *tie_breakers]


def with_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Order, rank_col: str = "rank"
) -> DataFrame:
    """Add a 1-based bigint rank within each group, without sorting a large group in one task.

    Rows are range-partitioned and sorted, so a large group spans many partitions. A row's rank is
    its position among the group's rows in its partition, plus the group's row count in earlier
    partitions. The sorted rows are materialized because range bounds are sampled and would differ
    on recomputation.
    """
    if fits_one_task(df):
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        return df.withColumn(rank_col, row_number().over(window).cast("bigint"))
    sorted_df = materialize(
        df.orderBy(*group_by, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # Wrap the join key in a struct so that null group values also match.
    sorted_df = sorted_df.withColumn("_run", struct(*group_by, "_slice"))
    # This window processes one row per range partition, regardless of group size.
    running_window = Window.partitionBy(
        *(f"_run.{column}" for column in group_by)
    ).orderBy("_run._slice")
    offsets = (
        sorted_df.groupBy("_run")
        .agg(count("*").alias("_size"), F.max("_place").alias("_last"))
        .select(
            "_run", (F.sum("_size").over(running_window) - col("_last")).alias("_shift")
        )
    )
    rank = col("_place") + col("_shift")
    return sorted_df.join(offsets, "_run").select(*df.columns, rank.alias(rank_col))


def with_row_number(df: DataFrame, key: Sequence[str], output_col: str) -> DataFrame:
    """Number wide rows from 1 in the order of a unique ``key``. Only the key columns are sorted."""
    return df.join(
        materialize(with_rank(df.select(*key), [], key, output_col)), list(key)
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based int rank.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle,
    so a large group is never shuffled in full. Larger limits fall back to ``with_rank``.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        ranked = with_rank(df, group_by, order_by, rank_col)
    else:
        candidates = df if group_by else df.orderBy(*order_by).limit(max(limit, 0))
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        ranked = candidates.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def get_max_value(df: DataFrame, column: str) -> int:
    """Return the maximum of an integer column, such as ``top_count``, or 0 if it has no values."""
    return df.agg(F.max(column)).first()[0] or 0
