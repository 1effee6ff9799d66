"""Skew-safe group counts that avoid shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from reachgraph.operators.skew import lookup_join


def with_group_size(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add each group's row count by a join, as a window would shuffle a large group to one task."""
    sizes = df.groupBy(*group_cols).agg(count("*").alias(output_col))
    return lookup_join(df, sizes, group_cols, sizes=output_col)
