"""Fixed-depth suffix array construction using distributed prefix doubling with discarding.

See Manber and Myers, "Suffix arrays" (1993), and Dementiev et al., "Better external memory suffix
array construction" (2008).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, explode, expr, lit, sequence

from reachgraph.llm.runs import rank_duplicate_keys

# The first sort compares up to this many bytes of each suffix directly.
HEAD_BYTES = 32


def _prefix_lengths(length: int) -> list[int]:
    """Return ascending prefix lengths, each at most twice the previous one, e.g. 25, 50, 100."""
    return (
        [length]
        if length <= HEAD_BYTES
        else [*_prefix_lengths((length + 1) // 2), length]
    )


def _is_rank_needed(shifts: Sequence[int]) -> Column:
    """Build a predicate for whether passes with these shifts need the rank at ``offset``."""
    deltas = {0}
    for shift in shifts:
        deltas |= {delta + shift for delta in deltas}
    conditions = (
        expr(f"offset - {delta} BETWEEN 0 AND windows - 1") for delta in sorted(deltas)
    )
    return array_contains(array(*conditions), True)


def find_repeated_suffixes(
    texts: DataFrame, ids: Sequence[str], length: int
) -> DataFrame:
    """Find suffixes of the binary ``data`` that share their first ``length`` bytes with another.

    Returns ``ids``, the suffix's ``offset``, its ``rank`` in byte order to that depth, and
    ``leads``, which marks the first suffix of each rank, ordered by ids and offset.

    Each pass pairs a position's rank with the rank at a later offset, then sorts and re-ranks the
    pairs, which doubles the depth. A suffix is discarded once its rank is unique or its paired
    suffix has been discarded, so it is only sorted until it is unique or reaches the target depth.
    """
    depths = _prefix_lengths(length)
    shifts = [next_depth - depth for depth, next_depth in zip(depths, depths[1:])]
    position_cols = [*ids, "offset"]
    prefixes = (
        texts.withColumn("windows", F.length("data") - length + 1)
        .filter("windows > 0")
        .withColumn("offset", explode(sequence(lit(0), F.length("data") - depths[0])))
        .filter(_is_rank_needed(shifts))
        .selectExpr(
            *position_cols,
            "windows",
            f"substring(data, offset + 1, {depths[0]}) AS head",
        )
    )
    ranked = rank_duplicate_keys(prefixes, ["head"])
    for pass_number, shift in enumerate(shifts, 1):
        is_needed = _is_rank_needed(shifts[pass_number:])
        current = ranked.selectExpr(*position_cols, "windows", "rank AS here")
        shifted = ranked.selectExpr(
            *ids, f"offset - {shift} AS offset", "windows", "rank AS ahead"
        )
        pairs = current.filter(is_needed).join(
            shifted.filter(is_needed).drop("windows"), position_cols
        )
        ranked = rank_duplicate_keys(pairs, ["here", "ahead"])
    return ranked.select(*position_cols, "rank", "leads")
