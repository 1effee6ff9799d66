"""Similarity measures over the pair sums ``n, dot, sum_a, sum_b, sq_a, sq_b``, and ranking keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    sqrt,
    try_divide,
    when,
)


def _cast_to_doubles(*names: str) -> list[Column]:
    return [col(name).cast("double") for name in names]


def _normalize_product(product: Column, sq_norm_a: Column, sq_norm_b: Column) -> Column:
    # Take a single square root to preserve exact ties: 3 / (sqrt(6) * sqrt(6)) would exceed 0.5.
    ratio = try_divide(product, sqrt(sq_norm_a * sq_norm_b))
    zero = lit(0.0)
    return greatest(least(coalesce(nanvl(ratio, zero), zero), lit(1.0)), lit(-1.0))


def cosine() -> Column:
    """Compute the cosine similarity of a pair's co-ratings; 0 when either side is all zeros."""
    return _normalize_product(*_cast_to_doubles("dot", "sq_a", "sq_b"))


def pearson() -> Column:
    """Compute the Pearson correlation of a pair's co-ratings; 0 when either side is constant."""
    n, dot, sum_a, sum_b, sq_a, sq_b = _cast_to_doubles(
        "n", "dot", "sum_a", "sum_b", "sq_a", "sq_b"
    )
    zero = lit(0.0)
    return _normalize_product(
        n * dot - sum_a * sum_b,
        greatest(n * sq_a - sum_a * sum_a, zero),
        greatest(n * sq_b - sum_b * sum_b, zero),
    )


def quantize_score(score_col: str) -> Column:
    """Quantize a score to whole millionths so that summation order cannot affect a ranking.

    A sort evaluates this at every comparison, where Spark's decimal-based rounding is too slow.
    """
    scaled = col(score_col) * 1e6
    return when(F.abs(scaled) < 2.0**52, floor(scaled + 0.5)).otherwise(scaled)


def in_test_fold(*id_cols: str, folds: int = 5) -> Column:
    """Flag rows whose ids sum to a multiple of ``folds``, for a deterministic train/test split."""
    remainders = [pmod(name, lit(folds)) for name in id_cols]
    return sum(remainders[1:], remainders[0]) % folds == 0
