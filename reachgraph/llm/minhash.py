"""Word shingling, MinHash signatures and LSH banding for similarity search.

Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct
``width``-word sequences. A shorter text has one shingle, and a text without words has none.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from reachgraph.llm.tasks import chunked

# Signatures store 16 bits of each minimum. Accidental collisions can only add candidates.
HASH_TYPE = np.dtype("<u2")
SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature binary"

Counts = int | np.ndarray


class Banding(NamedTuple):
    """LSH banding parameters. Two texts collide in a band when all its ``rows`` hashes match."""

    bands: int
    rows: int
    # Number of bands each text may skip, since similar texts collide in more than this many.
    spare: int


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the probability of at most ``successes`` successes in ``trials`` trials."""
    return sum(
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(min(successes, trials) + 1)
    )


def tune_banding(
    threshold: float, miss: float, num_hashes: int, spare: int = 0
) -> Banding:
    """Return the most selective banding with a false negative rate <= ``miss`` at the threshold.

    The bound holds even if each text skips ``spare`` bands. More similar pairs are missed far less.
    """
    if not (0 < threshold <= 1 and 0 < miss < 1):
        raise ValueError(
            "The threshold and the miss probability must lie between 0 and 1."
        )
    for rows in range(num_hashes, 0, -1):
        bands, min_collisions = num_hashes // rows, 0
        while binomial_cdf(min_collisions, bands, threshold**rows) <= miss:
            min_collisions += 1
        if min_collisions > spare:
            return Banding(bands, rows, spare=min_collisions - 1)
    raise ValueError(
        f"{num_hashes} hashes are too few for a miss probability of {miss}."
    )


def odd_constants(count: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(b"", seed) | 1 for seed in range(count)], np.uint64
    )


def _hash_shingles(text: bytes, weights: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes. The text must contain a word."""
    words = text.lower().split()
    words += [b""] * (len(weights) - len(words))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.correlate(word_hashes, weights)
    hashes.sort()
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


def hash_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    weights = odd_constants(width)
    return [_hash_shingles(text, weights) for text in texts]


def sketch(texts: Sequence[bytes], width: int, num_hashes: int) -> dict:
    """Compute ``SKETCH_SCHEMA`` columns for non-blank texts. Equal shingle sets share a digest."""
    sets = hash_shingle_sets(texts, width)
    multipliers = odd_constants(num_hashes).astype(np.uint32)
    signatures = []
    for chunk in chunked(sets):
        sizes = np.array([len(hashes) for hashes in chunk])
        starts = np.cumsum(sizes) - sizes
        values = (np.concatenate(chunk) >> np.uint64(32)).astype(np.uint32) | np.uint32(
            1
        )
        minima = np.array(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
        )
        signatures += [
            row.tobytes() for row in (minima.T >> 1).astype(HASH_TYPE, order="C")
        ]
    return {
        "n_shingles": [len(hashes) for hashes in sets],
        "digest": [xxh3_128_digest(hashes) for hashes in sets],
        "signature": signatures,
    }


def signature_matrix(signatures: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), HASH_TYPE).reshape(len(signatures), -1)


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the exact shingle set of a text, without hashing."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def meets_jaccard_threshold(
    threshold: Fraction, overlap: Counts, size_sum: Counts
) -> bool | np.ndarray:
    """Check for Jaccard similarity >= ``threshold``, given intersection and summed set sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def are_similar(left: set, right: set, threshold: Fraction) -> bool:
    return meets_jaccard_threshold(threshold, len(left & right), len(left) + len(right))
