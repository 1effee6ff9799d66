"""Approximate search for short passages within a task, using q-gram filtering and banded alignment.

A passage of m characters that matches with at most k edits shares m + 1 - q(k + 1) q-grams with
the text (Jokinen and Ukkonen, 1991), all on k + 1 adjacent diagonals. Counting shared q-grams
in overlapping bands of diagonals therefore has no false negatives (Rasmussen et al., 2006).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from reachgraph.llm.characters import ngram_hashes
from reachgraph.llm.tasks import concat_ranges

SLOT_BITS = 22
# To bound memory, a text segment is split in half if it exceeds this length or q-gram hit count.
MAX_STRETCH = 1 << 18
MAX_HITS = 2_000_000
# Number of bands aligned per batch.
ALIGNED_BANDS = 4_096


class PassageIndex(NamedTuple):
    q: int
    passages: np.ndarray  # one zero-padded row of code points per passage
    lengths: np.ndarray
    budgets: np.ndarray  # maximum edit distance per passage
    is_used: np.ndarray  # whether each hash table slot contains a q-gram
    slot_starts: np.ndarray  # offset of each slot's q-grams in the next two arrays
    gram_passages: np.ndarray
    gram_offsets: np.ndarray


def build_index(
    passages: Sequence[np.ndarray], max_edits: Sequence[int], q: int
) -> PassageIndex:
    lengths = np.array([len(passage) for passage in passages])
    matrix = np.zeros((len(passages), lengths.max()), np.uint32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.concatenate(passages)
    rows, offsets = np.nonzero(np.arange(matrix.shape[1]) <= lengths[:, None] - q)
    slots = _qgram_slots(matrix.ravel(), q)[rows * matrix.shape[1] + offsets]
    order = np.argsort(slots, kind="stable")
    counts = np.bincount(slots, minlength=1 << SLOT_BITS)
    starts, rows, offsets = (
        values.astype(np.int32)
        for values in (np.append(0, np.cumsum(counts)), rows[order], offsets[order])
    )
    return PassageIndex(
        q, matrix, lengths, np.array(max_edits), counts > 0, starts, rows, offsets
    )


def _qgram_slots(code_points: np.ndarray, q: int) -> np.ndarray:
    return (ngram_hashes(code_points, q)[-1] >> (32 - SLOT_BITS)).astype(np.intp)


def search(
    texts: Sequence[np.ndarray], index: PassageIndex
) -> Iterator[tuple[int, ...]]:
    """Yield ``text, passage, edits, start, end`` for the best match in each matching band."""
    # No match can span this much padding, so the texts can be concatenated and searched together.
    padding = np.zeros(_max_band_span(index), np.uint32)
    stream = np.concatenate(
        [part for text in texts for part in (padding, text)] + [padding]
    )
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes + len(padding)) - sizes
    for passages, diagonals in _find_candidate_bands(
        stream, len(padding), len(stream), index
    ):
        for batch_start in range(0, len(passages), ALIGNED_BANDS):
            batch = slice(batch_start, batch_start + ALIGNED_BANDS)
            passage, edits, start, end = _align(
                stream, passages[batch], diagonals[batch], index
            )
            text = np.searchsorted(offsets, (start + end) // 2, "right") - 1
            start, end = (
                np.clip(bound - offsets[text], 0, sizes[text]) for bound in (start, end)
            )
            yield from zip(
                *(values.tolist() for values in (text, passage, edits, start, end))
            )


def _band_half_width(index: PassageIndex) -> int:
    return int(index.budgets.max()) + 1


def _max_band_span(index: PassageIndex) -> int:
    """Return the maximum number of text characters that one band can cover."""
    return index.passages.shape[1] + 3 * _band_half_width(index)


def _find_candidate_bands(
    stream: np.ndarray, start: int, end: int, index: PassageIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the passage and first diagonal of each band that meets the q-gram lemma's threshold."""
    max_span = _max_band_span(index)
    half_width = _band_half_width(index)
    can_split = end - start > 4 * max_span
    should_split = can_split and end - start > MAX_STRETCH
    if not should_split:
        slots = _qgram_slots(stream[start:end], index.q)
        positions = np.flatnonzero(index.is_used.take(slots))
        slot_starts = index.slot_starts.take(slots[positions])
        counts = index.slot_starts.take(slots[positions] + 1) - slot_starts
        should_split = can_split and counts.sum() > MAX_HITS
    if should_split:
        middle = (start + end) // 2
        yield from _find_candidate_bands(stream, start, middle + max_span, index)
        yield from _find_candidate_bands(stream, middle, end, index)
        return

    grams = concat_ranges(slot_starts, counts)
    diagonals = np.repeat(positions + start, counts) - index.gram_offsets.take(grams)
    # A band is two adjacent bins of diagonals, so each band overlaps the next by half.
    bins = (
        index.gram_passages.take(grams).astype(np.int64) << 32 | diagonals // half_width
    )
    bins.sort()
    first_hit = np.flatnonzero(np.diff(bins, prepend=-1))
    unique_bins = bins[first_hit]
    passages = unique_bins >> 32
    min_hits = (index.lengths + 1 - index.q * (index.budgets + 1)).take(passages)
    last_hit = first_hit + min_hits - 1
    is_candidate = (last_hit < len(bins)) & (
        bins.take(last_hit, mode="clip") <= unique_bins + 1
    )
    # A match may extend into the bin before its first q-gram, so include that bin in the alignment.
    yield passages[is_candidate], (
        (unique_bins[is_candidate] & 0xFFFFFFFF) - 1
    ) * half_width


def _align(
    stream: np.ndarray, passages: np.ndarray, diagonals: np.ndarray, index: PassageIndex
) -> tuple[np.ndarray, ...]:
    """Align each full passage within its band and return matches as ``passage, edits, start, end``.

    Each DP cell stores ``edits * width + start diagonal``, so the minimum also tracks the start.
    """
    width = 3 * _band_half_width(index)
    offsets = np.arange(width)
    lengths = index.lengths[passages]
    text = stream.take(
        diagonals[:, None] + np.arange(_max_band_span(index)), mode="clip"
    )
    costs = np.tile(offsets, (len(passages), 1))
    for row, chars in enumerate(index.passages[passages].T):
        next_costs = costs + width * (text[:, row : row + width] != chars[:, None])
        next_costs[:, :-1] = np.minimum(next_costs[:, :-1], costs[:, 1:] + width)
        next_costs = (
            np.minimum.accumulate(next_costs - offsets * width, axis=1)
            + offsets * width
        )
        costs = np.where(row < lengths[:, None], next_costs, costs)
    edits, start = np.divmod(costs.min(axis=1), width)
    alignments = (
        passages,
        edits,
        diagonals + start,
        diagonals + costs.argmin(axis=1) + lengths,
    )
    return tuple(values[edits <= index.budgets[passages]] for values in alignments)
