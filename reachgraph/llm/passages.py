"""Detection of duplicate word sequences, regardless of paragraph boundaries.

A *window* is a fixed number of consecutive words and may cross line breaks. Identical windows have
the same smallest shingle, their *minimizer* (the ``minimum`` column). A *chunk* is a run of
consecutive windows that share a minimizer.

1. Sort the chunks. If a chunk equals an earlier one, all of its windows are duplicates.
2. The first occurrence of each window is in one of the remaining chunks. Where several of those
   share a minimizer, sort their individual windows.

This finds every duplicate, and a duplicated text costs one row per chunk instead of one per word.
Both sorts use range partitioning, which spreads a frequent passage across tasks to avoid skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from xxhash import xxh3_64_intdigest

from reachgraph.llm.documents import KEY
from reachgraph.llm.tasks import (
    chunked,
    job_step,
    map_batches,
    concat_ranges,
    run_starts,
    take_columns,
)
from reachgraph.workspace import materialize

SPANS = "array<struct<start: int, n_windows: int>>"

_PLACE = [*KEY, "start"]
_PLACE_TYPES = "doc bigint, variant bigint, start int"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_HALF = np.uint64(2**32 - 1)


def find_repeated_windows(texts: DataFrame, size: int) -> DataFrame:
    """Return ``KEY`` and the ``spans`` of each text's windows that duplicate earlier ones.

    A span is ``n_windows`` consecutive windows from word offset ``start``; spans share no windows.
    Windows have ``size`` words, with A-Z lowercased, and are compared by 64-bit hashes.
    """

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for word_batch in _WordBatch.in_chunks(batch, size):
                yield word_batch.pieces()

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for word_batch in _WordBatch.in_chunks(batch, size):
                yield word_batch.windows(word_batch.batch["spans"])

    with job_step(texts.sparkSession) as step:
        chunk_ddl = f"{_PLACE_TYPES}, n_windows int"
        chunks = map_batches(
            texts, extract_chunks, f"{chunk_ddl}, minimum bigint, hash bigint"
        )
        chunks = materialize(chunks).orderBy("minimum", "hash", *_PLACE)
        chunks = materialize(
            map_batches(chunks, _sift_pieces, f"{chunk_ddl}, is_copy boolean")
        )

        candidates = texts.join(
            materialize(_group_spans_by_text(chunks.filter("NOT is_copy"))), KEY
        )
        window_ddl = f"{_PLACE_TYPES}, hash bigint"
        windows = materialize(
            map_batches(candidates, extract_windows, window_ddl)
        ).orderBy("hash", *_PLACE)
        windows = materialize(
            map_batches(windows, _sift_windows, f"{window_ddl}, is_copy boolean")
        )
        # Skew is bounded: each hash has at most one row per batch here, however often it occurs.
        row_number = F.row_number().over(Window.partitionBy("hash").orderBy(*_PLACE))
        boundary_windows = windows.filter("NOT is_copy").withColumn(
            "is_copy", row_number > 1
        )
        window_spans = windows.union(boundary_windows).select(
            *_PLACE, lit(1), "is_copy"
        )
        return step.keep(
            _group_spans_by_text(chunks.union(window_spans).filter("is_copy"))
        )


def _sift_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Filter sorted chunks to duplicates and those that may share windows with a distinct chunk."""
    for batch in batches:
        is_first = run_starts(batch, ["minimum", "hash"])
        group_ids = np.cumsum(run_starts(batch, ["minimum"])) - 1
        is_shared = np.bincount(group_ids[is_first]) > 1
        # The first and last minimizers may also appear in an adjacent batch.
        is_shared[[0, -1]] = True
        indices = np.flatnonzero(~is_first | is_shared[group_ids])
        yield take_columns(batch, [*_PLACE, "n_windows"], indices) | {
            "is_copy": ~is_first[indices]
        }


def _sift_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Filter sorted windows to duplicates and the first row of each hash at a batch boundary."""
    for batch in batches:
        is_first = run_starts(batch, ["hash"])
        keep_mask = ~is_first
        keep_mask[np.flatnonzero(is_first)[[0, -1]]] = True
        indices = np.flatnonzero(keep_mask)
        yield take_columns(batch, [*_PLACE, "hash"], indices) | {
            "is_copy": ~is_first[indices]
        }


def _group_spans_by_text(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*KEY).agg(expr("collect_list((start, n_windows)) AS spans"))


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = first * _MULTIPLIER
    mixed += second
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining its halves, which may overlap."""
    if width == 1:
        return values
    shift = width // 2
    halves = _reduce_sliding_windows(values, width - shift, combine)
    return combine(halves[:-shift], halves[shift:])


class _WordBatch:
    """A batch of tokenized texts, concatenated and hashed into half-window ``shingles``."""

    def __init__(self, batch: pa.RecordBatch, texts: list[list], size: int) -> None:
        self.batch, self.size = batch, size
        self.counts = np.array([len(words) for words in texts])
        self.offsets = np.cumsum(self.counts) - self.counts
        hashes = np.concatenate(
            [
                np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
                for words in texts
            ]
        )
        self.shingles = _reduce_sliding_windows(
            hashes, size - size // 2, _combine_hashes
        )

    @classmethod
    def in_chunks(cls, batch: pa.RecordBatch, size: int) -> Iterator[_WordBatch]:
        """Split the batch into sub-batches, skipping those without a full window."""
        offset = 0
        for sub_batch in chunked(batch["data"].to_pylist()):
            texts = [data.lower().split() for data in sub_batch]
            if max(map(len, texts)) >= size:
                yield cls(batch.slice(offset, len(sub_batch)), texts, size)
            offset += len(sub_batch)

    def pieces(self) -> dict:
        """Return the position, ``n_windows``, ``minimum`` and ``hash`` of every chunk."""
        windows = concat_ranges(
            self.offsets, np.maximum(self.counts - self.size + 1, 0)
        )
        # Pack each position into the low 32 bits so that the minimum also gives the argmin.
        packed = self.shingles & ~_LOW_HALF | np.arange(
            len(self.shingles), dtype=np.uint64
        )
        argmins = (
            _reduce_sliding_windows(packed, self.size // 2 + 1, np.minimum)[windows]
            & _LOW_HALF
        )
        boundaries = np.flatnonzero(np.append(True, argmins[1:] != argmins[:-1]))
        starts = windows[boundaries]
        counts = np.diff(boundaries, append=len(windows))
        # The first and last windows of a chunk cover all of its words.
        endpoint_hashes = _combine_hashes(
            self._hashes(starts), self._hashes(starts + counts - 1)
        )
        return self._places(starts) | {
            "n_windows": counts,
            "minimum": self.shingles[argmins[boundaries]].view(np.int64),
            "hash": _combine_hashes(endpoint_hashes, counts.astype(np.uint64)).view(
                np.int64
            ),
        }

    def windows(self, spans: pa.ListArray) -> dict:
        """Return the position and ``hash`` of every window in each text's ``spans``."""
        starts, counts = (column.to_numpy() for column in spans.flatten().flatten())
        offsets = np.repeat(self.offsets, spans.value_lengths().to_numpy())
        windows = concat_ranges(offsets + starts, counts)
        return self._places(windows) | {"hash": self._hashes(windows).view(np.int64)}

    def _hashes(self, windows: np.ndarray) -> np.ndarray:
        return _combine_hashes(
            self.shingles[windows], self.shingles[windows + self.size // 2]
        )

    def _places(self, windows: np.ndarray) -> dict:
        rows = self.offsets.searchsorted(windows, "right") - 1
        return take_columns(self.batch, KEY, rows) | {
            "start": windows - self.offsets[rows]
        }
