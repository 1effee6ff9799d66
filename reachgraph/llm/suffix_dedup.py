"""Exact substring deduplication using a distributed suffix array.

A *window* is the first ``length`` bytes of a suffix. Sorting one row per byte would shuffle on the
order of 100 times the corpus size, so two lossless prefilters prune the suffixes first.

Each prefilter selects a *minimizer* (the ``core`` column) from the window's content alone, so equal
windows have equal minimizers. Adjacent windows usually share a minimizer, and those that do form a
content-defined *chunk*. This allows two optimizations:

* if no other distinct chunk shares a chunk's minimizer, its suffixes are unique and skip the sort;
* among identical chunks, only the earliest is sorted, and the rest are marked as duplicates.

Chunks are considered identical when the 64-bit hashes of both their minimizers and their bytes
match. Minimizers follow the mod-minimizer scheme of Groot Koerkamp and Pibiri (2024).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, sort_array, struct, when
from xxhash import xxh3_64_intdigest

from reachgraph.llm.documents import (
    KEY,
    text_as_bytes,
    assign_document_keys,
    unpack_rows,
)
from reachgraph.llm.prefix_doubling import find_repeated_suffixes
from reachgraph.llm.tasks import (
    batch_udf,
    chunked,
    job_step,
    map_batches,
    concat_ranges,
    run_starts,
    take_columns,
)
from reachgraph.workspace import materialize

MIN_LENGTH = 16
# Long texts are chunked in blocks of at most this many windows.
BLOCK_WINDOWS = 1 << 17

# ``start`` is a span's byte offset in its document; ``offset`` is a chunk's offset in that span.
_SPAN_KEY = [*KEY, "start"]
_CHUNK_SCHEMA = "doc bigint, variant bigint, start int, offset int, windows int"
_FINE_STRIDE = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


def remove_repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs earlier.

    The earlier occurrence may be in a previous document or in the same one. Occurrences may
    overlap, never cross document boundaries, and are matched against the original input. Adds
    these columns to each ``doc_id, text`` row:

    ``n_bytes``, ``n_removed``  the text size and the number of bytes removed;
    ``removed_spans``           the maximal removed spans, as byte ranges ``[start, end)``;
    ``kept_bytes``              the remaining bytes;
    ``kept_text``               the remaining bytes as text, with partial characters dropped.

    Null text is treated as empty and yields a null ``kept_text``. Texts are never truncated.
    Null IDs sort last. Rows with the same ID and text count as one document and are not
    deduplicated against each other. Other columns pass through unless an output column has the
    same name. Empty input yields empty output.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"The length must be at least {MIN_LENGTH} bytes.")
    corpus = assign_document_keys(docs)
    with job_step(docs.sparkSession) as step:
        repeats_df = _find_repeated_windows(
            corpus.texts.withColumn("start", lit(0)), length
        )
        span = expr(
            f"(start + offset AS start, start + offset + windows + {length - 1} AS end)"
        )
        duplicate_spans_df = step.keep(
            repeats_df.groupBy(*KEY).agg(sort_array(collect_set(span)).alias("spans"))
        )
    remove_spans_udf = batch_udf(
        _cut_spans,
        "spans array<struct<start: int, end: int>>, data binary, text string",
    )
    deduped_df = corpus.rows.join(duplicate_spans_df, KEY, "left").select(
        "row",
        remove_spans_udf(text_as_bytes(), "spans.start", "spans.end").alias("cut"),
    )
    n_bytes = F.length(text_as_bytes()).cast("bigint")
    return unpack_rows(
        deduped_df,
        n_bytes=n_bytes,
        n_removed=n_bytes - F.length("cut.data"),
        removed_spans=col("cut.spans"),
        kept_bytes=col("cut.data"),
        kept_text=when(col("row.text").isNotNull(), col("cut.text")),
    )


def _find_repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return the start position and window count of each run of previously seen windows."""
    coarse_duplicates_df, spans_df = _prefilter_chunks(
        texts, length, stride=(length - 7) // 2
    )
    fine_duplicates_df, spans_df = _prefilter_chunks(spans_df, length, _FINE_STRIDE)
    suffixes_df = find_repeated_suffixes(spans_df, _SPAN_KEY, length)
    repeats_df = suffixes_df.filter("NOT leads").selectExpr(
        *_SPAN_KEY, "offset", "1 AS windows"
    )
    return repeats_df.union(coarse_duplicates_df).union(fine_duplicates_df)


def _prefilter_chunks(
    spans_df: DataFrame, length: int, stride: int
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate chunks and the candidate spans that still need the suffix sort."""

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            blocks = (
                (row_idx, offset, data[offset : offset + BLOCK_WINDOWS + length - 1])
                for row_idx, data in enumerate(batch["data"].to_pylist())
                for offset in range(0, len(data) - length + 1, BLOCK_WINDOWS)
            )
            for block_group in chunked(blocks, lambda block: len(block[2])):
                row_indices, starts, texts = zip(*block_group)
                block_indices, chunks = _split_into_chunks(texts, length, stride)
                chunks["offset"] += np.array(starts)[block_indices]
                yield take_columns(
                    batch, _SPAN_KEY, np.array(row_indices)[block_indices]
                ) | chunks

    chunks_df = map_batches(
        spans_df.select(*_SPAN_KEY, "data"),
        generate_chunks,
        f"{_CHUNK_SCHEMA}, core bigint, digest bigint",
    ).orderBy("core", "digest", *_SPAN_KEY, "offset")
    matches_df = materialize(
        map_batches(chunks_df, _shared_pieces, f"{_CHUNK_SCHEMA}, is_copy boolean")
    )
    candidates_df = (
        matches_df.filter("NOT is_copy")
        .groupBy(*_SPAN_KEY)
        .agg(collect_set(struct("offset", "windows")).alias("pieces"))
    )
    # Bind the text to a lambda variable to avoid copying it out of the row for every chunk.
    extract_expr = f"""inline(transform(array(data), text -> transform(pieces, piece -> struct(
        start + piece.offset AS start,
        substring(text, piece.offset + 1, piece.windows + {length - 1}) AS data)))[0])"""
    candidate_spans_df = spans_df.join(candidates_df, _SPAN_KEY).selectExpr(
        *KEY, extract_expr
    )
    return matches_df.filter("is_copy").drop("is_copy"), materialize(candidate_spans_df)


def _split_into_chunks(
    texts: tuple[bytes, ...], length: int, stride: int
) -> tuple[np.ndarray, dict]:
    """Split texts into chunks of up to ``stride`` windows.

    Returns each chunk's source text index and a dict of chunk columns.
    """
    data = b"".join(texts)
    text_sizes = np.array([len(text) for text in texts])
    text_starts = np.cumsum(text_sizes) - text_sizes
    window_pos = concat_ranges(text_starts, text_sizes - length + 1)

    # Find the minimum hash over each window's 8-byte words. The low 32 bits store its position.
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    min_hashes = words * _HASH_MULTIPLIER & _HIGH_32_BITS_MASK | np.arange(
        len(words), dtype=np.uint64
    )
    width = 1
    target_width = (length - 7) // stride * stride
    while width < target_width:
        step = min(width, target_width - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    remainders = np.arange(target_width) % stride
    minimizer_pos = (
        window_pos + remainders[min_hashes[window_pos].astype(np.uint32) - window_pos]
    )

    first_idx = np.flatnonzero(np.diff(minimizer_pos, prepend=-1))
    chunk_pos = window_pos[first_idx]
    minimizer_pos = minimizer_pos[first_idx]
    n_windows = np.diff(first_idx, append=len(window_pos))
    text_indices = np.searchsorted(text_starts, chunk_pos, "right") - 1

    def hash_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        digests = [
            xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
        ]
        return np.array(digests, np.uint64).view(np.int64)

    return text_indices, {
        "offset": chunk_pos - text_starts[text_indices],
        "windows": n_windows,
        "core": hash_ranges(minimizer_pos, minimizer_pos + length - stride + 1),
        "digest": hash_ranges(chunk_pos, chunk_pos + n_windows + length - 1),
    }


def _shared_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Filter sorted chunks to duplicates and first occurrences that share a minimizer."""
    for batch in batches:
        is_first = run_starts(batch, ["core", "digest"])
        minimizer_ids = np.cumsum(run_starts(batch, ["core"])) - 1
        is_shared = np.bincount(minimizer_ids[is_first]) > 1
        # A minimizer's run may cross a batch boundary, so defer those chunks to the suffix sort.
        is_shared[[0, -1]] = True
        indices = np.flatnonzero(~is_first | is_shared[minimizer_ids])
        columns = take_columns(batch, [*_SPAN_KEY, "offset", "windows"], indices)
        yield columns | {"is_copy": ~is_first[indices]}


def _cut_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> list[dict]:
    """Remove each text's sorted spans, merging any that overlap or are adjacent."""
    results = []
    for data, span_starts, span_ends in zip(texts.to_pylist(), starts, ends):
        spans = []
        if span_starts.is_valid:
            span_starts = span_starts.values.to_numpy()
            max_ends = np.maximum.accumulate(span_ends.values.to_numpy())
            has_gap = span_starts[1:] > max_ends[:-1]
            is_first = np.append(True, has_gap)
            is_last = np.append(has_gap, True)
            spans = list(
                zip(span_starts[is_first].tolist(), max_ends[is_last].tolist())
            )
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        kept_parts = [data[a:b] for a, b in zip(bounds[::2], bounds[1::2])]
        text = "".join(part.decode(errors="ignore") for part in kept_parts)
        results.append({"spans": spans, "data": b"".join(kept_parts), "text": text})
    return results
