"""Exact and near-duplicate paragraph removal using MinHash LSH."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from reachgraph.llm.documents import (
    KEY,
    text_as_bytes,
    assign_document_keys,
    unpack_rows,
)
from reachgraph.llm.linking import (
    CandidateFilter,
    assign_lsh_buckets,
    first_position_per_component,
    deduplicate_sketches,
    link_components,
)
from reachgraph.llm.minhash import SKETCH_SCHEMA, binomial_cdf, sketch, tune_banding
from reachgraph.llm.passages import SPANS, find_repeated_windows
from reachgraph.llm.tasks import batch_udf, chunked, job_step, map_batches, take_columns
from reachgraph.workspace import materialize

# Number of paragraphs sketched at a time, regardless of document size.
SKETCH_PARAGRAPHS = 10_000


def remove_repeated_paragraphs(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    min_words: int = 20,
    miss: float = 1e-3,
    hashes: int = 84,
    passage_words: int = 0,
) -> DataFrame:
    """Deduplicate paragraphs, keeping the first one in each cluster of similar paragraphs.

    A paragraph is a non-blank line. Two are linked when their sets of ``width``-word shingles have
    an exact Jaccard similarity of at least ``threshold``, and clusters are the connected
    components. Banding is tuned for a false negative rate of at most ``miss`` at the threshold;
    exact duplicates are never missed. A run of consecutive duplicates is removed only if it totals
    at least ``min_words`` words, which preserves isolated headings and greetings.
    Takes rows of ``doc_id, text`` and adds:

    ``n_paragraphs``, ``n_removed``  the original and removed paragraph counts;
    ``removed``                      each removed paragraph's zero-based ``line``, with the
                                     ``source_doc_id`` and ``source_line`` of its cluster's first;
    ``kept_text``                    the remaining lines.

    A duplicated passage often starts and ends inside otherwise unique paragraphs. If
    ``passage_words`` is positive, every sequence of that many words that occurs earlier in the
    input is also removed, across line breaks. ``n_removed`` then includes the paragraphs trimmed
    this way, and ``passages`` lists the zero-based ``first_word`` and ``n_words`` of each passage.

    Null and blank texts have no paragraphs and are left unchanged. Texts are never truncated.
    Null ids sort last. Rows with the same id and text are treated as one document, not as
    duplicates of each other. Other columns pass through unless an output column has the same name.
    Empty input produces empty output.
    """
    banding = tune_banding(threshold, miss / 2, hashes)
    candidate_filter = _build_agreement_filter(threshold, miss / 2, hashes)

    def sketch_paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            paragraphs = (
                (row, line, paragraph)
                for row, data in enumerate(batch["data"].to_pylist())
                for line, paragraph in enumerate(data.split(b"\n"))
                if paragraph.strip()
            )
            for chunk in chunked(paragraphs, lambda paragraph: 1, SKETCH_PARAGRAPHS):
                rows, lines, texts = zip(*chunk)
                doc_keys = take_columns(batch, [*KEY, "doc_id"], np.array(rows))
                yield doc_keys | {"line": lines} | sketch(texts, width, hashes)

    def deduplicate(
        texts: pa.Array, repeats: pa.Array, windows: pa.Array
    ) -> list[dict]:
        rows = zip(texts.to_pylist(), repeats.to_pylist(), windows)
        return [
            _remove_repeats(
                data, dups or [], min_words, _merge_spans(spans.values, passage_words)
            )
            for data, dups, spans in rows
        ]

    corpus = assign_document_keys(docs)
    windows = (
        find_repeated_windows(corpus.texts, passage_words)
        if passage_words > 0
        else None
    )
    with job_step(docs.sparkSession) as step:
        output_schema = (
            f"doc bigint, variant bigint, doc_id bigint, line int, {SKETCH_SCHEMA}"
        )
        sketches = map_batches(corpus.texts, sketch_paragraphs, output_schema)
        position = struct(*KEY, "line", "doc_id")
        sketches, nodes = deduplicate_sketches(sketches, position)
        bucket_members = assign_lsh_buckets(nodes, banding)
        colliding_nodes = nodes.join(
            bucket_members.select("node").distinct(), "node", "left_semi"
        )
        candidates = materialize(
            _with_paragraphs(materialize(colliding_nodes), corpus.texts)
        )
        clusters = link_components(
            bucket_members, candidates, candidate_filter, width, threshold
        )
        repeat_struct = (
            "(line, first.doc_id AS source_doc_id, first.line AS source_line)"
        )
        repeats = step.keep(
            sketches.join(first_position_per_component(nodes, clusters), "digest")
            .filter(position != col("first"))
            .groupBy(*KEY)
            .agg(expr(f"collect_list({repeat_struct}) AS repeats"))
        )
    removed_type = repeats.schema["repeats"].dataType.simpleString()
    passages_ddl = "passages array<struct<first_word: int, n_words: int>>"
    counts_ddl = "n_paragraphs bigint, n_removed bigint"
    dedup_udf = batch_udf(
        deduplicate,
        f"{counts_ddl}, removed {removed_type}, {passages_ddl}, text string",
    )
    rows = corpus.rows.join(repeats, KEY, "left")
    if windows is None:
        rows, extra_columns = rows.withColumn("spans", lit(None).cast(SPANS)), {}
    else:
        rows, extra_columns = rows.join(windows, KEY, "left"), {
            "passages": col("cut.passages")
        }
    return unpack_rows(
        rows.select("row", dedup_udf(text_as_bytes(), "repeats", "spans").alias("cut")),
        n_paragraphs=col("cut.n_paragraphs"),
        n_removed=col("cut.n_removed"),
        removed=col("cut.removed"),
        kept_text=when(col("row.text").isNotNull(), col("cut.text")),
        **extra_columns,
    )


def _build_agreement_filter(
    threshold: float, miss: float, hashes: int
) -> CandidateFilter:
    """Build a filter that drops candidates with too few matching hashes before verification."""
    min_matches = next(
        k for k in range(hashes + 1) if binomial_cdf(k, hashes, threshold) > miss
    )
    return lambda left, right: (left == right).sum(axis=1) >= min_matches


def _with_paragraphs(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``node, signature, data`` with each node's first paragraph, splitting texts once."""
    nodes_by_doc = nodes.groupBy(*(col("first")[name].alias(name) for name in KEY)).agg(
        expr("collect_list((node, signature, first.line AS line)) AS wanted")
    )
    return texts.join(nodes_by_doc, KEY).selectExpr(
        r"""inline(transform(array(split(string(data), '\n')), lines -> transform(wanted, one ->
            (one.node AS node, one.signature AS signature, binary(lines[one.line]) AS data)))[0])"""
    )


def _merge_spans(spans: pa.Array | None, window_size: int) -> list[dict]:
    """Merge ``spans`` of ``window_size``-word windows into maximal contiguous word ranges."""
    if spans is None:
        return []
    starts, counts = (column.to_numpy() for column in spans.flatten())
    starts, ends = np.sort(starts), np.sort(starts + counts) + window_size - 1
    gaps = starts[1:] > ends[:-1]
    ranges = zip(
        starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
    )
    return [{"first_word": start, "n_words": end - start} for start, end in ranges]


def _trim_lines(lines: list[bytes], passages: list[dict]) -> dict[int, bytes]:
    """Return the remaining text of each line that overlaps a passage, keyed by line number."""
    if not passages:
        return {}
    line_ends = np.cumsum([len(text.split()) for text in lines])
    keep_mask = np.ones(line_ends[-1], bool)
    for passage in passages:
        keep_mask[passage["first_word"] :][: passage["n_words"]] = False
    return {
        line: _filter_words(text, line_mask) if line_mask.any() else b""
        for line, (text, line_mask) in enumerate(
            zip(lines, np.split(keep_mask, line_ends[:-1]))
        )
        if not line_mask.all()
    }


def _filter_words(text: bytes, keep_mask: np.ndarray) -> bytes:
    return b"".join(compress(re.findall(rb"\S+\s*", text), keep_mask.tolist())).rstrip()


def _remove_repeats(
    data: bytes, repeats: list[dict], min_words: int, passages: list[dict]
) -> dict:
    lines = data.split(b"\n")
    paragraphs = [line for line, text in enumerate(lines) if text.strip()]
    by_line = {repeat["line"]: repeat for repeat in repeats}
    runs = (
        list(run)
        for is_repeat, run in groupby(paragraphs, by_line.__contains__)
        if is_repeat
    )
    removed = {
        line: by_line[line]
        for run in runs
        if sum(len(lines[line].split()) for line in run) >= min_words
        for line in run
    }
    edits = _trim_lines(lines, passages) | dict.fromkeys(removed, b"")
    deduped = b"\n".join(
        edits.get(i, text) for i, text in enumerate(lines) if edits.get(i) != b""
    )
    return {
        "n_paragraphs": len(paragraphs),
        "n_removed": len(edits),
        "passages": passages,
        "removed": list(removed.values()),
        "text": deduped.decode(errors="replace"),
    }
