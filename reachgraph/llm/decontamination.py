"""Detect benchmark contamination, tolerating differences in case, punctuation and spelling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    sha2,
    size,
    sort_array,
)

from reachgraph.llm.characters import decoded, fold, folding_table
from reachgraph.llm.documents import text_as_bytes, pack_rows, unpack_rows
from reachgraph.llm.qgram_search import PassageIndex, build_index, search
from reachgraph.llm.tasks import batch_udf, chunked, job_step
from reachgraph.workspace import materialize

# Caps the broadcast index at about 100 MB. Larger benchmarks are searched in blocks.
BLOCK_PASSAGES = 80_000

_LETTERS_MARKS_AND_DIGITS = "LMN"
_MATCHES = (
    "array<struct<item_id: bigint, item_offset: int, edits: int, start: int, end: int>>"
)

# (item id, passage offset in the normalized item, passage code points)
Passage = tuple[int | None, int, np.ndarray]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    passage_chars: int = 80,
    min_chars: int = 40,
    q: int = 8,
) -> DataFrame:
    """Search each document's full ``text`` for the items in ``benchmark`` (``item_id, text``).

    Both sides are normalized by lowercasing and collapsing word separators to a single space.
    Items are split into passages of ``passage_chars`` with 50% overlap to detect partial quotes.
    A passage matches if its edit distance to a substring of the text is at most ``error_rate``
    times its length. The search finds every such match. Adds these columns:

    ``matches``       best match per passage: ``item_id``, ``item_offset`` in the normalized item,
                      ``edits``, and the character range [``start``, ``end``) in the text;
    ``item_ids``      sorted ids of the matched items;
    ``contaminated``  whether any item matched.

    Null texts never match. Items shorter than ``min_chars`` are skipped, as they match by chance.
    Duplicate items count once, and a null item id is reported as null. Rows are evaluated
    independently, and ties go to the earliest match. Other columns are preserved unless a result
    column has the same name. Empty input returns no rows, and an empty benchmark flags nothing.
    """
    if not q <= min_chars <= passage_chars:
        raise ValueError("The lengths must satisfy q <= min_chars <= passage_chars.")
    lengths = range(min_chars, passage_chars + 1)
    if any(
        length + 1 <= q * (_max_edits(length, error_rate) + 1) for length in lengths
    ):
        raise ValueError("At this error rate a match need not share a q-gram; lower q.")
    spark, rows = docs.sparkSession, pack_rows(docs)
    items = benchmark.select(col("item_id").cast("bigint"), "text").filter(
        "text IS NOT NULL"
    )
    passages = _split_passages(items.toLocalIterator(), passage_chars, min_chars)
    block = list(islice(passages, BLOCK_PASSAGES))
    if len(block) < BLOCK_PASSAGES:
        rows = rows.withColumn("found", _match_passages(spark, block, error_rate, q))
    else:
        rows = rows.withColumn("digest", sha2(text_as_bytes(), 256))
        with job_step(spark) as step:
            block_results = []
            while block:
                raw_matches = explode(
                    _match_passages(spark, block, error_rate, q)
                ).alias("match")
                block_results.append(materialize(rows.select("digest", raw_matches)))
                block = list(islice(passages, BLOCK_PASSAGES))
            by_digest = reduce(DataFrame.union, block_results).groupBy("digest")
            raw_matches = step.keep(by_digest.agg(collect_set("match").alias("found")))
        rows = rows.join(raw_matches, "digest", "left")
    matches = sort_array(array_distinct(coalesce("found", array().cast(_MATCHES))))
    return unpack_rows(
        rows.withColumn("matches", matches),
        "matches",
        item_ids=array_distinct("matches.item_id"),
        contaminated=size("matches") > 0,
    )


def _max_edits(length: int, error_rate: float) -> int:
    return int(round(length * error_rate, 9))


def _split_passages(
    items: Iterable[Row], length: int, min_chars: int
) -> Iterator[Passage]:
    fold_table = folding_table(_LETTERS_MARKS_AND_DIGITS)
    for item_id, text in items:
        code_points = fold(text + " ", fold_table)[0][:-1]
        if len(code_points) >= min_chars:
            last_offset = max(len(code_points) - length, 0)
            for offset in [*range(0, last_offset, (length + 1) // 2), last_offset]:
                yield item_id, offset, code_points[offset : offset + length]


def _match_passages(
    spark: SparkSession, block: list[Passage], error_rate: float, q: int
) -> Column:
    """Return an array column of each row's matches against one block of passages."""
    if not block:
        return array().cast(_MATCHES)
    item_ids, offsets, passages = zip(*block)
    index = build_index(
        passages, [_max_edits(len(passage), error_rate) for passage in passages], q
    )
    broadcast_index = spark.sparkContext.broadcast(
        (
            folding_table(_LETTERS_MARKS_AND_DIGITS),
            tuple(index),
            list(zip(item_ids, offsets)),
        )
    )

    def find_passages(texts: pa.Array) -> list[list[tuple]]:
        fold_table, index_fields, item_locations = broadcast_index.value
        index, results = PassageIndex(*index_fields), []
        padding = index.passages.shape[1]
        for chunk in chunked(texts.to_pylist(), lambda data: len(data) + padding):
            normalized, masks = zip(
                *(fold(text, fold_table) for text in decoded(chunk))
            )
            best_matches: list[dict[int, list[int]]] = [{} for _ in chunk]
            for row, passage, *match in search(normalized, index):
                best_matches[row][passage] = min(
                    match, best_matches[row].get(passage, match)
                )
            for row_matches, mask in zip(best_matches, masks):
                positions = np.flatnonzero(mask) if row_matches else None
                results.append(
                    [
                        (
                            *item_locations[passage],
                            edits,
                            positions[start],
                            positions[end - 1] + 1,
                        )
                        for passage, (edits, start, end) in row_matches.items()
                    ]
                )
        return results

    # Mark the UDF nondeterministic, or Spark would run it for both a filter and the projection.
    return batch_udf(find_passages, _MATCHES).asNondeterministic()(text_as_bytes())
