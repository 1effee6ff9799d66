"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from reachgraph.llm.characters import SPACE, decoded, fold, folding_table, ngram_hashes
from reachgraph.llm.documents import (
    text_as_bytes,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from reachgraph.llm.tasks import batch_udf, chunked, map_batches

UNDETERMINED = "und"
# Caps the collected and broadcast model matrix at 128 MB, or 256 languages at 17 bits.
MAX_MODEL_CELLS = 1 << 25
# Long texts are hashed in blocks of this many characters.
BLOCK_CHARS = 1 << 16

_LETTERS_AND_MARKS = "LM"


class LanguageModel(NamedTuple):
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray  # shape: (languages, hash buckets)
    longest: int
    bits: int


def _iter_ngram_matrices(
    texts: Sequence[bytes], fold_table: np.ndarray, longest: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield size-bounded sparse n-gram matrices as (text indices, row offsets, bucket ids)."""

    def iter_hashed_blocks() -> Iterator[tuple[int, np.ndarray]]:
        for row, text in enumerate(decoded(texts)):
            code_points = np.append(np.uint32(SPACE), fold(text + " ", fold_table)[0])
            for pos in range(0, len(code_points), BLOCK_CHARS):
                ngrams = ngram_hashes(
                    code_points[pos : pos + BLOCK_CHARS + longest - 1], longest
                )
                yield row, np.concatenate([hashes[:BLOCK_CHARS] for hashes in ngrams])

    for chunk in chunked(iter_hashed_blocks(), lambda block: len(block[1])):
        rows, hashes = zip(*chunk)
        offsets = np.cumsum([0, *map(len, hashes[:-1])])
        yield np.array(rows), offsets, (np.concatenate(hashes) >> (32 - bits)).astype(
            np.intp
        )


def train_language_model(
    docs: DataFrame, longest: int = 4, bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model from n-gram counts per ``lang``, hashed into 2^bits buckets.

    Counts n-grams of length 1 to ``longest`` over the full ``text``. Rows with a null language or
    no letters are ignored, and duplicate rows count each time. Counts are pre-aggregated per task,
    so a dominant language causes no skew. Raises ``ValueError`` if the model matrix would exceed
    ``MAX_MODEL_CELLS``.
    """
    n_buckets = 1 << bits
    labelled = docs.filter(
        col("lang").isNotNull() & text_or_empty("text").rlike(r"\p{L}")
    ).select(
        col("lang").cast("string").alias("lang"), text_as_bytes("text").alias("data")
    )
    max_langs = MAX_MODEL_CELLS // n_buckets
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").limit(max_langs + 1).collect()
    )
    if len(doc_counts) > max_langs:
        raise ValueError(
            f"{bits} bits allow {max_langs} languages at most; use fewer bits."
        )
    languages = list(doc_counts)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        folding_table(_LETTERS_AND_MARKS)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros((len(languages), n_buckets), np.int64)
        for batch in batches:
            texts_by_language: dict[str, list[bytes]] = {}
            for lang, data in zip(batch["lang"].to_pylist(), batch["data"].to_pylist()):
                texts_by_language.setdefault(lang, []).append(data)
            for lang, texts in texts_by_language.items():
                for _, _, buckets in _iter_ngram_matrices(
                    texts, broadcast_table.value, longest, bits
                ):
                    counts[languages.index(lang)] += np.bincount(
                        buckets, minlength=n_buckets
                    )
        nonzero_cells = np.flatnonzero(counts)
        yield {"cell": nonzero_cells, "n": counts.ravel()[nonzero_cells]}

    partial_counts = map_batches(labelled, count_ngrams, "cell bigint, n bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), n_buckets), smoothing, np.float64)
    counts.ravel()[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True)
    priors = np.array(list(doc_counts.values()), np.float64) / max(
        sum(doc_counts.values()), 1
    )
    return LanguageModel(
        languages, np.log(priors), np.log(counts, dtype=np.float32), longest, bits
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full ``text``, adding ``lang_pred`` and ``score``.

    The score is the posterior probability, and ties go to the first language alphabetically. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Rows are classified independently from their text alone, with no shuffle. Other
    columns are preserved unless a result column has the same name. Empty input returns no rows.
    """
    if not model.languages:
        return unpack_rows(pack_rows(docs), lang_pred=lit(UNDETERMINED), score=lit(0.0))
    languages, log_priors, _, longest, bits = model
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (folding_table(_LETTERS_AND_MARKS), model.log_probabilities)
    )

    def classify(texts: pa.Array) -> list[tuple[str, float]]:
        fold_table, log_probs = broadcast_model.value
        log_joint = np.tile(log_priors, (len(texts), 1))
        for rows, offsets, buckets in _iter_ngram_matrices(
            texts.to_pylist(), fold_table, longest, bits
        ):
            sums = [
                np.add.reduceat(weights.take(buckets), offsets) for weights in log_probs
            ]
            np.add.at(log_joint, rows, np.transpose(sums))
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        return [
            (languages[best], p) for best, p in zip(log_joint.argmax(axis=1), posterior)
        ]

    prediction = batch_udf(classify, "lang string, score double")(text_as_bytes())
    rows = pack_rows(docs).withColumns(
        {"guess": prediction, "has_letter": text_or_empty().rlike(r"\p{L}")}
    )
    return unpack_rows(
        rows,
        lang_pred=when(col("has_letter"), col("guess.lang")).otherwise(UNDETERMINED),
        score=when(col("has_letter"), col("guess.score")).otherwise(0.0),
    )
