"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning and exact verification.

The pruning is BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian locality sensitive hashing
for fast similarity search" (2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct

from reachgraph.llm.documents import KEY, assign_document_keys, unpack_rows
from reachgraph.llm.linking import (
    CandidateFilter,
    assign_lsh_buckets,
    first_position_per_component,
    deduplicate_sketches,
    link_components,
)
from reachgraph.llm.minhash import SKETCH_SCHEMA, binomial_cdf, sketch, tune_banding
from reachgraph.llm.tasks import job_step, map_batches, take_columns
from reachgraph.workspace import materialize

# Banding is tuned so that each document can skip this many of its largest LSH buckets.
SPARE_BANDS = 3


def posterior_above(threshold: float, num_matches: int, num_compared: int) -> float:
    """Return the posterior probability that similarity >= ``threshold``, given a uniform prior."""
    return binomial_cdf(num_matches, num_compared + 1, threshold)


def build_bayesian_filter(
    threshold: float, miss: float, hashes: int, batch_size: int = 32
) -> CandidateFilter:
    """Build a filter that compares ``batch_size`` hashes at a time and prunes unlikely pairs early.

    The posterior bound limits the false negative rate at the threshold to ``miss`` across all
    batches. It is converted to a minimum match count that is checked after each batch.
    """
    batch_ends = [*range(batch_size, hashes, batch_size), hashes]
    posterior_bound = miss * (1 - threshold) / len(batch_ends)
    cutoffs, min_matches = [], 0
    for end in batch_ends:
        while posterior_above(threshold, min_matches, end) <= posterior_bound:
            min_matches += 1
        cutoffs.append(min_matches)

    def filter_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for start, end, cutoff in zip([0, *batch_ends], batch_ends, cutoffs):
            matches += (left[active, start:end] == right[active, start:end]).sum(axis=1)
            active = active[matches >= cutoff]
            matches = matches[matches >= cutoff]
        keep_mask = np.zeros(len(left), bool)
        keep_mask[active] = True
        return keep_mask

    return filter_candidates


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    miss: float = 2e-6,
    hashes: int = 256,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Every link is verified on the full sets. The false negative rate for a pair at the threshold
    is at most ``miss``, split evenly between banding and pruning. Takes rows of ``doc_id, text``
    and adds:

    ``n_shingles``    the number of distinct ``width``-word shingles in the text;
    ``component_id``  the smallest id in the document's connected component;
    ``kept``          true for the first document of each component.

    Null, empty and blank texts have no shingles or links and are kept. Texts are never truncated.
    Null ids sort last, and a component with only null ids has a null id. Rows with the same id and
    text are treated as one document and share its result. Other columns pass through unless an
    output column has the same name. Empty input produces empty output.
    """
    banding = tune_banding(threshold, miss / 2, hashes, SPARE_BANDS)
    candidate_filter = build_bayesian_filter(threshold, miss / 2, hashes)

    def sketch_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts = batch["data"].to_pylist()
            non_blank_rows = np.flatnonzero([bool(text.strip()) for text in texts])
            sketches = sketch([texts[row] for row in non_blank_rows], width, hashes)
            yield take_columns(batch, [*KEY, "doc_id"], non_blank_rows) | sketches

    corpus = assign_document_keys(docs)
    with job_step(docs.sparkSession) as step:
        output_schema = f"doc bigint, variant bigint, doc_id bigint, {SKETCH_SCHEMA}"
        sketches = map_batches(corpus.texts, sketch_documents, output_schema)
        sketches, nodes = deduplicate_sketches(sketches, struct(*KEY, "doc_id"))
        bucket_members = assign_lsh_buckets(nodes, banding)
        candidates = materialize(
            nodes.join(bucket_members.select("node").distinct(), "node", "left_semi")
            .select("node", "signature", "first.*")
            .join(corpus.texts, KEY)
            .select("node", "signature", "data")
        )
        components = link_components(
            bucket_members, candidates, candidate_filter, width, threshold
        )
        clustered = sketches.join(
            first_position_per_component(nodes, components), "digest"
        )
        results = step.keep(clustered.select(*KEY, "n_shingles", "first"))
    is_first = expr("first.doc = doc AND first.variant = variant")
    return unpack_rows(
        corpus.rows.join(results, KEY, "left"),
        n_shingles=coalesce("n_shingles", lit(0)),
        component_id=coalesce("first.doc_id", "row.doc_id"),
        kept=coalesce(is_first, lit(True)),
    )
