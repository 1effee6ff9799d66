"""Keyword search by TF-IDF over documents ``doc_id, text``.

A term's weight is its count in the document times ``ln((N + 1) / (df + 1))``. A document's score
is the sum of the weights of the distinct query terms, with -1 for each missing term.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    log,
    sequence,
    size,
    sort_array,
)

from reachgraph.functions.parsing import terms
from reachgraph.operators.lists import with_group_size
from reachgraph.operators.ranking import (
    order_by_score_desc,
    get_max_value,
    top_n_per_group,
)
from reachgraph.operators.skew import repartition_for_parallelism
from reachgraph.workspace import run_concurrently, materialize

MISSING_TERM_SCORE = -1.0
DEFAULT_TOP_COUNT = 10


def _tokenize_documents(documents: DataFrame) -> DataFrame:
    texts = repartition_for_parallelism(documents.select("doc_id", "text"), by="doc_id")
    return texts.select("doc_id", terms("text").alias("words"))


def _explode_terms(documents: DataFrame) -> DataFrame:
    return _tokenize_documents(documents).select(
        "doc_id", explode_outer("words").alias("term")
    )


def _count_term_frequencies(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("doc_id", "term").agg(count("*").alias("tf"))


def _compute_term_weights(term_counts: DataFrame, corpus_size: int) -> DataFrame:
    """Compute TF-IDF weights, materializing the reused counts so each text is tokenized once."""
    weight = col("tf") * log((corpus_size + 1) / (col("df") + 1))
    with_doc_freq = with_group_size(materialize(term_counts), ["term"], "df")
    return with_doc_freq.select("doc_id", "term", "tf", weight.alias("weight"))


def term_weights(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, term, tf, weight`` for every distinct term of every document.

    Term frequencies are run lengths in each row's sorted token array, so counting needs no shuffle.
    """
    runs = (
        _tokenize_documents(documents)
        .withColumn("words", sort_array("words"))
        .withColumn("places", expr("transform(words, (word, place) -> place)"))
        .withColumn(
            "ends", expr("filter(places, at -> NOT words[at] <=> get(words, at + 1))")
        )
    )
    run_length_sql = "struct(words[at] AS term, at - nvl(get(ends, n - 1), -1L) AS tf)"
    term_counts = runs.selectExpr(
        "doc_id", f"inline(transform(ends, (at, n) -> {run_length_sql}))"
    )
    return _compute_term_weights(term_counts, documents.count())


def _score(n_terms: Column) -> Column:
    """Build an aggregate that sums a document's query term weights and penalizes missing terms."""
    n_missing = n_terms - count("weight")
    return coalesce(F.sum("weight"), lit(0.0)) + n_missing * MISSING_TERM_SCORE


def score_documents(
    documents: DataFrame, query: Iterable[str], weights: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id, score, matched`` for every document.

    If ``weights`` is not provided, weights are computed for the query terms only.
    """
    query_terms = sorted({term.lower() for term in query})
    in_query = col("term").isin(query_terms)
    if weights is None:
        weights = _compute_term_weights(
            _count_term_frequencies(_explode_terms(documents).filter(in_query)),
            documents.count(),
        )
    hits = weights.filter(in_query).select("doc_id", "weight")
    return (
        hits.unionByName(documents.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            _score(lit(len(query_terms))).alias("score"),
            count("weight").alias("matched"),
        )
    )


def top_documents(scores: DataFrame, limit: int = DEFAULT_TOP_COUNT) -> DataFrame:
    """Return ``rank, doc_id, score`` of the highest-scoring documents for one query."""
    top = top_n_per_group(scores, [], order_by_score_desc("score", "doc_id"), limit)
    return top.select("rank", "doc_id", "score")


def fetch_documents(ranked: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each document's ``text``. A small ``ranked`` is broadcast to avoid shuffling texts."""
    return documents.join(materialize(ranked), "doc_id").select(*ranked.columns, "text")


def search_documents(
    documents: DataFrame, requests: DataFrame, weights: DataFrame | None = None
) -> DataFrame:
    """Return the top documents and their text for each request ``request_id, terms, top_count``.

    Every document is eligible, but requests are never cross-joined with the corpus. Documents
    without any query term tie for the lowest score, and ties are broken by ascending id. So the
    only candidates are the documents with a hit and the first ``top_count`` documents by id.
    """
    queries = requests.selectExpr(
        "request_id",
        "array_distinct(transform(array_compact(nvl(terms, array())), t -> lower(t))) AS terms",
        f"nvl(top_count, {DEFAULT_TOP_COUNT}) AS top_count",
    )
    queries = queries.filter("top_count > 0").withColumn("n_terms", size("terms"))
    request_cols = ["request_id", "top_count", "n_terms"]
    query_terms = queries.select(*request_cols, explode("terms").alias("term"))
    corpus_size, max_top_count = run_concurrently(
        documents.sparkSession,
        documents.count,
        lambda: get_max_value(queries, "top_count"),
    )
    max_top_count = min(max_top_count, corpus_size)
    if weights is None:
        occurrences = _explode_terms(documents).join(query_terms, "term", "left_semi")
        weights = _compute_term_weights(
            _count_term_frequencies(occurrences), corpus_size
        )
    hits = weights.join(query_terms, "term").select(*request_cols, "doc_id", "weight")

    first_docs = top_n_per_group(
        documents.select("doc_id"), [], ["doc_id"], max_top_count, "place"
    )
    positions = sequence(lit(1), least("top_count", lit(max_top_count)))
    fallbacks = queries.select(*request_cols, explode(positions).alias("place"))
    fallbacks = fallbacks.join(first_docs, "place")

    scores = (
        hits.unionByName(fallbacks, allowMissingColumns=True)
        .groupBy(*request_cols, "doc_id")
        .agg(_score(col("n_terms")).alias("score"))
    )
    top = top_n_per_group(
        scores, ["request_id"], order_by_score_desc("score", "doc_id"), max_top_count
    )
    top = top.filter("rank <= top_count").select(
        "request_id", "rank", "doc_id", "score"
    )
    return fetch_documents(top, documents)
