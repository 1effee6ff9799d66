"""Corpus operators with default settings, exposed as queries that take ``(spark, folder)``.

The folder contains the Parquet tables ``documents``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, sha2, size

from reachgraph.llm import bpe, warc
from reachgraph.llm.decontamination import find_contamination
from reachgraph.llm.language_id import identify_language, train_language_model
from reachgraph.llm.near_dedup import near_duplicates
from reachgraph.llm.paragraph_dedup import remove_repeated_paragraphs
from reachgraph.llm.quality import judge_quality
from reachgraph.llm.suffix_dedup import remove_repeated_substrings
from reachgraph.operators.skew import repartition_for_parallelism
from reachgraph.sources.tables import table_path
from reachgraph.workspace import ScratchScope, new_scratch_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, folder, "documents"), "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it is an inlier for its language and source."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = judge_quality(read_documents(spark, folder))
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept", "distance")


def paragraph_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate paragraphs and 50-word passages, keeping the first occurrence of each."""
    deduped_df = remove_repeated_paragraphs(
        read_documents(spark, folder), passage_words=50
    )
    return deduped_df.select(
        "doc_id", "n_paragraphs", "n_removed", "removed", "kept_text", "passages"
    )


def substring_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document removal statistics for duplicate substrings of at least 100 bytes."""
    return remove_repeated_substrings(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    clusters_df = near_duplicates(read_documents(spark, folder))
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and their positions."""
    benchmark_df = read_table(spark, folder, "benchmark")
    contamination_df = find_contamination(read_documents(spark, folder), benchmark_df)
    return contamination_df.select("doc_id", "contaminated", "item_ids", "matches")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    is_held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    docs = read_documents(spark, folder).withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode each text, adding its tokens and digests of the IDs and decoded bytes.

    Reads the vocabulary from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}."
        )
    model = bpe.serialize_model(
        bpe.read_vocabulary(os.path.join(tokenizer_dir, VOCABULARY_FILE))
    )
    digest_cols = {
        "ids_sha256": sha2(
            array_join(col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": sha2("decoded", 256),
    }
    decoded_df = bpe.decode_tokens(bpe.encode_texts(docs, model), model)
    return decoded_df.withColumns(digest_cols).drop("decoded")


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    tokenized_df = tokenize(read_documents(spark, folder), tokenizer_dir)
    return tokenized_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to single-stream WARC archives, normalize them and read the records back."""
    normalized_dir = new_scratch_path(spark, "archives")
    with ScratchScope(spark) as scope:
        pages = read_table(spark, folder, "pages")
        raw_dir = scope.new_path("archives")
        # Use the fastest compression level, since these archives are read once and deleted.
        warc.write_archives(pages, raw_dir, datetime.now(timezone.utc), level=1)
        warc.normalize_archives(spark, raw_dir, normalized_dir)
    records_df = warc.read_archives(spark, normalized_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
