"""The service's input tables: one Parquet file or folder each, named ``<table>.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# The columns that jobs read. Explicit schemas avoid a schema inference job for every query.
SCHEMAS = {
    "page_hits": (
        "visitor_id string, hit_time string, url string, action string, country string, "
        "province string, log_date date"
    ),
    "nav_lines": "line_id bigint, file_name string, line string",
    "impressions": "user_id bigint, item_id bigint, clicked string, log_date date",
    "impression_lines": "line_id bigint, file_name string, line string",
    "segment_store": "entry_no bigint, name string, member_ids array<string>, stated_size bigint",
    "segment_requests": "request_id bigint, name string, hosts array<string>, conj int, save int",
    "neighbor_store": (
        "user_id bigint, similars array<struct<neighbor_id: bigint, similarity: double>>, "
        "stated_len bigint"
    ),
    "lookalike_requests": "request_id bigint, name string, min_similarity double",
    "ratings": "user_id bigint, item_id bigint, rating double",
    "rating_uploads": "upload_id bigint, user_id bigint, payload string",
    "rating_requests": "request_id bigint, user_id bigint, item_id bigint, top_count int",
    "search_requests": "request_id bigint, terms array<string>, top_count int",
    "documents": "doc_id bigint, text string",
}

# Approximate input size per core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch for this cluster."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", get_max_batch_bytes(spark)
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(re.sub(r"parquet\Z", "{parquet}", table_path(folder, name)))
