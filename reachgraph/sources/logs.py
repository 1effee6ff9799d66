"""Readers for raw navigation and impression logs, and quarantine tables for rejected lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgraph.operators.lines import (
    ParseResult,
    parse_impression_lines,
    parse_navigation_lines,
)
from reachgraph.sources.store import Table
from reachgraph.sources.tables import get_max_batch_bytes

REJECTED_LINES = Table("quarantine", "file_name string, line string, reason string")
REJECTED_RATINGS = Table(
    "quarantine", "upload_id bigint, user_id bigint, line_no int, line string"
)

# Partition folder that bundles lines from multiple files. Each line is prefixed with its
# percent-encoded source file name and a tab.
BUNDLE_PARTITION = "bundled=true"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as ``file_name, line`` rows."""
    lines = spark.read.schema("line string").text(path)
    if "bundled" not in lines.columns:
        return lines.select("_metadata.file_name", "line")
    return lines.selectExpr(
        r"url_decode(substring_index(line, '\t', 1)) AS file_name",
        r"substring(line, instr(line, '\t') + 1) AS line",
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream ``file_name, line`` rows from text files as they arrive under ``path``."""
    reader = spark.readStream.schema("line string").option(
        "maxBytesPerTrigger", get_max_batch_bytes(spark)
    )
    return reader.text(path).select("_metadata.file_name", "line")


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of the first non-empty file by path, or None if all are empty."""
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    first_file = files.agg(F.min("path")).first()[0]
    if first_file is None:
        return None
    # Spark treats paths as glob patterns, so escape any glob characters.
    return (
        read_lines(spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", first_file)).first().line
    )


def read_navigation_log(spark: SparkSession, path: str) -> ParseResult:
    """Parse page hits from the headerless navigation files under ``path``."""
    return parse_navigation_lines(read_lines(spark, path))


def read_impression_log(
    spark: SparkSession, path: str, header: str | None = None
) -> ParseResult:
    """Parse interactions from the files under ``path``. ``header`` defaults to their first line."""
    header = read_first_line(spark, path) if header is None else header
    return parse_impression_lines(read_lines(spark, path), header)
