"""Parsers for raw log lines with comma-separated, unquoted, positional fields.

Lines are split here rather than by the CSV reader, which would treat stray quotes as syntax,
skip empty lines and hide how many fields a line had.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from reachgraph.functions.parsing import parse_decimal, parse_integer

# Navigation line layout: zero-based positions of the fields in use, and the expected field count.
NAVIGATION_FIELDS = {
    "visitor_id": 2,
    "hit_time": 5,
    "url": 9,
    "action": 10,
    "country": 11,
    "province": 12,
}
NAVIGATION_WIDTH = 19

# Impression line layout, and the only value that counts as a click.
IMPRESSION_FIELDS = {"item_id": 1, "user_id": 2, "clicked": 5}
IMPRESSION_WIDTH = 6
CLICKED = "True"


class ParseResult(NamedTuple):
    """The valid rows of an input, and the rejected rows to quarantine for inspection."""

    rows: DataFrame
    rejected: DataFrame


def first_numbered_line(lines: DataFrame) -> str | None:
    """Return the line with the lowest ``line_id``, or None if there are no lines."""
    first = lines.orderBy("line_id").select("line").first()
    return first.line if first else None


def click_rating(clicked: Column) -> Column:
    """Return 1 for a click and 0 for any other value, including null."""
    return clicked.eqNullSafe(CLICKED).cast("int")


def split_navigation_lines(lines: DataFrame) -> DataFrame:
    """Add the navigation fields (null if empty or missing) and the field count as ``width``."""
    fields = {
        name: nullif(get("_fields", position), lit(""))
        for name, position in NAVIGATION_FIELDS.items()
    }
    split = lines.withColumn("_fields", F.split("line", ","))
    return split.withColumns({**fields, "width": size("_fields")}).drop("_fields")


def parse_navigation_lines(lines: DataFrame) -> ParseResult:
    """Parse navigation lines into page hits, rejecting lines with too few fields."""
    parsed = split_navigation_lines(lines)
    is_complete = col("width") >= NAVIGATION_WIDTH
    return ParseResult(
        parsed.filter(is_complete).select(*NAVIGATION_FIELDS),
        parsed.filter(~is_complete).select(
            "file_name", "line", lit("short").alias("reason")
        ),
    )


def classify_impression_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Add ``status`` (header, short, bad_id or ok) and the interaction columns (null unless ok)."""
    fields = {
        name: get("_fields", position) for name, position in IMPRESSION_FIELDS.items()
    }
    interaction = {
        "user_id": parse_integer(fields["user_id"]),
        "item_id": parse_integer(fields["item_id"]),
        "rating": click_rating(fields["clicked"]),
    }
    status = (
        when(col("line") == lit(header), "header")
        .when(size("_fields") < IMPRESSION_WIDTH, "short")
        .when(isnull("user_id") | isnull("item_id"), "bad_id")
        .otherwise("ok")
    )
    return (
        lines.withColumn("_fields", F.split("line", ",", IMPRESSION_WIDTH + 1))
        .withColumns(interaction)
        .withColumn("status", status)
        .withColumns(
            {name: expr(f"if(status = 'ok', {name}, NULL)") for name in interaction}
        )
        .drop("_fields")
    )


def parse_impression_lines(lines: DataFrame, header: str | None) -> ParseResult:
    """Parse impression lines into interactions, dropping every occurrence of ``header``."""
    classified = classify_impression_lines(lines, header)
    rejected = classified.filter(col("status").isin("short", "bad_id"))
    return ParseResult(
        classified.filter("status = 'ok'").select("user_id", "item_id", "rating"),
        rejected.select("file_name", "line", col("status").alias("reason")),
    )


def _rating_fields(line: Column) -> dict[str, Column]:
    fields = F.split(line, ",", 3)
    return {
        "item_id": parse_integer(get(fields, 0)),
        "rating": parse_decimal(get(fields, 1)),
    }


def parse_rating_uploads(uploads: DataFrame) -> ParseResult:
    """Parse ``item,rating`` payloads, rejecting invalid lines rather than entire uploads."""
    lines = uploads.select(
        "upload_id",
        "user_id",
        posexplode(F.split("payload", "\n")).alias("line_no", "line"),
    ).filter(col("line").rlike(r"\S"))
    parsed = lines.withColumns(_rating_fields(col("line")))
    is_valid = isnotnull("item_id") & isnotnull("rating")
    return ParseResult(
        parsed.filter(is_valid).select("user_id", "item_id", "rating", "upload_id"),
        parsed.filter(~is_valid).select(*lines.columns),
    )


def upload_receipts(uploads: DataFrame) -> DataFrame:
    """Return each upload's valid ``ratings`` in order, with accepted and rejected line counts."""

    def parse(line: Column) -> Column:
        return struct(
            *(value.alias(name) for name, value in _rating_fields(line).items())
        )

    lines = expr(r"filter(split(nvl(payload, ''), '\n'), line -> line RLIKE r'\S')")
    return uploads.withColumn("lines", transform(lines, parse)).selectExpr(
        "upload_id",
        "user_id",
        "filter(lines, line -> line.item_id IS NOT NULL AND line.rating IS NOT NULL) AS ratings",
        "bigint(size(ratings)) AS accepted",
        "size(lines) - accepted AS rejected",
    )
