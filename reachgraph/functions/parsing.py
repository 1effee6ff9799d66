"""Strict parsers for log fields. Malformed input returns null instead of raising an error.

Each cast is guarded by a regex. Spark's casts accept more than these formats, and a failing
``try_cast`` costs an exception per row, which is slow on columns that mostly hold cookies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, regexp_extract, regexp_extract_all, when

_INTEGER = r"\A\s*[+-]?\d+\s*\z"
_PLAIN_INTEGER = r"\A(?:0|-?[1-9]\d{0,18})\z"
_DECIMAL = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_DATE = r"\A\s*(?!0000)\d{4}(?:-\d\d?-\d\d?[ T]|(?:-\d\d?){0,2}\s*\z)"
_TIME = r"\A\s*((?!0000)\d{4}-\d\d?-\d\d?[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)"


def _cast_matching(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def is_finite(number: Column) -> Column:
    """Check whether a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding whitespace."""
    return _cast_matching(text, _INTEGER, "bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding whitespace."""
    number = _cast_matching(text, _DECIMAL, "double")
    return when(is_finite(number), number)


def visit_date(hit_time: Column) -> Column:
    """Parse a ``yyyy[-m[-d]]`` date, ignoring any time or time zone after a full date."""
    return _cast_matching(hit_time, _DATE, "date")


def parse_visit_time(hit_time: Column) -> Column:
    """Parse a ``yyyy-m-d HH:mm:ss`` timestamp (space or ``T`` separator), ignoring any suffix."""
    prefix = regexp_extract(hit_time, _TIME, 1)
    return when(prefix != "", prefix.try_cast("timestamp_ntz"))


def visitor_as_user(visitor_id: Column) -> Column:
    """Cast a canonical integer visitor id to a user id: ``7``, but not ``007`` or ``+7``."""
    return _cast_matching(visitor_id, _PLAIN_INTEGER, "bigint")


def terms(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into runs of Unicode letters, preserving order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
