"""URL splitting without normalization.

Case, port, query and fragment are preserved in the component they appear in, because segments are
defined on the raw URL logged by the tracking tag. ``parse_url`` would normalize or reject it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    instr,
    lit,
    split,
    substr,
    substring_index,
    when,
)

# Sentinel for a missing host or path level.
MISSING = "0"


def _extract_after_scheme(url: Column | str, delimiter: str, default: str) -> Column:
    start = instr(url, "//")
    component = substring_index(substr(url, start + 2), delimiter, 1)
    return when(start > 0, component).otherwise(default)


def url_strip_scheme(url: Column | str, default: str = MISSING) -> Column:
    """Extract the text between the first ``//`` and the next ``//`` or the end of the URL."""
    return _extract_after_scheme(url, "//", default)


def url_host(url: Column | str, default: str = MISSING) -> Column:
    """Extract the text between the first ``//`` and the next ``/`` or the end of the URL."""
    return _extract_after_scheme(url, "/", default)


def url_path_levels(
    url_clean: Column | str, depth: int = 2, default: str = MISSING
) -> dict[str, Column]:
    """Split a URL without its scheme into columns ``host`` and ``path1`` to ``path<depth>``.

    The level after a trailing slash is an empty string rather than missing.
    """
    components = split(url_clean, "/", depth + 2)
    names = ["host", *(f"path{level}" for level in range(1, depth + 1))]
    return {
        name: coalesce(get(components, i), lit(default)) for i, name in enumerate(names)
    }
