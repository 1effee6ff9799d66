"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reachgraph.queries import (
    audiences,
    documents,
    impressions,
    learning,
    lookalikes,
    navigation,
    neighbors,
    recommendations,
    segments,
    similarity,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    navigation,
    audiences,
    segments,
    impressions,
    similarity,
    neighbors,
    lookalikes,
    recommendations,
    learning,
    documents,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
