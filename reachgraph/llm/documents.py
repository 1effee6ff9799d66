"""Row packing and document keys shared by the corpus operators.

Operators return every input row with its original columns plus result columns. A result column
overwrites an input column of the same name. During processing, the input columns are packed into
a struct named ``row`` to avoid name collisions with intermediate columns.

Operators that compare documents identify and order them by ``KEY``:

* documents are ordered by ``doc_id``, nulls last;
* rows with the same id but different texts are distinct documents, ordered by text hash;
* rows with the same id and text are one document and all receive the same result.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from reachgraph.workspace import materialize

KEY = ["doc", "variant"]
_MAX_ID = 2**63 - 1


class Corpus(NamedTuple):
    rows: DataFrame  # KEY and ``row`` for each input row
    once: DataFrame  # ``rows`` deduplicated to one row per document
    texts: DataFrame  # KEY, ``doc_id`` and ``data`` (UTF-8 text) for each document


def pack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("row"))


def unpack_rows(rows: DataFrame, *col_names: str, **named_exprs: Column) -> DataFrame:
    """Expand the ``row`` struct and append result columns, given by name or as expressions.

    Call this directly after a join so that Spark can prune unused columns before the shuffle.
    """
    results = {name: col(name) for name in col_names} | named_exprs
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in input_cols),
        *(expr.alias(name) for name, expr in results.items()),
    )


def text_or_empty(column: str = "row.text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_as_bytes(column: str = "row.text") -> Column:
    return text_or_empty(column).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return transform(array(value), body)[0]


def assign_document_keys(docs: DataFrame) -> Corpus:
    """Assign a document ``KEY`` to each row. Only rows with duplicate ids are compared."""
    doc_id = col("row.doc_id").cast("bigint")
    rows = pack_rows(docs).withColumn("doc", coalesce(doc_id, lit(_MAX_ID)))
    duplicate_ids = materialize(rows.groupBy("doc").count().filter("count > 1"))
    if duplicate_ids.isEmpty():
        rows = deduplicated = rows.withColumn("variant", lit(0).cast("bigint"))
    else:
        is_duplicate = col("count").isNotNull()
        variant = when(is_duplicate, xxhash64(text_or_empty(), doc_id)).otherwise(0)
        rows = rows.join(duplicate_ids, "doc", "left").withColumn("variant", variant)
        # The struct may not be orderable, so order by its JSON to pick a row deterministically.
        canonical = (
            rows.filter(is_duplicate).groupBy(*KEY).agg(min_by("row", to_json("row")))
        )
        deduplicated = rows.filter(~is_duplicate).select(*KEY, "row").union(canonical)
    texts = deduplicated.select(
        *KEY, doc_id.alias("doc_id"), text_as_bytes().alias("data")
    )
    return Corpus(rows.select(*KEY, "row"), deduplicated, texts)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate the input by ``doc_id`` and ``text``."""
    return unpack_rows(assign_document_keys(docs).once)
