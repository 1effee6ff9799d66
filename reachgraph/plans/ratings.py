"""Jobs that load the recommender's initial ratings and apply incremental uploads."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    expr,
    format_string,
    from_json,
    inline,
    lit,
)

from reachgraph.operators.lines import parse_rating_uploads, upload_receipts
from reachgraph.sources.logs import REJECTED_RATINGS
from reachgraph.sources.store import TableChange, Store, Table
from reachgraph.workspace import ScratchScope, materialize

RATINGS = Table(
    "ratings", "user_id bigint, item_id bigint, rating double, upload_id bigint"
)
APPLIED_UPLOADS = Table("uploads", "upload_id bigint")
# JSON Lines: one record per upload, with its accepted ratings as ``[user, item, rating]`` triples.
RECEIPTS = Table("receipts", "record string", format="text")

# Load ID of a store's initial ratings load.
INITIAL_LOAD_ID = "ratings"


def _format_receipt_records(uploads: DataFrame) -> DataFrame:
    """Serialize upload receipts as JSON strings.

    Triples are formatted manually because a Spark array has a single element type, which would
    coerce the IDs to doubles.
    """
    triples_expr = "transform(ratings, r -> format_string('[%s,%s,%s]', user_id, r.item_id, r.rating))"
    json_template = (
        '{"upload_id":%s,"user_id":%s,"accepted":%s,"rejected":%s,"ratings":[%s]}'
    )
    fields = (
        "upload_id",
        "user_id",
        "accepted",
        "rejected",
        array_join(expr(triples_expr), ","),
    )
    return upload_receipts(uploads).select(
        format_string(json_template, *fields).alias("record")
    )


def read_receipts(store: Store) -> DataFrame:
    """Read the receipts of all applied uploads, using the ``upload_receipts`` output schema."""
    schema = (
        "upload_id bigint, user_id bigint, ratings array<array<string>>, accepted bigint, "
        "rejected bigint"
    )
    records = store.read(RECEIPTS).select(inline(array(from_json("record", schema))))
    ratings_expr = (
        "transform(ratings, r -> (bigint(r[1]) AS item_id, double(r[2]) AS rating))"
    )
    return records.withColumn("ratings", expr(ratings_expr))


def apply_new_uploads(
    store: Store,
    uploads: DataFrame,
    build_changes: Callable[[DataFrame], Iterable[TableChange]],
) -> int:
    """Commit ``build_changes(ratings)`` for unprocessed uploads and return their count.

    The same commit quarantines their invalid lines, records their IDs and appends to ``RECEIPTS``.
    """
    new_uploads = uploads.join(store.read(APPLIED_UPLOADS), "upload_id", "left_anti")
    with ScratchScope(store.spark):
        new_uploads = materialize(new_uploads.dropDuplicates(["upload_id"]))
        if n_uploads := new_uploads.count():
            ratings, rejected = parse_rating_uploads(new_uploads)
            audit_changes = REJECTED_RATINGS.append(rejected), APPLIED_UPLOADS.append(
                new_uploads
            )
            store.commit(
                *build_changes(ratings),
                *audit_changes,
                RECEIPTS.append(_format_receipt_records(new_uploads)),
            )
    return n_uploads


def load_ratings(store: Store, ratings: DataFrame) -> bool:
    """Load existing ratings into ``RATINGS`` as is, unless the initial load is already committed."""
    initial_ratings = ratings.withColumn("upload_id", lit(None).cast("bigint"))
    return store.commit_once(INITIAL_LOAD_ID, lambda: [RATINGS.append(initial_ratings)])


def add_ratings(store: Store, uploads: DataFrame) -> int:
    """Append valid ratings from new uploads to ``RATINGS`` without replacing or merging rows."""
    return apply_new_uploads(store, uploads, lambda ratings: [RATINGS.append(ratings)])
