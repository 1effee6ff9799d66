"""Streaming results match batch results despite out-of-order files and a mid-run failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reachgraph.operators.factors import predict
from reachgraph.operators.lines import parse_rating_uploads
from reachgraph.plans.factor_model import read_factor_model
from reachgraph.plans.pageviews import PAGEVIEWS
from reachgraph.queries import streams_sql
from reachgraph.queries.catalog import QUERIES
from reachgraph.sources.logs import REJECTED_LINES, REJECTED_RATINGS, stream_lines
from reachgraph.sources.store import Store, Table
from reachgraph.sources.tables import SCHEMAS, read_table, stream_table
from reachgraph.streaming import navigation, ratings
from reachgraph.streaming.runner import start_store_stream
from reachgraph.workspace import materialize
from tests.expectations import RESULT_CHECKS
from tests.odd_tables import make_navigation_line, write_tables
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    to_multiset,
    run_queries,
    run_sql,
    fetch_sql_rows,
    write_csv_files,
)

STREAMING_TABLES = ("nav_lines", "page_hits", "impressions", "rating_uploads")
STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


def write_input_batch(source_dir: str, target_dir: Path, batch_index: int) -> None:
    """Write one third of each streaming table and a full copy of each static table."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        target = target_dir / f"{name}.parquet"
        if name in STREAMING_TABLES:
            sorted_table = (
                table.sort_by("log_date") if "log_date" in table.schema.names else table
            )
            batch_size = table.num_rows // 3 + 1
            target.mkdir(exist_ok=True)
            pq.write_table(
                sorted_table.slice(batch_index * batch_size, batch_size),
                target / f"{batch_index}.parquet",
            )
        elif not target.exists():
            pq.write_table(table, target)


@pytest.fixture(scope="module")
def resumed(spark, odd_tables, tmp_path_factory):
    """Run the streaming queries three times against the same stores.

    The second run fails after the store commit but before Spark's checkpoint commit.
    """
    input_dir = tmp_path_factory.mktemp("arriving")
    stores_dir = tmp_path_factory.mktemp("stores")
    original_commit = Store.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        write_input_batch(odd_tables, input_dir, 2)
        for future in run_queries(
            spark, str(input_dir), STREAMING_QUERIES, stores_dir
        ).values():
            future.result()
        write_input_batch(odd_tables, input_dir, 0)
        patch.setattr(Store, "commit", commit_then_fail)
        for future in run_queries(
            spark, str(input_dir), STREAMING_QUERIES, stores_dir
        ).values():
            assert isinstance(future.exception(), StreamingQueryException)
        write_input_batch(odd_tables, input_dir, 1)
        patch.setattr(Store, "commit", original_commit)
        return stores_dir, run_queries(
            spark, str(input_dir), STREAMING_QUERIES, stores_dir
        )


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_QUERIES if name not in RESULT_CHECKS]
)
def test_rows_are_processed_exactly_once(resumed, odd_tables, name):
    expected = run_sql(odd_tables, getattr(streams_sql, name.upper()))
    assert_tables_equal(resumed[1][name].result(), expected)


def test_malformed_lines_are_quarantined_once(spark, resumed, odd_tables):
    stores_dir = resumed[0]
    short_lines_sql = "SELECT file_name, line, 'short' FROM nav_lines WHERE len(string_split(line, ',')) < 19"
    quarantined = (
        Store(spark, str(stores_dir / "stream_pageview_load"))
        .read(REJECTED_LINES)
        .collect()
    )
    assert sorted(quarantined) == sorted(fetch_sql_rows(odd_tables, short_lines_sql))
    rejected = to_multiset(
        parse_rating_uploads(read_table(spark, odd_tables, "rating_uploads")).rejected
    )
    for query_name in ("stream_rating_uploads", "stream_factor_updates"):
        assert (
            rejected
            and to_multiset(
                Store(spark, str(stores_dir / query_name)).read(REJECTED_RATINGS)
            )
            == rejected
        )


def test_text_files_are_ingested_on_arrival(spark, tmp_path):
    source = write_csv_files(tmp_path / "in")
    path = str(tmp_path / "out")
    query = navigation.stream_pageview_load(
        stream_lines(spark, source), path, "100 milliseconds"
    )
    try:
        for visitor in ("v1", "v2"):
            # Spark ignores files prefixed with "_", so the stream never reads a partial write.
            write_csv_files(
                tmp_path / "in",
                _draft=[make_navigation_line(visitor, "", "//a"), "cut,off"],
            )
            (tmp_path / "in/_draft.csv").rename(tmp_path / f"in/{visitor}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    store = Store(spark, path)
    assert_rows_equal(
        store.read(PAGEVIEWS).select("visitor_id", "host"), [("v1", "a"), ("v2", "a")]
    )
    assert_rows_equal(
        store.read(REJECTED_LINES).select("file_name"), [("v1.csv",), ("v2.csv",)]
    )


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(
    spark, tmp_path, odd_tables
):
    Store(spark, str(tmp_path)).commit(marks={"batch": 4})
    query = ratings.stream_rating_uploads(
        stream_table(spark, odd_tables, "rating_uploads"), str(tmp_path)
    )
    with pytest.raises(StreamingQueryException, match="back at 0"):
        query.awaitTermination()


def test_uploads_update_factor_model_without_retraining(spark, tmp_path):
    # Even users like even items and odd users like odd items. User 100 and item 50 are new.
    training_rows = [
        (u, i, 5.0 if u % 2 == i % 2 else 1.0) for u in range(20) for i in range(10)
    ]
    uploads = [(100, 100, "0,5\n2,5\n1,1\n3,1")]
    uploads += [(user, user, f"50,{5 if user % 2 else 1}") for user in range(8)]
    input_dir = write_tables(tmp_path, ratings=training_rows, rating_uploads=uploads)
    model_path = str(tmp_path / "model")
    ratings.initialize_factor_model(
        Store(spark, model_path), read_table(spark, input_dir, "ratings")
    )
    before = read_factor_model(Store(spark, model_path))
    upload_stream = stream_table(spark, input_dir, "rating_uploads")
    ratings.stream_factor_updates(upload_stream, model_path).awaitTermination()
    after = read_factor_model(Store(spark, model_path))

    expected_likes = {(100, 8): True, (100, 9): False, (19, 50): True, (18, 50): False}
    test_df = spark.createDataFrame(list(expected_likes), ["user_id", "item_id"])
    assert {row.prediction for row in predict(before, test_df).collect()} == {3.0}
    for user, item, prediction in predict(after, test_df).collect():
        assert prediction > 4 if expected_likes[user, item] else prediction < 2
    assert before.items.exceptAll(after.items).isEmpty()
    assert before.users.filter("user_id >= 8").exceptAll(after.users).isEmpty()


def test_factor_model_is_independent_of_batch_boundaries(spark, resumed, odd_tables):
    single_run_result = QUERIES["stream_factor_updates"](spark, odd_tables).toArrow()
    assert_tables_equal(resumed[1]["stream_factor_updates"].result(), single_run_result)


def test_later_ratings_refit_new_item(spark, tmp_path):
    training_rows = [
        (u, i, 5.0 if u % 2 == i % 2 else 1.0) for u in range(20) for i in range(10)
    ]
    model_path = str(tmp_path / "model")
    input_dir = str(tmp_path / "inbox")
    ratings.initialize_factor_model(
        Store(spark, model_path),
        spark.createDataFrame(training_rows, SCHEMAS["ratings"]),
    )
    for uploads in ([(0, 0, "50,1")], [(user, user, "50,5") for user in range(1, 16)]):
        uploads_df = spark.createDataFrame(uploads, SCHEMAS["rating_uploads"])
        uploads_df.write.parquet(f"{input_dir}/rating_uploads.parquet", mode="append")
        upload_stream = stream_table(spark, input_dir, "rating_uploads")
        ratings.stream_factor_updates(upload_stream, model_path).awaitTermination()
    test_df = spark.createDataFrame([(19, 50)], ["user_id", "item_id"])
    assert (
        predict(read_factor_model(Store(spark, model_path)), test_df).first().prediction
        > 4
    )


def test_micro_batches_scan_only_cells_table(spark, odd_tables, tmp_path, monkeypatch):
    """Only the two model streams look up previously stored cells; stored pairs are never read."""
    query_names = [
        name for name in STREAMING_QUERIES if name != "stream_factor_updates"
    ]
    original_scan, scanned_tables = Store._scan, set()

    def record_scan(store, table, *args):
        if store.spark is not spark:
            scanned_tables.add(table.name)
        return original_scan(store, table, *args)

    monkeypatch.setattr(Store, "_scan", record_scan)
    for batch_index in range(2):
        write_input_batch(odd_tables, tmp_path, batch_index)
        for future in run_queries(
            spark, str(tmp_path), query_names, tmp_path / "stores"
        ).values():
            future.result()
    assert scanned_tables == {"cells"}


def test_scratch_files_are_cleaned_up_after_each_batch(spark, tmp_path):
    numbers_table = Table("numbers", "id bigint")
    scratch_files = []

    def build_changes(_, batch_df):
        materialized_df = materialize(batch_df)
        scratch_files.append(
            Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        )
        assert sum(file.exists() for file in scratch_files) == 1
        return [numbers_table.append(materialized_df)]

    spark.range(20, numPartitions=20).write.parquet(str(tmp_path / "in"))
    reader = spark.readStream.schema(numbers_table.schema).option(
        "maxFilesPerTrigger", 1
    )
    start_store_stream(
        reader.parquet(str(tmp_path / "in")), str(tmp_path / "out"), build_changes
    ).awaitTermination()
    assert len(scratch_files) == 20 and not any(file.exists() for file in scratch_files)
