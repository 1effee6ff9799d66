"""Tests for batch job outputs, failure recovery and idempotency.

The malformed lines and payloads in this module are synthetic test data.
"""

import json
from datetime import date

import pytest

from reachgraph.operators.neighbors import unpack_lists
from reachgraph.operators.search import score_documents, search_documents
from reachgraph.operators.similarity import build_item_edges
from reachgraph.plans import (
    item_model,
    lookalike,
    pageviews,
    ratings,
    refresh,
    segments,
    user_model,
)
from reachgraph.plans.impressions import load_interactions
from reachgraph.plans.search_index import build_search_index
from reachgraph.queries import documents_sql, inputs
from reachgraph.queries.documents import STANDING_QUERY
from reachgraph.sources import logs
from reachgraph.sources.files import AtomicFolder
from reachgraph.sources.graph_store import RECORDS, read_neighbor_files, read_neighbors
from reachgraph.sources.segment_store import SegmentExistsError, SegmentStore
from reachgraph.sources.store import Store
from reachgraph.sources.tables import SCHEMAS, read_table
from reachgraph.workspace import materialize
from tests.odd_tables import HEADER, make_impression_line, make_navigation_line
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    to_multiset,
    read_json_lines,
    run_sql,
    write_csv_files,
)


def make_click_lines(*users):
    return [
        make_impression_line(user, item, True)
        for user in users
        for item in (10, 20, 30)
    ]


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def test_load_pageviews_is_idempotent(spark, tmp_path):
    line = make_navigation_line("v1", "2024-02-05", 'http://a.example/"news')
    source = write_csv_files(tmp_path / "in", monday=[line, "cut,off", "", line])
    target = str(tmp_path / "out")
    first_result = to_multiset(
        pageviews.load_pageviews(spark, source, target, view="loaded")
    )
    assert (
        to_multiset(pageviews.load_pageviews(spark, source, target, view="loaded"))
        == first_result
    )
    assert_rows_equal(
        spark.sql("SELECT host, path1 FROM loaded"), [("a.example", '"news')] * 2
    )
    rejected = Store(spark, target).read(logs.REJECTED_LINES)
    assert_rows_equal(
        rejected, [("monday.csv", "cut,off", "short"), ("monday.csv", "", "short")]
    )


def test_header_is_read_from_first_non_empty_file(spark, tmp_path):
    first_line = make_impression_line(1, 2, True)
    other_line = make_impression_line(3, 4, "true")
    source = write_csv_files(
        tmp_path / "ads 100% [new]",
        a=[],
        b=[first_line, other_line],
        c=[other_line, first_line],
    )
    log = logs.read_impression_log(
        spark, source.replace("[", r"\[").replace("]", r"\]")
    )
    assert_rows_equal(log.rows, [(3, 4, 0)] * 2)


def test_log_loading_and_validation_quarantine_malformed_lines(spark, tmp_path):
    bad_id_line = make_impression_line("x", 1, True)
    source = write_csv_files(
        tmp_path / "in",
        a=[HEADER, bad_id_line, "1,2", make_impression_line(" +07", 1, 1)],
    )
    loaded = load_interactions(
        logs.read_impression_log(spark, source), str(tmp_path / "ads")
    )
    assert_rows_equal(loaded, [(7, 1, 0)])
    rejected = Store(spark, str(tmp_path / "ads")).read(logs.REJECTED_LINES)
    assert_rows_equal(
        rejected, [("a.csv", bad_id_line, "bad_id"), ("a.csv", "1,2", "short")]
    )

    lines = table(
        spark,
        "nav_lines",
        (1, "n.csv", "1,2"),
        (2, "n.csv", make_navigation_line("", "", "")),
    )
    report = pageviews.validate_navigation_log(lines, str(tmp_path / "nav"))
    assert_rows_equal(report, [("n.csv", 2, 1, 0, 1, 1, 1)])
    rejected = Store(spark, str(tmp_path / "nav")).read(logs.REJECTED_LINES)
    assert_rows_equal(rejected, [("n.csv", "1,2", "short")])


def test_interrupted_build_preserves_previous_model(spark, tmp_path, monkeypatch):
    def build_model(name, *users):
        source = write_csv_files(tmp_path / name, a=[HEADER, *make_click_lines(*users)])
        return user_model.build_similarity_model(spark, source, str(tmp_path / "model"))

    def raise_interrupted(*_):
        raise InterruptedError

    first_result = to_multiset(build_model("one", 1, 2))
    monkeypatch.setattr(AtomicFolder, "create", raise_interrupted)
    with pytest.raises(InterruptedError):
        build_model("two", 3, 4)
    assert (
        to_multiset(
            read_neighbors(Store(spark, str(tmp_path / "model"))).drop("position")
        )
        == first_result
    )


def test_rebuild_overwrites_previous_model(spark, tmp_path):
    bad_id_line = make_impression_line("7.0", 10, True)
    model_path = str(tmp_path / "model")
    source = write_csv_files(
        tmp_path / "one",
        a=[HEADER, *make_click_lines(1)],
        b=[HEADER, *make_click_lines(2), bad_id_line, "x"],
    )
    assert_rows_equal(
        user_model.build_similarity_model(spark, source, model_path),
        [(1, 2, 1.0), (2, 1, 1.0)],
    )
    store = Store(spark, model_path)
    assert_rows_equal(
        store.read(logs.REJECTED_LINES),
        [("b.csv", bad_id_line, "bad_id"), ("b.csv", "x", "short")],
    )
    records = read_json_lines(*store.folders(RECORDS))
    assert {"user": 1, "similars": [{"_1": 2, "_2": 1.0}], "len": 1} in records

    source = write_csv_files(tmp_path / "two", a=[HEADER, *make_click_lines(3, 4)])
    assert_rows_equal(
        user_model.build_similarity_model(spark, source, model_path),
        [(3, 4, 1.0), (4, 3, 1.0)],
    )


def test_import_neighbors_quarantines_incomplete_entries(spark, tmp_path):
    entries = [{"_1": None, "_2": 0.9}, {"_1": 2, "_2": 0.6}, None, {"_1": 3}]
    source = write_csv_files(
        tmp_path / "in", a=[json.dumps({"len": 4, "similars": entries, "user": 1})]
    )
    model_path = str(tmp_path / "model")
    assert_rows_equal(
        user_model.import_neighbors(spark, source, model_path), [(1, 2, 0.6, 1)]
    )
    rejected = Store(spark, model_path).read(user_model.REJECTED_ENTRIES)
    assert_rows_equal(
        rejected, [(1, None, 0.9, 0), (1, None, None, 2), (1, 3, None, 3)]
    )


def test_corrupt_neighbor_file_fails_instead_of_dropping_users(spark, tmp_path):
    source = write_csv_files(tmp_path, a=['{"user": 1, "similars": [{"_1": 2, '])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        unpack_lists(read_neighbor_files(spark, source)).rows.collect()


def test_import_segments_deduplicates_by_name_keeping_first(spark, tmp_path):
    def serialize_segments(*entries):
        return [
            json.dumps(
                [{"IDs": ids, "name": name, "size": 2} for name, ids in entries],
                indent=4,
            )
        ]

    source = write_csv_files(
        tmp_path / "in",
        b=serialize_segments(("x", ["9"]), ("y", [7, "7", None, "8"])),
        a=serialize_segments(("x", [])),
    )
    audit = segments.import_segments(spark, source, str(tmp_path / "store"))
    expected = [(1, "x", 2, 0, 0, False, True), (2, "x", 2, 1, 1, False, False)]
    assert_rows_equal(audit, [*expected, (3, "y", 2, 4, 2, True, True)])
    catalog, members = SegmentStore(spark, str(tmp_path / "store")).read()
    assert_rows_equal(catalog.select("name", "size"), [("x", 0), ("y", 2)])
    assert_rows_equal(members, [("y", "7"), ("y", "8")])


def test_create_segments_saves_flagged_requests_and_exports_all(spark, tmp_path):
    views = spark.createDataFrame(
        [("a", "1"), ("a", "2"), ("b", "2")], ["host", "visitor_id"]
    )
    requests = table(
        spark,
        "segment_requests",
        (1, "pair", ["a", "b"], 0, 0),
        (2, "pair", ["a", "b"], 1, 1),
        (3, "pair", ["a"], 0, 1),
        (4, "nobody", ["c"], 0, 1),
    )
    store = SegmentStore(spark, str(tmp_path / "store"))
    export_path = str(tmp_path / "export")
    with pytest.raises(SegmentExistsError):
        segments.save_segments(views, requests, store, "error")
    segments.create_segments(views, requests, store, export_path)
    assert_rows_equal(store.read().catalog, [("pair", 1, 2), ("nobody", 0, 4)])
    assert_rows_equal(store.read().members, [("pair", "2")])
    records = read_json_lines(
        *Store(spark, export_path).folders(segments.SEGMENT_EXPORT)
    )
    assert sorted(tuple(record.values()) for record in records) == [
        (1, "pair", ["1", "2"], 2),
        (2, "pair", ["2"], 1),
        (3, "pair", ["1", "2"], 2),
        (4, "nobody", [], 0),
    ]


@pytest.mark.parametrize("mode", ["ignore", "overwrite"])
def test_save_segments_is_idempotent(spark, tmp_path, odd_tables, mode):
    store = SegmentStore(spark, str(tmp_path))
    views = inputs.pageviews(spark, odd_tables)
    store.save(inputs.read_saved_segments(spark, odd_tables))

    def save_and_read():
        segments.save_segments(
            views, read_table(spark, odd_tables, "segment_requests"), store, mode
        )
        return [to_multiset(df) for df in SegmentStore(spark, str(tmp_path)).read()]

    assert save_and_read() == save_and_read()


def test_clusters_are_saved_as_named_segments(spark, tmp_path):
    store = SegmentStore(spark, str(tmp_path))
    for clusters in ([("a", 0), ("b", 1), ("c", 2)], [("a", 0), ("b", 0), ("c", 2)]):
        segments.save_clusters(
            spark.createDataFrame(clusters, ["visitor_id", "cluster"]), store
        )
    members = [("cluster-0", "a"), ("cluster-0", "b"), ("cluster-2", "c")]
    assert_rows_equal(store.read().members, members)
    sizes = [("cluster-0", 2), ("cluster-1", 0), ("cluster-2", 1)]
    assert_rows_equal(store.read().catalog.select("name", "size"), sizes)


def test_expand_requests_exports_in_rank_order_and_records_unknown_segments(
    spark, tmp_path, odd_tables
):
    saved = inputs.read_saved_segments(spark, odd_tables)
    edges = inputs.stored_edges(spark, odd_tables)
    names = [row.name for row in saved.catalog.collect()]
    requests = table(
        spark,
        "lookalike_requests",
        *((n, name, 0.5) for n, name in enumerate(["?", *names]))
    )
    lookalikes = lookalike.expand_requests(requests, saved, edges, str(tmp_path))
    store = Store(spark, str(tmp_path))
    expected = [
        row.asDict() for row in lookalikes.orderBy("request_id", "rank").collect()
    ]
    assert (
        expected
        and read_json_lines(*store.folders(lookalike.LOOKALIKE_EXPORT)) == expected
    )
    assert_rows_equal(store.read(lookalike.UNKNOWN_REQUESTS), [(0, "?")])


def test_extended_segments_contain_members_and_prospects(spark, tmp_path, odd_tables):
    saved = inputs.read_saved_segments(spark, odd_tables)
    edges = inputs.stored_edges(spark, odd_tables)
    target = SegmentStore(spark, str(tmp_path))
    prospects = lookalike.extend_segments(saved, edges, target, limit=2)
    new_members = to_multiset(prospects.selectExpr("name", "string(user_id)"))
    assert (
        new_members
        and to_multiset(target.read().members)
        == to_multiset(saved.members) + new_members
    )
    assert target.read().catalog.count() == saved.catalog.count()


def test_merge_first_seen_handles_late_data_and_skips_duplicate_loads(spark, tmp_path):
    def merge(load_id, *days):
        rows = [("a", "v", day and date(2024, 2, day)) for day in days]
        batch = spark.createDataFrame(
            rows, "host string, visitor_id string, visit_date date"
        )
        return pageviews.merge_first_seen(Store(spark, str(tmp_path)), batch, load_id)

    assert merge("1", None) and merge("2", 9, 9) and merge("3", 4)
    assert not merge("2", 9, 9)
    stored = Store(spark, str(tmp_path)).read(pageviews.FIRST_SEEN)
    assert_rows_equal(stored, [("a", "v", date(2024, 2, 4), date(2024, 2, 9), 4)])


def test_merging_impressions_inserts_updates_and_deletes_pairs(spark, tmp_path):
    def merge(load_id, *rows):
        store = Store(spark, str(tmp_path))
        batch = spark.createDataFrame(list(rows), ["user_id", "item_id", "rating"])
        user_model.merge_similarity_model(store, batch, load_id)
        return store.read(user_model.NEIGHBOR_PAIRS)

    assert_rows_equal(
        merge("1", (1, 10, 1), (1, 20, 1), (1, 30, 0), (2, 10, 1), (2, 40, 0)), []
    )
    assert_rows_equal(merge("2", (2, 50, 0)), [(1, 2, 1, 1.0)])
    assert_rows_equal(merge("3", (2, 20, 0)), [(1, 2, 2, 0.707107)])
    assert_rows_equal(merge("3", (2, 20, 0)), [(1, 2, 2, 0.707107)])
    assert_rows_equal(merge("4", (2, 20, 0), (2, 20, 0)), [])


def test_add_ratings_deduplicates_uploads_and_quarantines_malformed_lines(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    upload = (5, 1, "10,4\r\n\n10;4\n11,nan")
    retry = (6, 1, "10,4")
    for _ in range(2):
        ratings.load_ratings(store, table(spark, "ratings", (None, 10, 2.0)))
    assert (
        ratings.add_ratings(store, table(spark, "rating_uploads", upload, upload)) == 1
    )
    assert (
        ratings.add_ratings(store, table(spark, "rating_uploads", upload, retry)) == 1
    )
    assert_rows_equal(
        store.read(ratings.RATINGS),
        [(None, 10, 2.0, None), (1, 10, 4.0, 5), (1, 10, 4.0, 6)],
    )
    assert_rows_equal(
        store.read(logs.REJECTED_RATINGS), [(5, 1, 2, "10;4"), (5, 1, 3, "11,nan")]
    )


def test_item_model_build_and_refresh_are_idempotent(spark, tmp_path, odd_tables):
    store = Store(spark, str(tmp_path))
    base_ratings, uploads = (
        read_table(spark, odd_tables, name) for name in ("ratings", "rating_uploads")
    )
    item_model.build_item_model(store, base_ratings)
    expected = build_item_edges(inputs.read_rating_cells(spark, odd_tables))
    assert_tables_equal(item_model.read_item_edges(store).toArrow(), expected.toArrow())
    assert item_model.refresh_item_model(store, uploads) == uploads.count()
    version = store.version
    assert not item_model.build_item_model(store, base_ratings)
    assert not item_model.refresh_item_model(store, uploads)
    assert Store(spark, str(tmp_path)).version == version


def test_search_with_stored_index_matches_reference_sql(spark, tmp_path, odd_tables):
    documents = read_table(spark, odd_tables, "documents")
    requests = read_table(spark, odd_tables, "search_requests")
    weights = build_search_index(documents, str(tmp_path))
    actual = search_documents(documents, requests, weights).toArrow()
    assert_tables_equal(actual, run_sql(odd_tables, documents_sql.SEARCH_DOCUMENTS))
    scores = score_documents(documents, STANDING_QUERY, weights).toArrow()
    assert_tables_equal(scores, run_sql(odd_tables, documents_sql.SCORE_DOCUMENTS))


def test_refresh_resumes_after_last_completed_stage(spark, tmp_path):
    navigation_path = write_csv_files(
        tmp_path / "nav", a=[make_navigation_line("1", "", "http://a.example"), "x"]
    )
    requests = table(spark, "segment_requests", (7, "readers", ["a.example"], 0, 1))
    target = tmp_path / "out"

    def run_refresh(run_id):
        return refresh.refresh_audiences(
            navigation_path, str(tmp_path / "ads"), requests, str(target), run_id
        )

    def get_stage_versions():
        stages = ("pageviews", "segments", "graph", "lookalikes")
        return [Store(spark, str(target / stage)).version for stage in stages]

    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_refresh("monday")
    assert get_stage_versions() == [1, 1, 0, 0]
    write_csv_files(tmp_path / "ads", a=[HEADER, *make_click_lines(1, 2)])
    for _ in range(2):
        assert_rows_equal(run_refresh("monday"), [(7, 2, 1.0, 1)])
        assert get_stage_versions() == [1, 1, 1, 1]
    write_csv_files(tmp_path / "ads", b=[HEADER, *make_click_lines(3)])
    assert_rows_equal(run_refresh("tuesday"), [(7, 2, 1.0, 1), (7, 3, 1.0, 1)])


def test_find_affected_pairs_does_not_materialize_item_level_join(
    spark, tmp_path, monkeypatch
):
    def record_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    store, plans = Store(spark, str(tmp_path)), []
    stored_pairs = [(1, 2, 1, 1.0), (2, 3, 1, 1.0), (2, 4, 1, 1.0), (3, 4, 1, 1.0)]
    pairs_table = user_model.NEIGHBOR_PAIRS
    store.commit(
        pairs_table.upsert(spark.createDataFrame(stored_pairs, pairs_table.schema))
    )
    cells = [(1, 10), (2, 10), (2, 20), (3, 10), (3, 30), (4, 20), (4, 30)]
    cells_df = spark.createDataFrame(
        [(*cell, 3, cell == (2, 10)) for cell in cells],
        ["user_id", "item_id", "activity", "changed"],
    )
    monkeypatch.setattr(user_model, "materialize", record_plan_and_materialize)
    assert_rows_equal(
        user_model._find_affected_pairs(store, cells_df).select("id_a", "id_b"),
        [(1, 2), (2, 3)],
    )
    assert not any("Join" in plan and "item_id" in plan for plan in plans)
