"""Segment files are either read in full or rejected. The malformed test files are synthetic."""

import json
from pathlib import Path

import pytest

from reachgraph.operators.segments import get_active_segments
from reachgraph.plans import pageviews, segments
from reachgraph.queries import inputs
from reachgraph.sources.logs import REJECTED_LINES
from reachgraph.sources.replay import stage_text_files
from reachgraph.sources.segment_files import SegmentFileError, read_segment_files
from reachgraph.sources.segment_store import SegmentStore
from reachgraph.sources.store import Store
from reachgraph.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows_equal, to_multiset

RECORD = '{"name": "a", "IDs": ["1"], "size": 1}'
EDGE_CASE_SEGMENTS = {
    'z"}, {"name": "': ["}", "}}", "{", '\\"}', "\\", "a\nb", "007", ""],
    "empty": [],
    "旅行 }": [str(member) for member in range(3000)],
    "": ["é"],
}


def test_export_writes_single_json_array_and_round_trips(spark, tmp_path, large_plans):
    rows = [
        (entry_no, name, ids, None)
        for entry_no, (name, ids) in enumerate(EDGE_CASE_SEGMENTS.items())
    ]
    entries = spark.createDataFrame(rows, SCHEMAS["segment_store"])
    store_path, export_path, copy_path = (
        str(tmp_path / name) for name in ("store", "export", "copy")
    )
    assert (
        json.loads(
            Path(segments.export_segments(spark, store_path, export_path)).read_bytes()
        )
        == []
    )
    assert segments.read_segment_entries(spark, export_path).isEmpty()

    SegmentStore(spark, store_path).save(get_active_segments(entries, "entry_no"))
    exported = json.loads(
        Path(segments.export_segments(spark, store_path, export_path)).read_bytes()
    )
    assert exported == [
        {"name": name, "IDs": sorted(ids), "size": len(ids)}
        for name, ids in EDGE_CASE_SEGMENTS.items()
    ]
    segments.import_segments(spark, export_path, copy_path)
    for before, after in zip(
        *(SegmentStore(spark, path).read() for path in (store_path, copy_path))
    ):
        assert to_multiset(before) == to_multiset(after)


def test_all_created_segments_can_be_imported(spark, odd_tables, tmp_path):
    requests = read_table(spark, odd_tables, "segment_requests")
    export_path = str(tmp_path / "export")
    store = SegmentStore(spark, str(tmp_path / "store"))
    results = segments.create_segments(
        inputs.pageviews(spark, odd_tables), requests, store, export_path
    )
    entries = segments.read_segment_entries(spark, export_path)
    members = entries.selectExpr("name", "explode_outer(member_ids)", "stated_size")
    assert entries.count() == requests.count() and to_multiset(members) == to_multiset(
        results.drop("request_id")
    )


def test_file_split_across_partitions_preserves_record_order(spark, tmp_path):
    records = [
        {"name": f"{n}" + "}" * (n % 3), "IDs": ["x" * 40], "size": n}
        for n in range(99)
    ]
    (tmp_path / "store.json").write_text(json.dumps(records))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        entries = read_segment_files(spark, str(tmp_path)).select("entry_no", "name")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows_equal(
        entries,
        [(entry_no, record["name"]) for entry_no, record in enumerate(records, 1)],
    )


@pytest.mark.parametrize(
    "layout",
    [
        "[R] more",
        "[R][R]",
        "[R]}",
        "[R, R",
        "[R,",
        "[R R]",
        "[R, 5]",
        "R\n" + RECORD[:-1],
    ],
)
def test_truncated_or_malformed_file_is_rejected(spark, tmp_path, layout):
    (tmp_path / "bad.json").write_text(layout.replace("R", RECORD))
    with pytest.raises(SegmentFileError, match="bad.json"):
        read_segment_files(spark, str(tmp_path))


def test_replayed_lines_are_quarantined_with_source_file_name(spark, tmp_path):
    lines = [("007", "cut,off"), ("logs/5%=é.csv", "short")]
    source = stage_text_files(spark.createDataFrame(lines, ["file_name", "line"]))
    pageviews.load_pageviews(spark, source, str(tmp_path))
    assert_rows_equal(
        Store(spark, str(tmp_path)).read(REJECTED_LINES).drop("reason"), lines
    )
