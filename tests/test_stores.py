from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from reachgraph import workspace
from reachgraph.operators.segments import Segments
from reachgraph.sources import store as store_module
from reachgraph.sources.graph_store import read_neighbors, write_neighbors
from reachgraph.sources.segment_store import (
    SegmentExistsError,
    SegmentStore,
    UnknownSegmentError,
)
from reachgraph.sources.store import Store, Table
from tests.support import assert_rows_equal

LOG_TABLE = Table("log", "id bigint")
SCORES_TABLE = Table("scores", "name string, score bigint", key=("name",))


def scores(spark, *rows):
    return spark.createDataFrame(list(rows), SCORES_TABLE.schema)


def inject_failure(df):
    """Return a DataFrame with the same schema that fails on evaluation, simulating an aborted job."""
    return df.filter(raise_error(lit("stopped")).isNull())


def segments(spark, members_by_segment):
    return Segments(
        spark.createDataFrame(
            [(name, len(ids)) for name, ids in members_by_segment.items()],
            "name string, size long",
        ),
        spark.createDataFrame(
            [
                (name, member)
                for name, ids in members_by_segment.items()
                for member in ids
            ],
            "name string, member_id string",
        ),
    )


def read_store_contents(spark, path):
    catalog, members = (df.collect() for df in SegmentStore(spark, str(path)).read())
    members_by_segment = {
        row.name: sorted(m.member_id for m in members if m.name == row.name)
        for row in catalog
    }
    assert sum(row.size for row in catalog) == len(members)
    assert all(row.size == len(members_by_segment[row.name]) for row in catalog)
    return members_by_segment


def test_unwritten_table_returns_empty_df_with_schema(spark, tmp_path):
    df = Store(spark, str(tmp_path / "missing")).read(SCORES_TABLE)
    assert df.isEmpty() and df.dtypes == [("name", "string"), ("score", "bigint")]


def test_replace_keeps_earlier_versions_readable(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(LOG_TABLE.append(spark.range(1)))
    store.commit(LOG_TABLE.append(spark.range(2)))
    appended_folders = store.folders(LOG_TABLE)
    assert store.superseded_folders() == []
    store.commit(LOG_TABLE.replace(spark.range(7, 8)))
    assert store.superseded_folders() == appended_folders
    assert_rows_equal(Store(spark, str(tmp_path)).read(LOG_TABLE), [(7,)])
    assert_rows_equal(
        Store(spark, str(tmp_path), version=2).read(LOG_TABLE), [(0,), (0,), (1,)]
    )


def test_store_opens_latest_version_after_each_commit(spark, tmp_path):
    for version in range(10):
        store = Store(spark, str(tmp_path))
        assert store.version == version == store.marks.get("count", 0)
        store.commit(marks={"count": version + 1})


def test_upserts_and_deletes_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    store = Store(spark, str(tmp_path))
    store.commit(SCORES_TABLE.upsert(scores(spark, ("a", 1), ("b", 1), (None, 1))))
    store.commit(
        SCORES_TABLE.upsert(scores(spark, (None, 2)), delete=scores(spark, ("b", 0)))
    )
    assert_rows_equal(store.read(SCORES_TABLE), [("a", 1), (None, 2)])
    store.commit(SCORES_TABLE.upsert(scores(spark, ("c", 5), (None, 7))))
    (compacted_folder,) = store.folders(SCORES_TABLE)
    assert_rows_equal(store.read(SCORES_TABLE), [("a", 1), ("c", 5), (None, 7)])
    # Later compactions do not rewrite that folder, but deletes still apply to its rows.
    for name in "abc":
        store.commit(
            SCORES_TABLE.upsert(
                scores(spark, ("d", 1)), delete=scores(spark, (name, 0))
            )
        )
    assert store.folders(SCORES_TABLE)[:-1] == [compacted_folder]
    assert_rows_equal(store.read(SCORES_TABLE), [("d", 1), (None, 7)])


def test_aggregate_table_sums_deltas(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    totals_table = replace(
        SCORES_TABLE,
        fold=lambda grouped: grouped.agg(F.sum("score").alias("score")),
        shown="score > 0",
    )
    store = Store(spark, str(tmp_path))
    for delta in (3, -1, -2, 4, -4):
        store.commit(
            totals_table.add(scores(spark, ("a", delta), (None, 1), (None, 1)))
        )
    assert len(store.folders(totals_table)) == 2
    assert_rows_equal(store.read(totals_table), [(None, 10)])


def test_failed_commit_leaves_no_visible_changes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(LOG_TABLE.append(spark.range(1)))
    changes = [
        LOG_TABLE.replace(spark.range(5)),
        SCORES_TABLE.upsert(inject_failure(scores(spark, ("a", 1)))),
    ]
    with pytest.raises(PySparkException):
        store.commit_once("monday", lambda: changes)
    reopened = Store(spark, str(tmp_path))
    assert_rows_equal(reopened.read(LOG_TABLE), [(0,)])
    assert reopened.commit_once("monday", lambda: changes[:1])
    assert not reopened.commit_once("monday", lambda: changes)


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    first_writer.commit(LOG_TABLE.append(spark.range(1)))
    with pytest.raises(FileExistsError):
        stale_writer.commit(LOG_TABLE.replace(spark.range(5)))
    assert_rows_equal(Store(spark, str(tmp_path)).read(LOG_TABLE), [(0,)])


def test_segment_save_modes(spark, tmp_path):
    store = SegmentStore(spark, str(tmp_path))
    initial = {"../a=50%: 旅行": ["1", "2"], "b": ["3"], "": []}
    assert store.save(segments(spark, initial))
    updates = segments(spark, {"b": ["4", "5"], "B": ["6"]})
    with pytest.raises(SegmentExistsError):
        store.save(updates)
    with pytest.raises(ValueError, match="mode"):
        store.save(updates, "append")
    assert read_store_contents(spark, tmp_path) == initial
    assert store.save(updates, "ignore")
    assert not store.save(updates, "ignore")
    assert Store(spark, str(tmp_path)).version == 2
    assert read_store_contents(spark, tmp_path) == {**initial, "B": ["6"]}
    store.save(updates, "overwrite")
    assert read_store_contents(spark, tmp_path) == {
        **initial,
        "b": ["4", "5"],
        "B": ["6"],
    }
    assert_rows_equal(store.members_of("b"), [("4",), ("5",)])
    store.save(segments(spark, {"b": []}), "overwrite")
    assert read_store_contents(spark, tmp_path) == {**initial, "b": [], "B": ["6"]}


def test_failed_overwrite_preserves_existing_segment(spark, tmp_path):
    store = SegmentStore(spark, str(tmp_path))
    store.save(segments(spark, {"a": ["1"]}))
    catalog, members = segments(spark, {"a": ["2", "3"], "b": ["4"]})
    with pytest.raises(PySparkException):
        store.save(Segments(catalog, inject_failure(members)), "overwrite")
    assert read_store_contents(spark, tmp_path) == {"a": ["1"]}


def test_members_of_distinguishes_empty_from_unknown_segment(spark, tmp_path):
    store = SegmentStore(spark, str(tmp_path))
    store.save(segments(spark, {"empty": []}))
    assert store.members_of("empty").isEmpty()
    with pytest.raises(UnknownSegmentError):
        store.members_of("Empty")


def test_write_neighbors_overwrites_graph_in_either_layout(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_neighbors(store)
    for user, layout in enumerate(["lists", "edges", "lists"]):
        edges = [(user, 8, 0.5000000000000001), (user, 9, 1.0)]
        graph = spark.createDataFrame(edges, ["user_id", "neighbor_id", "similarity"])
        write_neighbors(store, graph, layout=layout)
        assert sorted(read_neighbors(store).select(*graph.columns).collect()) == edges


def test_materialize_writes_to_configured_shared_folder(spark):
    shared_folder = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file:")).is_relative_to(shared_folder) for file in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def files_exist(df):
        return all(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    outer_df = workspace.materialize(spark.range(1))
    with workspace.ScratchScope(spark) as scope:
        scoped_dfs = workspace.run_concurrently(
            spark, *[lambda: workspace.materialize(outer_df)] * 2
        )
        retained_df = scope.keep(scoped_dfs[0])
    assert [*map(files_exist, [outer_df, retained_df, *scoped_dfs])] == [
        True,
        True,
        False,
        False,
    ]


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "FOLDER_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="share"):
        workspace.get_shared_folder(spark)
