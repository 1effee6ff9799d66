import json
from datetime import date

import pytest

from reachgraph.cli import main
from tests.odd_tables import (
    HEADER,
    make_impression_line,
    make_navigation_line,
    write_tables,
)
from tests.support import (
    get_data_folder,
    read_json_lines,
    read_json_lines,
    write_csv_files,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_lookalike_pipeline_end_to_end(run, tmp_path, capsys):
    views, segments, graph = (
        tmp_path / name for name in ("views", "segments", "graph")
    )
    hits = [
        ("1", "2024-02-06", "//a"),
        ("1", "2024-02-05", "//b"),
        ("v9", "2024-02-05", "//a"),
    ]
    source = write_csv_files(
        tmp_path / "nav", a=[make_navigation_line(*hit) for hit in hits]
    )
    run("load-pageviews", source, views)
    assert sorted(record["host"] for record in run("hosts", views)) == ["a", "b"]
    assert run("audience", views, "b") == [{"visitor_id": "1"}]
    run("new-visitors", views, "a", "--output", tmp_path / "series")
    days = [record["visit_date"] for record in read_json_lines(tmp_path / "series")]
    assert days == ["2024-02-05", "2024-02-06"]

    assert len(run("create-segment", views, "either", "--any", "a", "b")) == 2
    assert (
        len(run("create-segment", views, "ruled", "--rule", '{"any": [{"host": "b"}]}'))
        == 1
    )
    run("create-segment", views, "both", "--all", "a", "b", "--save-to", segments)
    assert run("list-segments", segments) == [{"name": "both", "size": 1}]

    ads = [HEADER] + [make_impression_line(user, 10, True) for user in (1, 2)] * 3
    assert run("build-model", write_csv_files(tmp_path / "ads", a=ads), graph) == [
        {"model_users": 2}
    ]
    expected = {"user_id": 2, "score": 1.0, "n_seeds": 1, "rank": 1}
    assert run("lookalike", segments, graph, "both") == [expected]
    request = json.dumps({"request_id": 5, "name": "both", "min_similarity": 0.7})
    requests = write_csv_files(tmp_path / "requests", a=[request])
    export = tmp_path / "export"
    assert run("expand", segments, graph, requests, export) == [
        {"request_id": 5, **expected}
    ]
    with pytest.raises(SystemExit):
        run("lookalike", segments, graph, "either")
    assert "There is no segment named 'either'." in capsys.readouterr().err


def test_recommender_commands_use_stored_model(run, tmp_path):
    write_tables(
        tmp_path, ratings=[(1, 10, 4.0), (1, 20, 2.0), (2, 20, 5.0), (2, 30, 1.0)]
    )
    model = tmp_path / "model"
    assert run("build-item-model", tmp_path / "ratings.parquet", model) == [
        {"item_pairs": 2}
    ]
    assert run("recommend", model, 1) == [
        {"user_id": 1, "rank": 1, "item_id": 30, "prediction": 2}
    ]
    assert run("predict", model, 3, 20)[0]["prediction"] is None

    upload = json.dumps({"upload_id": 1, "user_id": 3, "payload": "10,5\nbad\n30,3"})
    uploads = write_csv_files(tmp_path / "uploads", a=[upload])
    accepted = [{"item_id": 10, "rating": 5}, {"item_id": 30, "rating": 3}]
    receipt = {
        "upload_id": 1,
        "user_id": 3,
        "ratings": accepted,
        "accepted": 2,
        "rejected": 1,
    }
    for _ in range(2):
        assert run("add-ratings", uploads, model) == [receipt]
    (folder,) = (model / "receipts").iterdir()
    assert [record["ratings"] for record in read_json_lines(folder)] == [
        [[3, 10, 5], [3, 30, 3]]
    ]
    assert run("predict", model, 3, 20)[0]["prediction"] == 4


def test_search(run, tmp_path):
    write_tables(tmp_path, documents=[(1, "red"), (2, "Red wine"), (3, "water")])
    results = run("search", tmp_path / "documents.parquet", "WINE", "red", "--count", 2)
    assert [record["text"] for record in results] == ["Red wine", "red"]


def test_catch_up_is_idempotent(run, tmp_path):
    write_tables(tmp_path, impressions=[(1, 10, "True", date(2024, 2, 5))] * 3)
    for _ in range(2):
        (user,) = run("catch-up", "stream_active_users", tmp_path, tmp_path / "store")
        assert user["n_interactions"] == 3


def test_missing_store_exits_with_error(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("hosts", tmp_path)
    assert "No page views have been loaded" in capsys.readouterr().err


def test_runs_catalog_query(run):
    preview = run("query", "head_rows", get_data_folder("sf0.001"))
    assert sorted(record["position"] for record in preview) == list(range(1, 16))


def test_query_accepts_only_known_parameters(run, tmp_path, capsys):
    day = date(2024, 2, 5)
    write_tables(
        tmp_path, impressions=[(1, item, "True", day) for item in (10, 20, 30)]
    )
    results = run("query", "pairs_for_entity", tmp_path, "entity_id=30")
    assert sorted((pair["id_a"], pair["id_b"]) for pair in results) == [
        (10, 30),
        (20, 30),
    ]
    with pytest.raises(SystemExit):
        run("query", "pairs_for_entity", tmp_path, "item=30")
    assert "takes entity_id" in capsys.readouterr().err
