"""Tests for WARC I/O. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import json
from collections import Counter
from datetime import datetime, timezone
from hashlib import sha256
from types import SimpleNamespace

import pytest

from reachgraph.llm import warc
from reachgraph.llm.queries import SCHEMAS
from tests.llm.corpus import with_conflicting_columns

NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


def record(record_type, block, extra_headers=""):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n http://a.test/\r\n{extra_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def round_trip_records(spark, rows, base_dir):
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMAS["pages"]))
    raw_dir = str(base_dir / "whole é 1%")
    normalized_dir = str(base_dir / "by record")
    assert warc.write_archives(pages_df, raw_dir, NOON) == len(rows)
    assert warc.normalize_archives(spark, raw_dir, normalized_dir) == len(rows)
    return warc.read_records(
        warc.read_index(spark, normalized_dir), normalized_dir
    ).collect()


def test_edge_case_pages_round_trip(spark, tmp_path, large_plans):
    duplicate_html, short_html = "é" * 50, "x" * 99
    responses = [
        (3, duplicate_html),
        (3, duplicate_html),
        (5, short_html),
        (6, short_html),
        (7, None),
        (8, ""),
        (-1, "é"),
    ]
    responses += [(None, "y" * 100), (None, "y" * 100), (9, "<p>" * 1_000_000)]
    responses += [(10, "\r\n\r\n" + record("response", b"inner").decode())]
    revisits = [
        (4, duplicate_html),
        (11, duplicate_html),
        (11, duplicate_html),
        (None, duplicate_html),
    ]
    urls = {5: None, 6: "http://a.test/a b\r\nWARC-Type: revisit"}
    rows = [
        (page_id, urls.get(page_id, "http://é.test/"), html)
        for page_id, html in revisits + responses
    ]
    records = round_trip_records(spark, rows, tmp_path)

    expected = Counter()
    for page in responses + revisits:
        payload = (page[1] or "").encode()
        record_fields = (
            ("revisit", 3, None) if page in revisits else ("response", None, payload)
        )
        expected[
            (page[0], len(payload), sha256(payload).hexdigest(), *record_fields)
        ] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert Counter(tuple(row[name] for name in columns) for row in records) == expected
    escaped_url = "http://a.test/a%20b%0D%0AWARC-Type:%20revisit"
    assert {row.url for row in records} == {None, escaped_url, "http://é.test/"}


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    records = [
        record("warcinfo", b""),
        record("resource", bytes(3 << 20)),
        record("x", b"\n\n"),
    ]
    stream = b"".join(records)
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "one stream.warc.gz").write_bytes(gzip.compress(stream))
    (input_dir / "cut.warc.gz").write_bytes(
        gzip.compress(stream[:25]) + gzip.compress(stream[25:])
    )
    assert warc.normalize_archives(spark, str(input_dir), str(output_dir)) == 6
    for name in ("one stream.warc.gz", "cut.warc.gz"):
        data = (output_dir / name).read_bytes()
        entries = map(
            json.loads, (output_dir / f"{name}.index.jsonl").read_text().splitlines()
        )
        assert [
            gzip.decompress(data[e["offset"] :][: e["length"]]) for e in entries
        ] == records
        assert gzip.decompress(data) == stream
    index_df = warc.read_index(spark, str(output_dir)).filter("record_type = 'x'")
    rows = (
        warc.read_records(index_df, str(output_dir))
        .select("url", "payload", "page_id")
        .collect()
    )
    assert rows == [("http://a.test/", b"\n\n", None)] * 2


def test_same_named_archives_in_different_directories_do_not_collide(spark, tmp_path):
    paths = ["monday/part.warc.gz", "tuesday/other.warc.gz", "tuesday/part.warc.gz"]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for path in paths:
        (input_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / path).write_bytes(gzip.compress(record("resource", path.encode())))
    assert warc.normalize_archives(spark, f"{input_dir}/*", str(output_dir)) == len(
        paths
    )
    records = warc.read_records(
        warc.read_index(spark, str(output_dir)), str(output_dir)
    ).collect()
    assert sorted(row.payload.decode() for row in records) == paths
    assert (output_dir / "other.warc.gz").exists()


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(record("resource", b"0123456789")[:-8], mtime=0),
        gzip.compress(record("resource", b"0123456789"), mtime=0)[:-12],
        gzip.compress(b"<html>", mtime=0),
    ],
    ids=["short record", "short stream", "no record"],
)
def test_corrupt_archive_raises_without_committing_output(spark, tmp_path, content):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match="bad.warc.gz is damaged"):
        warc.normalize_archives(
            spark, str(tmp_path / "bad.warc.gz"), str(tmp_path / "out")
        )
    assert not list((tmp_path / "out").glob("bad*"))


def test_revisit_with_invalid_content_length_has_null_payload_size(spark, tmp_path):
    sizes = {"12": 12, str(2**63): None, "9" * 5000: None, "many": None}
    headers = (
        f"HTTP/1.1 200 OK\r\nContent-Length: {size}\r\n\r\n".encode() for size in sizes
    )
    records = (
        record("revisit", header, "Content-Type: application/http\r\n")
        for header in headers
    )
    (tmp_path / "odd.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    warc.normalize_archives(spark, str(tmp_path / "odd.warc.gz"), str(tmp_path / "out"))
    rows = warc.read_archives(spark, str(tmp_path / "out")).orderBy("offset").collect()
    assert [row.payload_bytes for row in rows] == list(sizes.values())


@pytest.mark.parametrize(
    "scheme, known_as", [("s3a", "s3"), ("s3n", "s3"), ("hdfs", "hdfs")]
)
def test_maps_hadoop_uri_schemes_to_arrow_schemes(monkeypatch, scheme, known_as):
    monkeypatch.setattr(
        warc, "FileSystem", SimpleNamespace(from_uri=lambda uri: (None, uri))
    )
    assert (
        warc._resolve_filesystem(f"{scheme}://crawl/s3a://x")[1]
        == f"{known_as}://crawl/s3a://x"
    )


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        warc.normalize_archives(spark, str(tmp_path), str(tmp_path))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert round_trip_records(spark, [], tmp_path) == []
