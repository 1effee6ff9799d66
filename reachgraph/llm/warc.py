"""Write, normalize and read WARC archives.

An archive compressed as a single gzip stream is not splittable, so one task must read it
sequentially. ``normalize_archives`` decompresses it once, rewrites each record as a separate gzip
member and writes a sidecar offset index. This enables parallel random access to the records.

Tasks access files through Arrow filesystems. Files are renamed into place only when complete, and
retried tasks write the same file names, so losing an executor never exposes a partial archive.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, nullif, sha2

from reachgraph.llm.documents import text_as_bytes
from reachgraph.llm.tasks import BATCH_BYTES, chunked, job_step, map_batches
from reachgraph.llm.warc_format import (
    COPY_BYTES,
    format_record,
    scan_records,
    split_head,
)
from reachgraph.operators.skew import task_count
from reachgraph.sources.files import AtomicFolder
from reachgraph.workspace import materialize

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_bytes bigint, record_type string, "
    "record_id string, url string"
)
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, "
    "payload binary, payload_bytes bigint, payload_digest string, archive string, offset bigint"
)
# Records that start in the same byte range of this size are read by the same task.
READ_RANGE_BYTES = 1 << 20

_GZIP_MEMBER = 31


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 100,
    level: int = 6,
) -> int:
    """Write one record per ``page_id, url, html`` row to a new folder and return the record count.

    Each task writes one archive as a single gzip stream. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a response record
    and the rest become revisit records. All rows sharing that ID are responses, and null IDs sort
    last. Null HTML becomes an empty payload, and HTML is never truncated. A null URL is omitted
    from the headers; spaces and control characters in URLs are percent-encoded. Other columns are
    ignored. Empty input yields an empty folder.
    """
    spark = pages.sparkSession
    folder = AtomicFolder(spark, folder).make().uri
    warc_date = fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads_df = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        col("url").cast("string").alias("url"),
        text_as_bytes("html").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}{ARCHIVE_SUFFIX}"
        record_count = 0
        with (
            _open_atomic_output(folder, name) as file,
            gzip.GzipFile("", "wb", level, file, 0) as stream,
        ):
            for batch in chain([first_batch], batches):
                stream.write(
                    b"".join(
                        format_record(page, warc_date) for page in batch.to_pylist()
                    )
                )
                record_count += batch.num_rows
        yield {"records": [record_count]}

    with job_step(spark):
        # The lookup holds only duplicated payloads. Spark broadcasts it if it is small, and can
        # otherwise split join partitions that are skewed by a very common payload.
        originals_df = materialize(
            payloads_df.filter(length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(expr("min(page_id) AS original"), expr("count(*) AS copies"))
            .filter("copies > 1")
        )
        records_df = payloads_df.join(originals_df, "digest", "left").select(
            *payloads_df.columns, nullif("original", "page_id").alias("refers_to")
        )
        return _sum_record_counts(
            map_batches(records_df, write_archive, "records bigint")
        )


def normalize_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> int:
    """Rewrite the ``.warc.gz`` files in ``source`` to a new folder and return the record count.

    Each record is copied unchanged into its own gzip member. Each archive gets a sidecar JSON Lines
    index with one ``INDEX_SCHEMA`` entry per record. Archives are streamed in a single pass,
    without loading a whole archive or record into memory. Input may consist of one or more gzip
    members with arbitrary boundaries. A corrupt archive fails the job with an error that names it.

    ``source`` may be a glob matching several folders. File names are preserved, and prefixed with
    a hash of the source path if they collide.
    """
    target = AtomicFolder(spark, target).make().uri
    files_df = spark.read.format("binaryFile").load(
        source, pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    archives_df = files_df.selectExpr(
        "_metadata.file_path AS path", "_metadata.file_name AS name"
    )

    def normalize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            try:
                yield {
                    "records": [
                        _normalize_archive(row["path"], target, row["prefix"], level)
                    ]
                }
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{row['path']} is damaged: {error}") from error

    with job_step(spark):
        duplicate_names_df = materialize(
            archives_df.groupBy("name").count().filter("count > 1")
        )
        prefixed_df = archives_df.join(duplicate_names_df, "name", "left").selectExpr(
            "path", "if(count IS NULL, '', left(sha2(path, 256), 32) || '-') AS prefix"
        )
        # Rows are small but expensive to process, so stop Spark from coalescing the partitions.
        partitioned_df = prefixed_df.repartitionByRange(task_count(files_df), "path")
        return _sum_record_counts(
            map_batches(partitioned_df, normalize_partition, "records bigint")
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index entries (``INDEX_SCHEMA``) for a folder of normalized archives."""
    return spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records in ``index`` as ``RECORD_SCHEMA`` rows. Filter the index to read a subset.

    The payload is the raw body for HTTP messages, and the entire content block otherwise. Its size
    and SHA-256 digest are computed from the bytes read. Revisit records have no payload and report
    the original's size and digest from their headers, or null if unavailable. Page IDs are null in
    archives written by other tools.
    """
    folder = AtomicFolder(index.sparkSession, folder).uri

    def read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for archive, members in groupby(entries, lambda entry: entry["archive"]):
            fs, path = _resolve_filesystem(f"{folder}/{quote(archive)}")
            with fs.open_input_file(path) as file:
                for chunk in chunked(
                    members, lambda entry: entry["record_bytes"], BATCH_BYTES
                ):
                    yield [
                        entry
                        | _parse_record(file.read_at(entry["length"], entry["offset"]))
                        for entry in chunk
                    ]

    offset_bucket = expr(f"offset DIV {READ_RANGE_BYTES}")
    partitioned_df = index.repartition(task_count(index), "archive", offset_bucket)
    return map_batches(
        partitioned_df.sortWithinPartitions("archive", "offset"),
        read_members,
        RECORD_SCHEMA,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in a folder of normalized archives. See ``read_records`` for the output."""
    return read_records(read_index(spark, folder), folder)


def _normalize_archive(source: str, folder: str, prefix: str, level: int) -> int:
    fs, path = _resolve_filesystem(quote(source, safe="%/:@"))
    name = prefix + path.rpartition("/")[2]
    record_count = 0
    with (
        fs.open_input_stream(
            path, compression=None, buffer_size=COPY_BYTES
        ) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as stream,
        # The index is committed last, so it never references a missing archive.
        _open_atomic_output(folder, name + INDEX_SUFFIX) as index_file,
        _open_atomic_output(folder, name) as archive_file,
    ):
        for record_count, (headers, chunks) in enumerate(scan_records(stream), 1):
            compressor, offset, size = (
                zlib.compressobj(level, wbits=_GZIP_MEMBER),
                archive_file.tell(),
                0,
            )
            for chunk in chunks:
                archive_file.write(compressor.compress(chunk))
                size += len(chunk)
            archive_file.write(compressor.flush())
            entry = {
                "archive": name,
                "offset": offset,
                "length": archive_file.tell() - offset,
                "record_bytes": size,
                "record_type": headers.get("warc-type"),
                "record_id": headers.get("warc-record-id"),
                "url": headers.get("warc-target-uri"),
            }
            index_file.write(json.dumps(entry).encode() + b"\n")
    return record_count


def _parse_record(gzip_member: bytes) -> dict:
    warc_headers, body = split_head(zlib.decompress(gzip_member, _GZIP_MEMBER))
    http_headers = {}
    payload = body[: int(warc_headers["content-length"])]
    if warc_headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = split_head(payload)
    if warc_headers.get("warc-type") == "revisit":
        algorithm, _, digest = warc_headers.get("warc-payload-digest", "").partition(
            ":"
        )
        payload = None
        size = _parse_int64(http_headers.get("content-length"))
        digest = digest if algorithm == "sha256" else None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "page_id": _parse_int64(warc_headers.get("warc-page-id")),
        "refers_to": _parse_int64(warc_headers.get("warc-refers-to-page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _parse_int64(text: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, or return None. Servers may send invalid values."""
    is_integer = text and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a filesystem and path, mapping Spark's s3a and s3n schemes to Arrow's s3."""
    return FileSystem.from_uri(re.sub(r"\As3[an]://", "s3://", uri))


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary output file and rename it to ``name`` when the block exits successfully."""
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=COPY_BYTES
    ) as file:
        yield file
    fs.move(temp_path, f"{path}/{name}")


def _sum_record_counts(counts_df: DataFrame) -> int:
    return counts_df.agg(F.sum("records")).first()[0] or 0
