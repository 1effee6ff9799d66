"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

END_OF_RECORD = b"\r\n\r\n"
# Buffer size for copying large content blocks.
COPY_BYTES = 1 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def format_record(page: dict, warc_date: str) -> bytes:
    """Serialize a response record, or a revisit record with no payload if ``refers_to`` is set."""
    original_id = page["refers_to"]
    digest = page["digest"]
    url = page["url"]
    is_revisit = original_id is not None
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode() + (b"" if is_revisit else page["payload"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "WARC-Refers-To-Page-ID": original_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + END_OF_RECORD


def parse_fields(header_bytes: bytes) -> dict[str, str]:
    """Parse WARC or HTTP headers into a dict keyed by lowercase name, skipping the start line."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", header_bytes).split(b"\n")[1:]
    pairs = (line.partition(b":") for line in lines)
    return {
        name.strip()
        .lower()
        .decode(errors="replace"): value.strip()
        .decode(errors="replace")
        for name, colon, value in pairs
        if colon
    }


def split_head(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message at the first blank line into parsed headers and body."""
    header_bytes, *body = re.split(rb"\r?\n\r?\n", message, maxsplit=1)
    return parse_fields(header_bytes), b"".join(body)


def scan_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's headers and an iterator over its bytes in bounded chunks.

    Each iterator must be consumed before advancing to the next record. Records are delimited by
    ``Content-Length``, so a payload may itself look like a record.
    Raises ``ValueError`` if the stream is not WARC or a record is truncated.
    """
    while first_line := stream.readline(COPY_BYTES):
        if not first_line.strip():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, but found {first_line[:40]!r}.")
        lines = [first_line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header_bytes = b"".join(lines)
        headers = parse_fields(header_bytes)
        if not lines[-1] or not headers.get("content-length", "").isdecimal():
            raise ValueError("A WARC record's head is cut off or states no length.")
        yield headers, _iter_record_chunks(
            stream, header_bytes, int(headers["content-length"])
        )


def _iter_record_chunks(
    stream: BinaryIO, header_bytes: bytes, remaining: int
) -> Iterator[bytes]:
    yield header_bytes
    while remaining:
        if not (chunk := stream.read(min(remaining, COPY_BYTES))):
            raise ValueError("A WARC record is shorter than its stated length.")
        remaining -= len(chunk)
        yield chunk
    yield END_OF_RECORD
