"""Serialize and parse WARC records (ISO 28500)."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

RECORD_SCHEMA = """record_id string, record_type string, target_uri string, date string, concurrent_to array<string>,
    refers_to string, declared_digest string, start_line string, fields map<string, string>,
    payload_bytes bigint, payload_sha1 string, payload binary"""

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_RECORD_END = b"\r\n\r\n"
_BYTES_PER_READ = 1 << 20


def format_fields(fields: Mapping[str, Any]) -> str:
    """Format fields as ``name: value`` lines, skipping None values."""
    return "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )


def format_record(header: Mapping[str, Any], block: bytes) -> bytes:
    """Serialize a header and content block as a WARC record."""
    return (
        f"WARC/1.1\r\n{format_fields(header)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_END
    )


def _parse_fields(lines: bytes) -> dict[str, str]:
    """Parse fields into a dict keyed by lowercase name, joining the values of repeated fields with newlines."""
    fields = {}
    for line in _CONTINUATION.sub(" ", lines.decode(errors="replace")).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = name.lower()
            fields[name] = (
                f"{fields[name]}\n{value.strip()}" if name in fields else value.strip()
            )
    return fields


def _parse_block(
    content_type: str, block: bytes
) -> tuple[str | None, dict[str, str], bytes]:
    """Split a content block into its HTTP start line, fields and payload, where present."""
    if content_type.startswith("application/warc-fields"):
        return None, _parse_fields(block), b""
    if not content_type.startswith("application/http"):
        return None, {}, block
    head, *payload = _BLANK_LINE.split(block, maxsplit=1)
    start_line, _, lines = head.partition(b"\n")
    return (
        start_line.decode(errors="replace").strip(),
        _parse_fields(lines),
        b"".join(payload),
    )


def _read_up_to(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` in chunks, so a corrupt length cannot allocate more memory than the file needs."""
    chunks = []
    while n_bytes and (chunk := stream.read(min(n_bytes, _BYTES_PER_READ))):
        chunks.append(chunk)
        n_bytes -= len(chunk)
    return b"".join(chunks)


def parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield records one at a time using their declared lengths. Raise ``ValueError`` on invalid framing."""
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError("Expected the start of a record.")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        header = _parse_fields(b"".join(lines))
        if not header.get("content-length", "").isdecimal():
            raise ValueError("A record does not state its length.")
        block = _read_up_to(stream, int(header["content-length"]))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError("A record does not end where its length says.")
        start_line, fields, payload = _parse_block(
            header.get("content-type", "").lower(), block
        )
        yield {
            "record_id": header.get("warc-record-id"),
            "record_type": header.get("warc-type"),
            "target_uri": header.get("warc-target-uri"),
            "date": header.get("warc-date"),
            "concurrent_to": header.get("warc-concurrent-to", "").split(),
            "refers_to": header.get("warc-refers-to"),
            "declared_digest": header.get("warc-payload-digest"),
            "start_line": start_line,
            "fields": fields,
            "payload_bytes": len(payload),
            "payload_sha1": (
                hashlib.sha1(payload).hexdigest()
                if header.get("warc-type") == "response"
                else None
            ),
            "payload": payload,
        }
