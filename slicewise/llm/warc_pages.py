"""Decode WARC captures into HTML pages.

Archives store responses as the server sent them: possibly chunked or compressed, and in any charset.
"""

from __future__ import annotations

import codecs
import io
import re
import zlib
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.llm.batches import batch_column, with_struct_fields
from slicewise.llm.warc_captures import resolve_revisits

MAX_EXPANSION = 200

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = r"""charset\s*=\s*["']?([\w.:-]+)"""
# As in browsers, only this many leading bytes are scanned for a <meta> charset declaration.
_DECLARATION_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Maps HTTP content codings to Arrow codec names.
_COMPRESSIONS = {"gzip": "gzip", "x-gzip": "gzip", "br": "brotli", "zstd": "zstd"}
_ZLIB_HEADER_DIVISOR = 31


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Unchunked bodies pass through, since some crawlers decode them but keep the header."""
    if not _CHUNK_SIZE.match(body):
        return body
    stream, chunks = io.BytesIO(body), []
    while size_match := _CHUNK_SIZE.match(stream.readline()):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(min(size, len(body))))
        if stream.readline().strip():
            break
    raise ValueError("The chunks are cut off or corrupt.")


def _inflate(body: bytes, max_bytes: int) -> bytes:
    """Decompress a ``deflate`` body, which servers may send with or without a zlib header."""
    has_header = (
        body[0] & 0x0F == zlib.DEFLATED
        and int.from_bytes(body[:2]) % _ZLIB_HEADER_DIVISOR == 0
    )
    inflater = zlib.decompressobj(zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS)
    inflated = inflater.decompress(body, max_bytes)
    if len(inflated) < max_bytes and not inflater.eof:
        raise ValueError("The compressed body is cut off.")
    return inflated


def _decode_body(coding: str, body: bytes, max_bytes: int) -> bytes:
    if coding == "identity" or not body:
        return body
    if coding == "chunked":
        return _decode_chunked(body)
    if coding == "deflate":
        decompressed = _inflate(body, max_bytes + 1)
    elif coding in _COMPRESSIONS:
        decompressed = pa.CompressedInputStream(
            pa.BufferReader(body), _COMPRESSIONS[coding]
        ).read(max_bytes + 1)
    else:
        raise ValueError(f"The coding {coding} is unknown.")
    if len(decompressed) > max_bytes:
        raise ValueError("The body expands too much.")
    return decompressed


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode with the first supported charset from the BOM, HTTP header or meta tag, falling back to UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    meta_charsets = re.findall(
        rf"(?i)<meta[^>]+{_CHARSET}", body[:_DECLARATION_BYTES].decode("latin-1")
    )
    for charset in (
        *bom_charsets,
        *re.findall(f"(?i){_CHARSET}", content_type),
        *meta_charsets,
    ):
        with suppress(LookupError, UnicodeError):
            return body.decode(charset, "replace")
    return body.decode(errors="replace")


def _decode_page(
    max_expansion: int, payload: bytes | None, codings: str, content_type: str | None
) -> dict:
    if payload is None:
        return {"problem": "The original of this revisit is not among the captures."}
    max_bytes = max_expansion * len(payload)
    try:
        for coding in reversed(re.findall(r"[\w-]+", codings.lower())):
            payload = _decode_body(coding, payload, max_bytes)
    except (ValueError, OSError, zlib.error) as error:
        return {"problem": str(error)}
    return {"html": _decode_text(payload, content_type or "").encode(errors="replace")}


def _decode_pages(max_expansion: int, responses: pa.StructArray) -> pa.Array:
    pages = [
        _decode_page(max_expansion, **response) for response in responses.to_pylist()
    ]
    return pa.array(pages, pa.struct({"html": pa.string(), "problem": pa.string()}))


def _encoded_payload_struct(response: Column) -> Column:
    headers = response["fields"]
    codings = F.concat_ws(
        ",", headers["content-encoding"], headers["transfer-encoding"]
    ).alias("codings")
    return F.struct(
        response["payload"].alias("payload"),
        codings,
        headers["content-type"].alias("content_type"),
    )


def restore_pages(
    captures_df: DataFrame, max_expansion: int = MAX_EXPANSION
) -> DataFrame:
    """Return ``capture_id``, ``url``, ``date``, HTTP ``status`` and ``html`` for captures read with payloads.

    Revisits use the HTML of their original response. If the original is missing, or a body is corrupt or would
    decompress to over ``max_expansion`` times its size, ``html`` is null and ``problem`` holds the error message.
    Bytes that are invalid in the charset become replacement characters. Duplicate rows are preserved, other columns
    are dropped, and empty input returns an empty DataFrame.
    """
    resolved_df = resolve_revisits(
        captures_df.select("capture_id", "target_uri", "date", "response")
    )
    candidates = map(F.col, ("response", "original.response"))
    payload_record = F.coalesce(
        *(F.when(record["record_type"] == "response", record) for record in candidates)
    )
    status = (
        F.regexp_extract("response.start_line", r"^\S+ +([0-9]{3})\b", 1)
        .try_cast("int")
        .alias("status")
    )
    page = batch_column(
        partial(_decode_pages, max_expansion),
        _encoded_payload_struct(payload_record),
        "struct<html string, problem string>",
    )
    url = F.col("target_uri").alias("url")
    return with_struct_fields(resolved_df, page).select(
        "capture_id", url, "date", status, "html", "problem"
    )
