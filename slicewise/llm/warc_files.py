"""Write pages to WARC archives and read WARC records into DataFrames.

Tasks stream files record by record, so an archive may be larger than memory. Files are accessed through Arrow's
file systems, which support shared mounts, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slicewise.llm.warc_format import (
    RECORD_SCHEMA,
    format_fields,
    format_record,
    parse_records,
)
from slicewise.operators.joins import broadcast_if_small
from slicewise.sources import storage

PAGE_ID_FIELD = "page-id"
DAMAGED = "damaged"

# Standard WARC profile for a revisit record whose payload is unchanged.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*))?/?([^#]*)")
_GZIP_MEMBER = {"level": 1, "wbits": 16 + zlib.MAX_WBITS}
_BATCH_BYTES = 8 << 20
_BYTES_PER_PARSED_RECORD = 2048


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path inside a task."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_ids(date: str, content: str, page: dict[str, Any]) -> list[str]:
    """Derive a capture's three record IDs deterministically, so a revisit can reference another task's record."""
    base_urn = uuid.uuid5(
        uuid.NAMESPACE_URL, repr((date, content, page["page_id"], page["url"]))
    ).urn
    return [f"<{base_urn[:-1]}{index}>" for index in range(3)]


def _build_capture_records(
    date: str, content: str, page: dict[str, Any], payload: bytes, original: dict | None
) -> list[bytes]:
    """Build the request, response (or revisit) and metadata records for one page."""
    request_id, response_id, metadata_id = _record_ids(date, content, page)
    uri = _target_uri(page["url"])

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        header: dict[str, str],
        block: bytes,
    ) -> bytes:
        common = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return format_record({**common, **header, "Content-Type": content_type}, block)

    host, path = _HOST_AND_PATH.match(uri).groups("")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    header = {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    }
    if original in (None, page):
        record_type, response = "response", response + payload
    else:
        record_type = "revisit"
        header["WARC-Profile"] = _REVISIT_PROFILE
        header["WARC-Refers-To"] = _record_ids(date, content, original)[1]
        header["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        header["WARC-Refers-To-Date"] = date
    concurrent_to = {"WARC-Concurrent-To": response_id}
    metadata = format_fields({PAGE_ID_FIELD: page["page_id"]}).encode()
    return [
        build_record(
            "request",
            request_id,
            "application/http; msgtype=request",
            concurrent_to,
            request,
        ),
        build_record(
            record_type,
            response_id,
            "application/http; msgtype=response",
            header,
            response,
        ),
        build_record(
            "metadata", metadata_id, "application/warc-fields", concurrent_to, metadata
        ),
    ]


def _write_partition(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each archive to a hidden temp file and rename it, so a retried task fully replaces its own output."""
    filesystem, root = _resolve_filesystem(folder)
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch[start:][:256].to_pylist()
    )
    for file_index, first_row in enumerate(rows):
        name = f"part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
        temp_name = f".{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            f"{root}/{temp_name}", buffer_size=1 << 20
        ) as archive:
            for n_captures, row in enumerate(chain([first_row], rows), 1):
                for record in _build_capture_records(date, **row):
                    archive.write(zlib.compress(record, **_GZIP_MEMBER))
                if (n_bytes := archive.tell()) >= archive_bytes:
                    break
        filesystem.move(f"{root}/{temp_name}", f"{root}/{name}")
        yield pa.record_batch(
            {"archive": [name], "n_captures": [n_captures], "n_bytes": [n_bytes]}
        )


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 128 << 20,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` rows in a new folder; return each file's name, capture count and size.

    Each page produces a request, a response and a metadata record with its ID, each compressed separately.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID (then URL)
    stores the payload, and the others get a revisit record instead of a response. Duplicates are found by grouping
    on digests, and payloads are shuffled only if there are too many duplicate groups to broadcast.

    Null HTML is written as empty and a null URL as ``about:blank``. A null ID sorts lowest and is omitted from the
    metadata. Duplicate rows are written again with the same record IDs. Other columns are ignored. Empty input
    produces no archives.
    """
    spark = pages_df.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    hashed_df = pages_df.select(
        F.sha2(payload, 256), F.struct("page_id", "url"), payload
    ).toDF("content", "page", "payload")
    by_digest = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals_df = (
        by_digest.agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )

    staging_path = storage.qualify_path(spark, storage.get_staging_path(folder))
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    storage.write_json(
        spark,
        f"{staging_path}/_settings.json",
        {"date": date, "min_revisit_bytes": min_revisit_bytes},
    )
    written_df = hashed_df.join(
        broadcast_if_small(originals_df), "content", "left"
    ).mapInArrow(
        partial(_write_partition, staging_path, date, archive_bytes),
        "archive string, n_captures bigint, n_bytes bigint",
    )
    archives_df = storage.checkpoint(written_df)
    storage.publish(spark, staging_path, folder)
    return archives_df


def _read_archive_records(archive_uri: str) -> Iterator[dict[str, Any]]:
    filesystem, path = _resolve_filesystem(archive_uri)
    with filesystem.open_input_stream(path, compression=None) as raw:
        try:
            yield from parse_records(
                gzip.GzipFile(fileobj=raw)
                if path.endswith(".gz")
                else io.BufferedReader(raw)
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {
                "record_type": DAMAGED,
                "fields": {"problem": str(error)},
                "payload_bytes": 0,
            }


def _read_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for archive_uri in (
        path for batch in batches for path in batch["path"].to_pylist()
    ):
        for record in _read_archive_records(archive_uri):
            buffer.append(record | {"archive": archive_uri})
            n_bytes += record["payload_bytes"] + _BYTES_PER_PARSED_RECORD
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_records(
    spark: SparkSession, path: str, with_payload: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` as one row per record.

    ``fields`` contains the HTTP headers or the metadata. The payload length and, for responses, its SHA-1 are
    computed from the bytes actually read. A truncated or corrupt archive ends with a record of type
    :data:`DAMAGED` that describes the error.
    """
    full_schema = StructType.fromDDL(f"archive string, {RECORD_SCHEMA}")
    schema = StructType(
        [field for field in full_schema if with_payload or field.name != "payload"]
    )
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files_df.select("path").mapInArrow(
        partial(_read_partition, to_arrow_schema(schema)), schema
    )
