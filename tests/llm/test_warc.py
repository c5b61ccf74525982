"""Test lossless WARC round trips and the record linking conventions used by other crawlers."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from slicewise.llm import queries
from slicewise.llm.warc_captures import assemble_captures, resolve_revisits
from slicewise.llm.warc_files import read_records, write_archives
from slicewise.operators import joins
from slicewise.sources import storage
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import assert_rows_equal, read_arrow_table
from tests.llm.corpora import write_table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def _make_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    content_type = (
        "application/warc-fields"
        if record_type in ("metadata", "warcinfo")
        else "application/http"
    )
    headers = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        *(f"WARC-Concurrent-To: <{target_id}>" for target_id in concurrent_ids),
    ]
    headers += [f"Content-Type:\r\n {content_type}", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def test_round_trip_deduplicates_payloads_as_revisits(spark, data_dir, tmp_path):
    htmls = [
        None,
        "",
        "a" * 999,
        "a" * 999,
        "é" * 500,
        "x\r\n\r\nWARC/1.1\r\n",
        "y" * 3_000_000,
    ] + ["é" * 500] * 40
    htmls += read_arrow_table(data_dir, "pages")["html"].to_pylist()
    urls = [None, "", "http://example.org/a b\r\nX: é"] + [
        "https://example.org/?q=1#top"
    ] * (len(htmls) - 3)
    input_dir = write_table(
        tmp_path,
        "pages",
        page_id=list(range(len(htmls))),
        url=urls,
        html=htmls,
        payload=urls,
    )
    payloads = [(html or "").encode() for html in htmls]
    last_id_by_payload = {
        payload: page_id
        for page_id, payload in enumerate(payloads)
        if len(payload) >= 1000
    }
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if last_id_by_payload.get(payload, page_id) == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in enumerate(payloads)
    ]
    assert_rows_equal(
        queries.archive_round_trip(spark, input_dir).drop("target_uri", "request_line"),
        expected,
    )


def test_payloads_round_trip_with_null_ids_duplicates_and_small_archives(
    spark, tmp_path
):
    large_html = "\n" + "ü" * 800
    url = "http://example.org/p"
    rows = [
        (None, url, large_html),
        (1, url, large_html),
        (1, url, large_html),
        (2, url, large_html),
        (2, url, large_html),
        (2, url + "2", "other"),
    ]
    archive_dir = f"{tmp_path}/my archives"
    files_df = write_archives(
        create_df_from_rows(spark, rows, PAGES_SCHEMA).coalesce(1),
        archive_dir,
        archive_bytes=1,
    )
    assert [row.n_captures for row in files_df.collect()] == [1] * 6
    captures_df = resolve_revisits(assemble_captures(read_records(spark, archive_dir)))
    html = F.coalesce("original.response.payload", "response.payload").cast("string")
    result_df = captures_df.select(
        F.expr("bigint(metadata[0].fields['page-id'])"),
        "target_uri",
        html,
        "request.fields.host",
    )
    assert_rows_equal(result_df, [(*row, "example.org") for row in rows])
    assert (
        gzip.decompress(
            next((tmp_path / "my archives").glob("*.warc.gz")).read_bytes()
        ).count(b"WARC/1.1\r\n")
        == 3
    )
    with pytest.raises(FileExistsError):
        write_archives(create_df_from_rows(spark, rows, PAGES_SCHEMA), archive_dir)


def test_round_trip_with_task_retries_and_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    def checkpoint_with_recompute(df, checkpoint=storage.checkpoint):
        df.collect()
        return checkpoint(df)

    monkeypatch.setattr(storage, "checkpoint", checkpoint_with_recompute)
    monkeypatch.setattr(joins, "has_at_most", lambda df, n_rows: False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_dir = write_table(
        tmp_path,
        "pages",
        page_id=[1, 2, 3],
        url=["u"] * 3,
        html=["a" * 1000, "b", "a" * 1000],
    )
    result_df = queries.archive_round_trip(session, input_dir).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert_rows_equal(result_df, [(1, 1000, 3), (2, 1, None), (3, 1000, None)])


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    http_response = b"HTTP/1.1 200 OK\nSet-Cookie: a\nSet-Cookie: b\n\n\x00\xff"
    plain_records = [
        _make_warc_record("warcinfo", "info"),
        _make_warc_record("request", "q1"),
        _make_warc_record("response", "r2", block=http_response),
    ]
    plain_records += [
        _make_warc_record("metadata", "m1", "q1"),
        _make_warc_record("request", "stray", "gone"),
        _make_warc_record("response", "r3"),
    ]
    gzip_records = [
        _make_warc_record("response", "r1", "q1", "m0"),
        _make_warc_record("metadata", "m0"),
        _make_warc_record("metadata", "m2", "r2", "q2"),
    ]
    gzip_records += [_make_warc_record("request", "q2", "r2")] * 2 + [
        _make_warc_record("request", "q3", "r2")
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures_df = assemble_captures(
        read_records(spark, str(tmp_path)).withColumn("capture_id", F.lit(0))
    )
    columns = (
        "capture_id",
        "request.record_id",
        "metadata.record_id",
        "response.payload",
    )
    expected = [
        ("<r1>", "<q1>", ["<m0>", "<m1>"], b"", None),
        ("<r2>", "<q2>", ["<m2>"], b"\x00\xff", "a\nb"),
        ("<r3>", None, [], b"", None),
    ]
    assert_rows_equal(
        captures_df.select(*columns, "response.fields.`set-cookie`"), expected
    )


def test_corruption_is_reported_after_valid_records(spark, tmp_path):
    # These archives are intentionally corrupted.
    valid_record = _make_warc_record(
        "response", "r", block=b"HTTP/1.1 200 OK\r\n\r\nhello"
    )
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-7])
    (tmp_path / "junk.warc").write_bytes(valid_record + b"junk\r\n")
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:-20]
    )
    (tmp_path / "plain.warc.gz").write_bytes(valid_record)
    result_df = read_records(spark, str(tmp_path)).select(
        F.substring_index("archive", "/", -1), "record_type"
    )
    expected = [
        (name, record_type)
        for name in ("cut.warc", "junk.warc", "cut.warc.gz")
        for record_type in ("response", "damaged")
    ]
    assert_rows_equal(result_df, [*expected, ("plain.warc.gz", "damaged")])


def test_oversized_content_length_is_reported_as_corruption(spark, tmp_path):
    # These archives are intentionally corrupted.
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\nhello" % 10**14
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: %d\r\n\r\nhello" % 10**30)
    )
    assert_rows_equal(
        read_records(spark, str(tmp_path)).select("record_type"), [("damaged",)] * 2
    )


def test_empty_input_returns_no_captures(spark, tmp_path):
    create_df_from_rows(spark, [], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert queries.archive_round_trip(spark, str(tmp_path)).count() == 0
