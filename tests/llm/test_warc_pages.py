"""Test restoring pages from WARC captures across transfer encodings, content encodings and charsets."""

from __future__ import annotations

import gzip
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.llm import commands
from slicewise.llm.warc_captures import assemble_captures
from slicewise.llm.warc_files import read_records, write_archives
from slicewise.llm.warc_format import format_record
from slicewise.llm.warc_pages import restore_pages
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import assert_rows_equal

TEXT = "<p>Grüße, 5 €</p>"
BODY = TEXT.encode()


def _encode_chunked(body: bytes) -> bytes:
    chunks = [body[start : start + 11] for start in range(0, len(body), 11)]
    return (
        b"".join(b"%X;note=1\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def _restore_pages_from_responses(
    spark, archive_dir, responses: list[tuple[str, str, bytes]]
) -> DataFrame:
    records = [
        format_record(
            {
                "WARC-Type": record_type,
                "WARC-Record-ID": record_id,
                "Content-Type": "application/http",
            },
            "\r\n".join(["HTTP/1.1 203 Fine", *headers.splitlines(), "", ""]).encode()
            + body,
        )
        for record_id, (record_type, headers, body) in enumerate(responses)
    ]
    (archive_dir / "a.warc").write_bytes(b"".join(records))
    return restore_pages(
        assemble_captures(read_records(spark, str(archive_dir))).withColumn(
            "html", F.lit(0)
        )
    )


def test_decodes_bodies_and_reports_decode_errors(spark, tmp_path):
    html_with_charset = f"<meta charset='windows-1252'>{TEXT}"
    decodable_cases = [
        ("", BODY, TEXT),
        ("Content-Encoding: gzip", b"", ""),
        ("Transfer-Encoding: chunked", _encode_chunked(BODY), TEXT),
        ("Transfer-Encoding: chunked", BODY, TEXT),
        (
            "Transfer-Encoding: Chunked\nContent-Encoding: GZIP",
            _encode_chunked(gzip.compress(BODY)),
            TEXT,
        ),
        ("Content-Encoding: deflate", zlib.compress(BODY), TEXT),
        ("Content-Encoding: deflate", zlib.compress(BODY, wbits=-15), TEXT),
        (
            "Content-Encoding: br, zstd",
            pa.compress(pa.compress(BODY, "brotli"), "zstd", asbytes=True),
            TEXT,
        ),
        ("Content-Type: text/html; charset=windows-1252", TEXT.encode("cp1252"), TEXT),
        (
            "Content-Type: text/html; charset=nonsense",
            html_with_charset.encode("cp1252"),
            html_with_charset,
        ),
        ("Content-Type: text/html; charset=ascii", TEXT.encode("utf-16"), TEXT),
        ("", b"a\xffb", "a�b"),
    ]
    # These bodies are intentionally corrupted.
    error_cases = [
        ("response", "Transfer-Encoding: chunked", _encode_chunked(BODY)[:-9]),
        ("response", "Content-Encoding: gzip", gzip.compress(BODY)[:-12]),
        ("response", "Content-Encoding: gzip", BODY),
        ("response", "Content-Encoding: deflate", zlib.compress(BODY)[:-8]),
        ("response", "Content-Encoding: gzip", gzip.compress(bytes(5_000_000))),
        ("response", "Content-Encoding: unheard-of", BODY),
        ("revisit", "", b""),
    ]
    pages_df = _restore_pages_from_responses(
        spark,
        tmp_path,
        [("response", headers, body) for headers, body, _ in decodable_cases]
        + error_cases,
    )
    expected_texts = [text for *_, text in decodable_cases] + [None] * len(error_cases)
    result_df = pages_df.select(
        F.col("capture_id").cast("int"), "status", "html", F.isnotnull("problem")
    )
    assert_rows_equal(
        result_df,
        [
            (capture_id, 203, text, text is None)
            for capture_id, text in enumerate(expected_texts)
        ],
    )


def test_unarchive_restores_pages_including_duplicates(spark, tmp_path):
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate([None, TEXT, *[TEXT * 200_000] * 3])
    ]
    write_archives(
        create_df_from_rows(spark, rows, "page_id bigint, url string, html string"),
        f"{tmp_path}/archives",
    )
    pages_df = commands.unarchive(spark, f"{tmp_path}/archives", f"{tmp_path}/pages")
    assert_rows_equal(
        pages_df.select("url", "status", "html"),
        [(url, 200, html or "") for _, url, html in rows],
    )


def test_empty_input_returns_no_pages(spark, tmp_path):
    assert _restore_pages_from_responses(spark, tmp_path, []).collect() == []
