"""Tests for HTTP decoding of WARC payloads. The corrupt responses are synthetic."""

import gzip
import zlib
from itertools import batched

import pyarrow as pa
import pytest

from cardvigil.llm.html_text import extract_text
from cardvigil.llm.warc import list_archives, read_archives
from cardvigil.llm.warc_bodies import decode_body, with_bodies
from cardvigil.llm.warc_format import encode_record
from tests.llm.corpus import with_conflicting_columns

PAGE = "<p>Привет<p>мир".encode("cp1251")


def chunked(data):
    return (
        b"".join(
            b"%X;note\r\n%s\r\n" % (len(chunk), bytes(chunk))
            for chunk in batched(data, 11)
        )
        + b"0\r\n\r\n"
    )


PAYLOADS = {
    "plain": (PAGE, "", PAGE),
    "identity": (PAGE, "identity", PAGE),
    "layers": (chunked(gzip.compress(PAGE)), "GZIP, chunked", PAGE),
    "wrapped deflate": (zlib.compress(PAGE), "deflate", PAGE),
    "bare deflate": (zlib.compress(PAGE, wbits=-15), "deflate", PAGE),
    "brotli": (pa.compress(PAGE, "brotli", asbytes=True), "br", PAGE),
    "zstandard": (pa.compress(PAGE, "zstd", asbytes=True), "zstd", PAGE),
    "empty": (b"", "gzip", b""),
    "null": (None, "gzip", None),
    "cut-off chunks": (chunked(PAGE)[:-9], "chunked", "bad_chunks"),
    "endless chunk": (b"f" * 16 + b"\r\na", "chunked", "bad_chunks"),
    "cut-off gzip": (gzip.compress(PAGE)[:-12], "gzip", "bad_compression"),
    "cut-off deflate": (zlib.compress(PAGE)[:-8], "deflate", "bad_compression"),
    "not compressed": (PAGE, "gzip", "bad_compression"),
    "unknown": (PAGE, "compress", "unknown_coding"),
    "bomb": (gzip.compress(bytes(10**7)), "gzip", "too_large"),
}


@pytest.mark.parametrize("name", PAYLOADS)
def test_decode_body(name):
    payload, codings, expected = PAYLOADS[name]
    assert decode_body(payload, codings, 100) == (
        (None, expected) if isinstance(expected, str) else (expected, None)
    )


def test_extracts_text_from_raw_http_response(spark, tmp_path):
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=windows-1251\r\n"
    )
    http_headers += b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    warc_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    members = [
        encode_record(warc_headers, http_headers + payload)
        for payload in (chunked(gzip.compress(PAGE)), PAGE)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join([*members, encode_record({"WARC-Type": "revisit"}, b"")])
    )

    records = with_bodies(
        with_conflicting_columns(read_archives(list_archives(spark, str(tmp_path))))
    )
    pages = extract_text(
        records.selectExpr("*", "http_headers['content-type'] AS kind"),
        "body",
        content_type="kind",
    )
    actual = [
        row[1:]
        for row in sorted(pages.select("offset", "text", "body_problem").collect())
    ]
    assert actual == [("Привет\n\nмир", None), ("", "bad_chunks"), ("", None)]
    assert with_bodies(records.limit(0)).isEmpty()
