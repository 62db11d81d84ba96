"""Tests for payload digests as written by other crawlers. All records, including corrupt ones, are synthetic."""

import io
from random import Random

import pytest

from cardvigil.llm import warc_format
from cardvigil.llm.warc_format import encode_record, read_records, sha1_label

BODY = Random(0).randbytes(3000) + b"\r\n0\r\n\r\n"


def chunked(body, chunk_size):
    chunks = (
        body[start : start + chunk_size] for start in range(0, len(body), chunk_size)
    )
    return (
        b"".join(
            b"%020X;note=%s\r\n%s\r\n" % (len(chunk), b"n" * 90, chunk)
            for chunk in chunks
        )
        + b"0\r\nAge: 5\r\n\r\n"
    )


def problem(payload, digest_input, **headers):
    fields = {
        "WARC-Type": "response",
        "Content-Type": "application/http",
        "WARC-Payload-Digest": sha1_label(digest_input),
    }
    member = encode_record(
        fields | headers,
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + payload,
    )
    (record,) = read_records(io.BytesIO(member), keep_payloads=False)
    return record.get("problem")


@pytest.mark.parametrize("read_bytes", [7, 1 << 16])
@pytest.mark.parametrize("chunk_bytes", [1, 100, 5000])
def test_accepts_digest_of_raw_or_dechunked_payload(
    monkeypatch, read_bytes, chunk_bytes
):
    monkeypatch.setattr(warc_format, "_READ_BYTES", read_bytes)
    payload = chunked(BODY, chunk_bytes)
    assert problem(payload, BODY) is None and problem(payload, payload) is None
    assert problem(chunked(b"x" + BODY[1:], chunk_bytes), BODY) == "bad_payload_digest"


@pytest.mark.parametrize("payload", [b"", b"<p>not in chunks\n", b"f" * 100 + b"\nx"])
def test_payload_mislabeled_as_chunked_is_verified_as_raw_bytes(payload):
    assert (
        problem(payload, payload) is None
        and problem(payload, BODY) == "bad_payload_digest"
    )


def test_accepts_first_segment_with_digest_of_full_payload():
    assert problem(BODY[:100], BODY, **{"WARC-Segment-Number": "1"}) is None
