"""Test writing and reading WARC archives. All corrupt files are synthetic test data."""

import gzip
import hashlib
import io
import tracemalloc
from base64 import b32encode
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext

from cardvigil.llm import queries, warc
from cardvigil.llm.warc import (
    list_archives,
    extract_page_id,
    read_archives,
    write_archives,
)
from cardvigil.llm.warc_format import encode_record, read_records, sha1_label
from cardvigil.runtime.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns, sample
from tests.support import assert_same_rows, get_data_dir, collect_row_counts

PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}


def resource(payload, **headers):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": sha1_label(payload)} | headers,
        payload,
    )


def replace_in_gzip_member(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


def read_payloads_or_errors(*members):
    return [
        record.get("problem") or record["payload"]
        for record in read_records(io.BytesIO(b"".join(members)))
    ]


def test_read_partition_count_scales_with_file_count_not_cluster_size(spark):
    files_df = spark.range(8000).selectExpr(
        "concat('file:///crawl/', id, '.warc.gz') AS path"
    )
    assert (
        "RoundRobinPartitioning(1000)"
        in read_archives(files_df)._jdf.queryExecution().executedPlan().toString()
    )


def test_record_boundaries_depend_only_on_content_length():
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        resource(b"inner"),
        Random(1).randbytes(300_000),
    ]
    members = [resource(payload) for payload in payloads * 2]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record["payload"] for record in records] == payloads * 2
    assert [record["offset"] for record in records] == [
        len(b"".join(members[:i])) for i in range(8)
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (
            replace_in_gzip_member(resource(b"hello"), b"hello", b"jello"),
            "bad_block_digest",
        ),
        (
            resource(b"hello", **{"WARC-Payload-Digest": sha1_label(b"jello")}),
            "bad_payload_digest",
        ),
        (
            replace_in_gzip_member(resource(b"hello"), b"Length: 5", b"Length: 4"),
            "bad_length",
        ),
        (
            replace_in_gzip_member(resource(b"hello"), b"Length: 5", b"Length: 500"),
            "bad_length",
        ),
        (
            replace_in_gzip_member(resource(b"hello"), b"Length: 5", b"Length: five"),
            "bad_length",
        ),
        (gzip.compress(b"just text"), "not_warc"),
        (resource(b"hello")[:-8] + bytes(8), "bad_gzip"),
        (b"stray bytes", "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_without_affecting_adjacent_records(damaged, problem):
    assert read_payloads_or_errors(
        resource(b"before"), damaged, resource(b"after")
    ) == [b"before", problem, b"after"]


def test_handles_file_truncated_at_any_offset():
    last_member = resource(b"cut off")
    assert all(
        read_payloads_or_errors(resource(b"whole"), last_member[:size])
        == [b"whole", "truncated"]
        for size in range(1, len(last_member))
    )
    assert read_payloads_or_errors() == []


def test_parses_records_from_third_party_writers():
    block = b"HTTP/1.1 404 Not Found\nServer: x\n\nbody"
    warc_header = (
        "WARC/1.0\r\nwarc-type: response\r\nX-Note: one\r\n two\r\nContent-Type: application/http; msgtype=response\r\n"
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'body').hexdigest()}\r\nCONTENT-LENGTH:{len(block)}\r\n\r\n"
    )
    first, second = read_records(
        io.BytesIO(gzip.compress((warc_header.encode() + block + b"\r\n\r\n") * 2))
    )
    assert first == second and "problem" not in first
    assert (first["payload"], first["http_headers"]) == (b"body", {"server": "x"})
    assert first["headers"]["x-note"] == "one two"


def test_verifies_large_record_with_bounded_memory():
    file = io.BytesIO(resource(bytes(50_000_000)))
    tracemalloc.start()
    (record,) = read_records(file, keep_payloads=False)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        record["payload_bytes"] == 50_000_000
        and "problem" not in record
        and peak_bytes < 2_000_000
    )


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    long_html = "é" * 3_000_000
    output_dir = str(tmp_path / "web archive")
    pages = [
        (4, "http://a/ü b\r\nX: y", "same"),
        (-2, None, "same"),
        (5, "u", None),
        (6, "u", ""),
        (7, "u", long_html),
    ]
    pages += [
        (8, "u", "a"),
        (8, "u", "b"),
        (8, "u", "b"),
        (None, "u", "no id"),
        (9, "u", long_html),
    ]
    files_df = write_archives(
        with_conflicting_columns(create_local_df(spark, pages, PAGE_COLUMNS)),
        output_dir,
        min_revisit_bytes=1,
        file_bytes=700,
    )
    assert files_df.selectExpr("sum(records)").first()[
        0
    ] == 7 and files_df.count() == len(list(tmp_path.glob("*/*")))

    listed_files_df = list_archives(spark, output_dir)
    records_df = read_archives(listed_files_df.union(listed_files_df)).filter(
        "problem IS NULL"
    )
    actual_df = records_df.select(
        extract_page_id("record_id"),
        "record_type",
        extract_page_id("refers_to"),
        "payload_bytes",
        "payload",
    )
    responses = {-2: b"same", 5: b"", 6: b"", 7: long_html.encode(), 8: b"b"}
    expected = [
        (page_id, "response", None, len(payload), payload)
        for page_id, payload in responses.items()
    ]
    assert_same_rows(
        collect_row_counts(actual_df),
        [*expected, (4, "revisit", -2, 4, None), (9, "revisit", 7, 6_000_000, None)],
    )
    assert ("http://a/%C3%BC%20b%0D%0AX:%20y",) in collect_row_counts(
        records_df, "target_uri"
    )


def test_writes_are_idempotent_across_task_failures_and_retries(tmp_path, monkeypatch):
    def run_task_attempt(attempt_id, batches):
        task_context = SimpleNamespace(
            partitionId=lambda: 0, taskAttemptId=lambda: attempt_id
        )
        monkeypatch.setattr(TaskContext, "get", lambda: task_context)
        return list(
            warc._write_files(
                f"{tmp_path.as_uri()}/crawl", "2024-01-01T00:00:00Z", 1000, batches
            )
        )

    def generate_batches(num_pages, fail=False):
        rows = [
            {"page_id": page_id, "url": "u", "payload": b"x", "original": None}
            for page_id in range(num_pages)
        ]
        yield pa.RecordBatch.from_pylist(rows)
        if fail:
            raise ConnectionError

    with pytest.raises(ConnectionError):
        run_task_attempt(0, generate_batches(6, fail=True))
    assert run_task_attempt(1, generate_batches(10)) == run_task_attempt(
        2, generate_batches(10)
    )
    records = [
        record
        for file in tmp_path.glob("*.warc.gz")
        for record in read_records(io.BytesIO(file.read_bytes()))
    ]
    assert (
        len(records)
        == len({record["headers"]["warc-record-id"] for record in records})
        == 10
    )


def test_empty_input_writes_no_files(spark, tmp_path):
    files_df = write_archives(create_local_df(spark, [], PAGE_COLUMNS), str(tmp_path))
    assert read_archives(files_df).isEmpty() and not list(tmp_path.iterdir())


def test_archiving_preserves_sample_page_payloads(spark):
    payloads = {row["page_id"]: row["html"].encode() for row in sample("pages")}
    expected = [
        (
            page_id,
            len(payload),
            b32encode(hashlib.sha1(payload).digest()).decode(),
            None,
        )
        for page_id, payload in payloads.items()
    ]
    records_df = queries.archive_pages(spark, get_data_dir("sf0.01"))
    assert_same_rows(
        collect_row_counts(
            records_df, "page_id", "payload_bytes", "payload_digest", "problem"
        ),
        expected,
    )
