"""Write pages to WARC files and read WARC files into a DataFrame.

Tasks stream files directly through Arrow's file systems (local, HDFS, S3, GCS), so memory use is
independent of file size. Each file is read by a single task; parallelism comes from having many files.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardvigil.llm.batches import ROWS_PER_BATCH, SLICE_SIZE, split_into_slices
from cardvigil.llm.columns import quoted_col, deduplicate_by_id, sanitized_text_col
from cardvigil.llm.warc_format import encode_record, read_records, sha1_label
from cardvigil.operators.skew import allow_skew_split
from cardvigil.runtime.filesystem import Folder
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize

_FILES_PER_TASK = 8
_PAGE_URN = "urn:x-page:"
# The WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_line": pa.string(),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.warc.gz"
) -> DataFrame:
    """Recursively list the ``path`` of every archive under a folder, without opening any files."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder)
    )
    return files.selectExpr("_metadata.file_path AS path")


def read_archives(files: DataFrame, keep_payloads: bool = True) -> DataFrame:
    """Read the archives at the URIs in the ``path`` column, returning one row per record.

    Columns: ``path``, ``offset`` of the gzip member, ``record_type``, ``record_id``, ``target_uri``,
    ``refers_to``, ``payload_digest``, ``payload_bytes``, ``payload``, all ``headers``, ``http_line``,
    ``http_headers`` and ``problem``. A revisit record has the size and digest of the payload that it refers
    to, but no payload. Digests are verified whether or not payloads are kept.

    A corrupt record never fails the job or affects other records. Its ``problem`` is set to ``bad_gzip``,
    ``truncated``, ``not_warc``, ``bad_length``, ``bad_block_digest`` or ``bad_payload_digest``. Paths
    are deduplicated; null paths, empty files and empty input produce no rows.
    """
    paths = files.select("path").dropna()
    # Repartition explicitly: Spark would coalesce such a small table, but each row represents a whole file. Keep
    # files per task low even on a small cluster, so that it can scale out and losing an executor is cheap.
    num_files = paths.count()
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(1, min(num_files, 4 * num_cores), num_files // _FILES_PER_TASK)
    records = (
        paths.distinct()
        .repartition(num_tasks)
        .mapInArrow(
            partial(_read_files, keep_payloads), from_arrow_schema(_RECORD_SCHEMA)
        )
    )
    header_columns = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "target_uri": "warc-target-uri",
        "refers_to": "warc-refers-to",
        "payload_digest": "warc-payload-digest",
    }
    return records.withColumns(
        {column: F.col("headers")[header] for column, header in header_columns.items()}
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    content: str = "html",
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to new files in ``folder`` and return each file's ``path``, ``records`` and ``bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response
    record and the others become revisit records. `extract_page_id` recovers the page id from a record id.

    Null content is written as an empty payload, and a missing URL defaults to the record id. Ids are
    integers: pages with a null id are dropped, and for duplicate ids the content that sorts last is kept.
    Other columns are ignored, and empty input produces no files. Each file is renamed into place once
    complete, and a retried task overwrites its own files, so losing an executor creates no duplicates.
    """
    payload = F.coalesce(quoted_col(content).cast("binary"), F.lit(b"")).alias(
        "payload"
    )
    pages = pages.select(
        quoted_col(key).cast("long").alias("page_id"),
        sanitized_text_col(url).alias("url"),
        payload,
    )
    pages = deduplicate_by_id(pages, "page_id", "payload", "url")

    digests = materialize(
        pages.where(F.length("payload") >= min_revisit_bytes).selectExpr(
            "page_id", "unhex(sha2(payload, 256)) AS hash"
        )
    )
    originals = allow_skew_split(
        aggregate_by(digests, ["hash"], "min(page_id) AS original")
    )
    revisits = materialize(
        digests.join(originals, "hash").where("page_id != original").drop("hash")
    )

    target = Folder(pages.sparkSession, folder)
    target.make()
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    prefix = f"{target.uri.rstrip('/')}/{timestamp:%Y%m%d%H%M%S}-{uuid4().hex[:8]}"
    write_partition = partial(
        _write_files, prefix, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", file_bytes
    )
    manifest = pages.join(revisits, "page_id", "left").mapInArrow(
        write_partition, "path string, records long, bytes long"
    )
    return materialize(manifest)


def extract_page_id(record_id: str) -> Column:
    """Extract the page id from a record id generated by `write_archives`. Returns null for other record ids."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        "s3:" + uri.removeprefix("s3a:") if uri.startswith("s3a:") else uri
    )


def _read_files(
    keep_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        fs, path = _locate(uri)
        with fs.open_input_file(path) as file:
            for record in read_records(file, keep_payloads):
                records.append(record | {"path": uri})
                buffered_bytes += len(record.get("payload") or b"")
                if buffered_bytes >= SLICE_SIZE or len(records) >= ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _write_files(
    prefix: str, moment: str, target_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    pages = (
        page
        for batch in batches
        for part in split_into_slices(batch["payload"])
        for page in batch[part].to_pylist()
    )
    members = (_encode_page_record(moment, **page) for page in pages)
    for file_index, first_member in enumerate(members):
        uri = f"{prefix}-{task.partitionId():06}-{file_index:03}.warc.gz"
        fs, path = _locate(uri)
        temp_path = f"{path}.{task.taskAttemptId()}.open"
        record_count = 1
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_SIZE
        ) as file:
            bytes_written = file.write(first_member)
            while bytes_written < target_bytes and (member := next(members, None)):
                bytes_written += file.write(member)
                record_count += 1
        fs.move(temp_path, path)
        yield pa.record_batch(
            {"path": [uri], "records": [record_count], "bytes": [bytes_written]}
        )


def _encode_page_record(
    moment: str, page_id: int, url: str, payload: bytes, original: int | None
) -> bytes:
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE_URN}{page_id}>",
        "WARC-Date": moment,
        "WARC-Target-URI": quote(url, safe=punctuation) or f"{_PAGE_URN}{page_id}",
        "WARC-Payload-Digest": sha1_label(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = _HTTP_HEAD % len(payload)
    if original is None:
        return encode_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_PAGE_URN}{original}>",
    }
    return encode_record(headers | revisit_headers, http_head)
