"""Decode the HTTP encodings of archived payloads. Most crawlers store responses as received: chunked and compressed."""

from __future__ import annotations

import re
import zlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.llm.batches import make_row_udf
from cardvigil.llm.columns import with_struct_fields

_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,16})[ \t]*+(?:;[^\n]*+|\r)?\n")
# Maps HTTP encoding names to Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "gzip": "gzip", "x-gzip": "gzip", "zstd": "zstd"}


class _BodyDecodeError(Exception):
    """Raised when a payload can't be decoded. The message is the ``body_problem`` error code."""


def with_bodies(records: DataFrame, max_expansion: int = 100) -> DataFrame:
    """Add or replace ``body``, the dechunked and decompressed payload, on the output of `read_archives`.

    Returns one row per input row, without a shuffle. Null and empty payloads pass through. If decoding fails,
    ``body`` is null and ``body_problem`` is ``bad_chunks``, ``bad_compression``, ``unknown_coding`` or
    ``too_large``. The last guards against decompression bombs that expand more than ``max_expansion`` times.
    """
    encodings = F.concat_ws(
        ",",
        *(
            F.col("http_headers")[f"{layer}-encoding"]
            for layer in ("content", "transfer")
        ),
    )
    decode_udf = make_row_udf(
        partial(decode_body, max_expansion=max_expansion),
        "struct<body: binary, body_problem: string>",
    )
    return with_struct_fields(records, decode_udf("payload", encodings))


def decode_body(
    payload: bytes | None, encodings: str, max_expansion: int
) -> tuple[bytes | None, str | None]:
    """Return ``(body, None)`` or ``(None, error_code)``. ``encodings`` is comma-separated, in the order applied."""
    if not payload:
        return payload, None
    body = payload
    max_bytes = max_expansion * len(payload)
    try:
        for encoding in reversed(encodings.lower().replace(",", " ").split()):
            if encoding != "identity":
                body = (
                    _decode_chunked(body)
                    if encoding == "chunked"
                    else _decompress(body, encoding, max_bytes)
                )
    except _BodyDecodeError as error:
        return None, str(error)
    return body, None


def _decode_chunked(data: bytes) -> bytes:
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(data, position):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        position = min(header.end() + size, len(data))
        chunks.append(data[header.end() : position])
    raise _BodyDecodeError("bad_chunks")


def _decompress(data: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding != "deflate" and encoding not in _ARROW_CODECS:
        raise _BodyDecodeError("unknown_coding")
    try:
        if encoding == "deflate":
            body = _inflate(data, max_bytes + 1)
        else:
            body = pa.CompressedInputStream(
                pa.BufferReader(data), _ARROW_CODECS[encoding]
            ).read(max_bytes + 1)
    except (OSError, zlib.error) as error:
        raise _BodyDecodeError("bad_compression") from error
    if len(body) > max_bytes:
        raise _BodyDecodeError("too_large")
    return body


def _inflate(data: bytes, max_bytes: int) -> bytes:
    """Decompress deflate data with or without the two-byte zlib header, since servers send both forms."""
    has_zlib_header = (
        len(data) > 1
        and data[0] & 0x0F == zlib.DEFLATED
        and int.from_bytes(data[:2]) % 31 == 0
    )
    inflater = zlib.decompressobj(
        zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
    )
    body = inflater.decompress(data, max_bytes)
    if len(body) < max_bytes and not inflater.eof:
        raise zlib.error("the stream is cut off")
    return body
