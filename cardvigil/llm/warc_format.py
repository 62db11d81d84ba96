"""Encode and parse compressed WARC files (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_READ_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_RECORD_END = b"\r\n\r\n"
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_CHUNK_SIZE = re.compile(rb"0*([0-9A-Fa-f]{1,15})")
_CHUNK_SIZE_BYTES = 64


class _CorruptRecordError(Exception):
    """Raised when a record is malformed. The message is the ``problem`` error code."""


def sha1_label(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding its content length and block digest headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    header_text = (
        "WARC/1.1\r\n"
        + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        + "\r\n"
    )
    return zlib.compress(header_text.encode() + block + _RECORD_END, wbits=_GZIP_WINDOW)


def read_records(file: BinaryIO, keep_payloads: bool = True) -> Iterator[dict]:
    """Stream a file's records in order, holding one buffer and, optionally, one payload in memory at a time.

    A corrupt record is yielded with the fields that could be parsed and a ``problem``. After a corrupt
    gzip member, reading resumes at the next one.
    """
    pending = b""
    while pending := pending or file.read(_READ_BYTES):
        offset = file.tell() - len(pending)
        member = _GzipMemberReader(file, pending)
        record = {"offset": offset}
        stream = io.BufferedReader(member, _READ_BYTES)
        try:
            try:
                while stream.peek(1):
                    _read_record(stream, record, keep_payloads)
                    # Peek past the record so that zlib verifies the member's checksum before the record is yielded.
                    stream.peek(1)
                    yield record
                    record = {"offset": offset}
            except _CorruptRecordError as record_error:
                while stream.read(_READ_BYTES):
                    pass
                yield record | {"problem": str(record_error)}
            pending = member.following
        except (zlib.error, EOFError) as error:
            yield record | {
                "problem": "truncated" if isinstance(error, EOFError) else "bad_gzip"
            }
            pending = _find_next_member(file, offset + 1)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, first_bytes: bytes):
        self._file = file
        self._input = first_bytes
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    @property
    def following(self) -> bytes:
        """The bytes read from the file past the end of this member."""
        return self._inflater.unused_data

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._input or self._file.read(_READ_BYTES)
            data = self._inflater.decompress(compressed, len(buffer))
            self._input = self._inflater.unconsumed_tail
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not compressed and not self._inflater.eof:
                raise EOFError
        return 0


def _find_next_member(file: BinaryIO, position: int) -> bytes:
    """Scan for the next gzip magic number and return the buffered bytes starting there, or empty bytes at EOF."""
    file.seek(position)
    window = b""
    while data := file.read(_READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + data
        if (magic_offset := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_offset:]
    return b""


def _read_record(stream: BinaryIO, record: dict, keep_payload: bool) -> None:
    """Populate ``record`` in place with the fields that can be parsed. Only Content-Length determines where the block ends."""
    version, headers = _parse_headers(_read_headers(stream, _MAX_HEADER_BYTES))
    if not version.startswith("WARC/"):
        raise _CorruptRecordError("not_warc")
    record["headers"] = headers
    if (remaining := _number(headers.get("content-length", ""))) is None:
        raise _CorruptRecordError("bad_length")
    block_digest = _Digest(headers.get("warc-block-digest", ""))

    http_headers = {}
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head = _read_headers(stream, min(remaining, _MAX_HEADER_BYTES))
        block_digest.update(http_head)
        remaining -= len(http_head)
        record["http_line"], http_headers = _parse_headers(http_head)
        record["http_headers"] = http_headers

    payload_bytes = remaining
    parts = []
    payload_digests = _payload_digests(headers, http_headers)
    while remaining and (part := stream.read(min(remaining, _READ_BYTES))):
        remaining -= len(part)
        for digest in (block_digest, *payload_digests):
            digest.update(part)
        if keep_payload:
            parts.append(part)
    if remaining or stream.read(len(_RECORD_END)) != _RECORD_END:
        raise _CorruptRecordError("bad_length")

    # A revisit record refers to a payload stored in another record.
    is_revisit = headers.get("warc-type") == "revisit"
    record["payload_bytes"] = (
        _number(http_headers.get("content-length", "")) if is_revisit else payload_bytes
    )
    record["payload"] = b"".join(parts) if keep_payload and not is_revisit else None
    if block_digest.is_wrong():
        record["problem"] = "bad_block_digest"
    elif payload_digests and all(digest.is_wrong() for digest in payload_digests):
        record["problem"] = "bad_payload_digest"


def _payload_digests(
    headers: Mapping[str, str], http_headers: Mapping[str, str]
) -> list[_Digest]:
    """Return the verifiers for a record's payload digest, at least one of which must match.

    The standard hashes a chunked body without its framing, but many crawlers hash it as it was sent.
    The digest of a revisit or of a segment covers bytes in other records, and can't be verified here.
    """
    label = headers.get("warc-payload-digest")
    if (
        not label
        or headers.get("warc-type") == "revisit"
        or "warc-segment-number" in headers
    ):
        return []
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        return [_Digest(label), _ChunkDigest(label)]
    return [_Digest(label)]


def _read_headers(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first empty line, but no more than ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str]]:
    """Return the start line and the fields by lowercase name. Folded lines are unfolded and repeated fields comma-joined."""
    text = (
        raw_headers.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    start_line, *lines = text.split("\n")
    fields: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields


def _number(text: str) -> int | None:
    return int(text) if text.isascii() and text.isdigit() and len(text) < 19 else None


class _Digest:
    """Verifies bytes against a labelled digest such as ``sha1:...``, in base32 or hex. Unknown algorithms always pass."""

    def __init__(self, label: str):
        algorithm, _, self._expected = (
            label.lower().replace("-", "").rstrip("=").partition(":")
        )
        self._hash = hashlib.new(algorithm) if algorithm in _ALGORITHMS else None

    def update(self, data: bytes) -> None:
        if self._hash:
            self._hash.update(data)

    def is_wrong(self) -> bool:
        if not self._hash:
            return False
        digest = self._hash.digest()
        return self._expected not in (
            digest.hex(),
            b32encode(digest).decode().lower().rstrip("="),
        )


class _ChunkDigest(_Digest):
    """Verifies a chunked HTTP body, excluding its framing. The input may be split anywhere across `update` calls."""

    def __init__(self, label: str):
        super().__init__(label)
        self._line = b""
        self._owed = 0
        self._has_ended = False

    def update(self, data: bytes) -> None:
        stream = io.BytesIO(data)
        while not self._has_ended and (
            part := stream.read(self._owed) if self._owed else stream.readline()
        ):
            if self._owed:
                super().update(part)
                self._owed -= len(part)
            else:
                self._line = (self._line + part)[:_CHUNK_SIZE_BYTES]
                if part.endswith(b"\n"):
                    self._end_line()

    def _end_line(self) -> None:
        """Parse the next chunk size, skipping the empty line that closes a chunk. A zero or invalid size ends the body."""
        if self._line.strip():
            size_match = _CHUNK_SIZE.match(self._line)
            self._owed = int(size_match[1], 16) if size_match else 0
            self._has_ended = not self._owed
        self._line = b""
