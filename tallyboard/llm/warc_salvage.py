"""Recover valid records from a web archive that may be corrupt at any offset.

A record is accepted only if it passes every check. After a failure, the reader resynchronizes at
the next gzip member or version line that starts a valid record and reports the skipped bytes as a
gap. The archive is read in a single forward pass, with only the current record held in memory.
"""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import NamedTuple

MAX_HEADER_BYTES = 16 << 20
MAX_BLOCK_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_OR_VERSION = re.compile(_GZIP_MAGIC + b"|" + _VERSION.pattern)
_LINE_FOLDING = re.compile(r"\r\n[ \t]+")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_STEP_BYTES = 8 << 10


class Span(NamedTuple):
    """A byte range of a file: a valid record, or a gap whose ``damage`` is the first failed check.

    A span inside a gzip member also has its offset and length in the member's decompressed data.
    """

    offset: int
    length: int
    damage: str | None = None
    fields: dict[str, str] | None = None
    http_header: str | None = None
    payload: bytes | None = None
    unpacked_offset: int | None = None
    unpacked_length: int | None = None


class _InvalidRecordError(Exception):
    """Raised when the bytes at the current offset are not a valid record."""


class _InvalidGzipMemberError(Exception):
    """Raised when a gzip member cannot be decompressed or fails its checksum."""


class _BufferedStream:
    """A stream over byte chunks that supports repeated lookahead from ``offset``."""

    def __init__(self, chunks: Iterable[bytes]):
        self.offset = 0
        self._chunks = iter(chunks)
        self._held = bytearray()

    def peek(self, size: int, skip: int = 0) -> bytes:
        while (
            len(self._held) < skip + size
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return bytes(self._held[skip : skip + size])

    def advance(self, size: int) -> None:
        self.offset += min(size, len(self._held))
        del self._held[:size]

    def search_on(self, pattern: re.Pattern) -> None:
        """Advance to the next match after the current offset, or to the end of the stream."""
        self.advance(len(self.peek(1)))
        while window := self.peek(_STEP_BYTES):
            if match := pattern.search(window):
                return self.advance(match.start())
            # Overlap the windows, since a match may cross a window boundary.
            self.advance(len(window) if len(window) < _STEP_BYTES else _STEP_BYTES - 16)


def salvage_records(chunks: Iterable[bytes], members: bool = True) -> Iterator[Span]:
    """Yield a file's records and gaps in order, decompressing gzip members if ``members`` is set."""
    stream, gap = _BufferedStream(chunks), None
    recoverable_errors = (
        (_InvalidRecordError, _InvalidGzipMemberError)
        if members
        else _InvalidRecordError
    )
    while magic := stream.peek(len(_GZIP_MAGIC)):
        try:
            for span in (
                _read_gzip_member(stream)
                if members and magic == _GZIP_MAGIC
                else [_read_record(stream)]
            ):
                if gap:
                    yield gap._replace(length=span.offset - gap.offset)
                gap = None
                yield span
        except recoverable_errors as error:
            gap = gap or Span(stream.offset, 0, str(error))
            stream.search_on(_MEMBER_OR_VERSION if members else _VERSION)
    if gap:
        yield gap._replace(length=stream.offset - gap.offset)


def _read_gzip_member(stream: _BufferedStream) -> Iterator[Span]:
    """Yield the spans in a gzip member.

    A member usually contains one record, which is yielded only after the checksum is verified. If
    the member contains a whole archive, each span is yielded as soon as the next one is parsed.
    """
    decompressor, bytes_consumed = zlib.decompressobj(wbits=31), 0

    def decompress_chunks() -> Iterator[bytes]:
        nonlocal bytes_consumed
        while not decompressor.eof:
            if not (compressed := stream.peek(_STEP_BYTES, bytes_consumed)):
                raise _InvalidGzipMemberError("truncated_member")
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error:
                raise _InvalidGzipMemberError("corrupt_member") from None
            bytes_consumed += len(compressed) - len(decompressor.unused_data)
            yield chunk

    def commit_span(span: Span) -> Span:
        nonlocal bytes_consumed
        file_range, bytes_consumed = (stream.offset, bytes_consumed), 0
        stream.advance(file_range[1])
        return Span(
            *file_range,
            *span[2:-2],
            unpacked_offset=span.offset,
            unpacked_length=span.length,
        )

    pending = None
    for span in salvage_records(decompress_chunks(), members=False):
        if pending:
            yield commit_span(pending)
        pending = span
    if pending:
        yield commit_span(pending)
    stream.advance(bytes_consumed)


def _read_record(stream: _BufferedStream) -> Span:
    """Parse the record at the current offset, advancing the stream only if it is valid."""
    header = _read_header(stream)
    fields = _fields(header)
    size = int(fields["content-length"])
    if (
        size > MAX_BLOCK_BYTES
        or stream.peek(len(_BLANK_LINE), len(header) + size) != _BLANK_LINE
    ):
        raise _InvalidRecordError("wrong_length")
    block = stream.peek(size, len(header))
    if not _matches_digest(block, fields.get("warc-block-digest")):
        raise _InvalidRecordError("wrong_block_digest")

    http_header, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        raw_http_header, _, payload = block.partition(_BLANK_LINE)
        http_header = raw_http_header.decode("latin-1")
    # For revisit, truncated or chunked records, the payload digest doesn't match the stored bytes.
    has_full_payload = (
        fields["warc-type"] in ("response", "resource")
        and "warc-truncated" not in fields
    )
    if has_full_payload and "transfer-encoding:" not in (http_header or "").lower():
        if not _matches_digest(payload, fields.get("warc-payload-digest")):
            raise _InvalidRecordError("wrong_payload_digest")

    length = len(header) + size + len(_BLANK_LINE)
    stream.advance(length)
    return Span(stream.offset - length, length, None, fields, http_header, payload)


def _read_header(stream: _BufferedStream) -> bytes:
    size = 1 << 10
    while _VERSION.match(window := stream.peek(size)):
        header, terminator, _ = window.partition(_BLANK_LINE)
        # A second version line means that this record is truncated and another has started.
        if (
            _VERSION.search(header, 1)
            or not terminator
            and not size == len(window) < MAX_HEADER_BYTES
        ):
            raise _InvalidRecordError("truncated_header")
        if terminator:
            return header + terminator
        size *= 4
    raise _InvalidRecordError("no_version_line")


def _fields(header: bytes) -> dict[str, str]:
    """Parse header fields, lowercasing their names. Duplicate fields keep the last value."""
    fields = {}
    for line in _LINE_FOLDING.sub(" ", header.decode(errors="replace")).split("\r\n")[
        1:-2
    ]:
        name, colon, value = line.partition(":")
        if not colon:
            raise _InvalidRecordError("malformed_header")
        fields[name.lower()] = value.strip(" \t")
    if not (
        _MANDATORY_FIELDS <= fields.keys()
        and re.fullmatch("[0-9]{1,18}", fields["content-length"])
    ):
        raise _InvalidRecordError("malformed_header")
    return fields


def _matches_digest(content: bytes, expected_digest: str | None) -> bool:
    """Check content against a hex or base32 digest. Missing digests and unknown algorithms pass."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == b32encode(digest).decode().lower().rstrip("=")
