"""Serialize WARC records as gzip members and read them back sequentially (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

from cardlake.errors import CardlakeError

BLANK_LINE = b"\r\n\r\n"

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 20
# Keep chunks small: zlib copies any input past the end of a member, and can expand its input 1000x.
_INFLATE_INPUT_BYTES = 8 << 10
_MAX_HEADER_BYTES = 64 << 20
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcError(CardlakeError):
    """Raised when a record is truncated, is malformed or fails digest verification."""


@dataclass
class Record:
    """A parsed WARC record. `offset` and `size` locate its gzip member in the file. Header names are lowercase."""

    offset: int
    size: int = 0
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    problem: str | None = None


def sha1_digest(content: bytes) -> str:
    return format_sha1(hashlib.sha1(content).digest())


def format_sha1(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def build_gzip_member(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and compress one record, adding its block digest and length. Headers set to None are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in headers.items() if value is not None],
    ]
    return zlib.compress(
        BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]), level, _GZIP
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable archive, holding one in memory at a time.

    Each corrupt byte range is yielded as one record with `problem` set, and reading resumes at the next intact record.
    """
    source = _BufferedSource(stream)
    corrupt_record = None
    while source.peek():
        record = Record(source.position)
        try:
            record.headers, block = _parse_member(_inflate_member(source))
        except (WarcError, zlib.error) as error:
            corrupt_record = corrupt_record or Record(record.offset, problem=str(error))
            source.skip_to(_GZIP_MAGIC, record.offset + 1)
            corrupt_record.size = source.position - corrupt_record.offset
            continue
        if corrupt_record:
            yield corrupt_record
            corrupt_record = None
        record.size = source.position - record.offset
        yield _verify_record(record, block)
    if corrupt_record:
        yield corrupt_record


class _BufferedSource:
    """A buffered reader that tracks its position in a seekable stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._buffer = b""
        self._buffer_start = 0
        self.position = 0

    def peek(self) -> bytes:
        """Return the next `_INFLATE_INPUT_BYTES` bytes without advancing; fewer only at the end of the stream."""
        offset = self.position - self._buffer_start
        reached_eof = 0 < len(self._buffer) < _READ_BYTES
        if (
            offset < 0
            or offset + _INFLATE_INPUT_BYTES > len(self._buffer)
            and not reached_eof
        ):
            self._stream.seek(self.position)
            self._buffer, self._buffer_start, offset = (
                self._stream.read(_READ_BYTES),
                self.position,
                0,
            )
        return self._buffer[offset : offset + _INFLATE_INPUT_BYTES]

    def skip_to(self, marker: bytes, start: int) -> None:
        self.position = start
        while (index := (chunk := self.peek()).find(marker)) < 0 and len(
            chunk
        ) == _INFLATE_INPUT_BYTES:
            self.position += _INFLATE_INPUT_BYTES - len(marker) + 1
        self.position += len(chunk) if index < 0 else index


def _inflate_member(source: _BufferedSource) -> Iterator[bytes]:
    inflater = zlib.decompressobj(_GZIP)
    while not inflater.eof:
        if not (compressed := source.peek()):
            raise WarcError("the file ends inside a record")
        chunk = inflater.decompress(compressed)
        source.position += len(compressed) - len(inflater.unused_data)
        yield chunk


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse a member into headers and block. The block is framed by Content-Length, never scanned for a delimiter."""
    content = bytearray()
    headers = None
    block_start = 0
    block_end = _MAX_HEADER_BYTES
    for chunk in chunks:
        search_start = max(len(content) - len(BLANK_LINE), 0)
        content += chunk
        if (
            headers is None
            and (header_end := content.find(BLANK_LINE, search_start)) >= 0
        ):
            headers = _parse_headers(content[:header_end])
            if (
                not content.startswith(b"WARC/")
                or (length := parse_int64(headers.get("content-length"))) is None
            ):
                raise WarcError("a member has no WARC header with a Content-Length")
            block_start = header_end + len(BLANK_LINE)
            block_end = block_start + length
        if len(content) > block_end + len(BLANK_LINE):
            break
    if headers is None or block_end < block_start or content[block_end:] != BLANK_LINE:
        raise WarcError(
            "a member does not hold exactly one record of its Content-Length"
        )
    return headers, bytes(memoryview(content)[block_start:block_end])


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return None if it is not one."""
    number = (
        int(value)
        if value and len(value) <= 20 and value.removeprefix("-").isdecimal()
        else None
    )
    return number if number is not None and -(1 << 63) <= number < 1 << 63 else None


def _parse_headers(raw_headers: bytes | bytearray) -> dict[str, str]:
    lines = _HEADER_FOLD.sub(" ", raw_headers.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_record(record: Record, block: bytes) -> Record:
    headers, record.payload = record.headers, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, record.payload = block.partition(BLANK_LINE)
        record.http_headers = _parse_headers(raw_http_headers)
    # These records declare the full payload's digest but hold at most part of it, so it cannot be verified.
    is_partial = (
        headers.get("warc-type") == "revisit"
        or "warc-segment-number" in headers
        or "warc-truncated" in headers
    )
    if not _digest_matches(headers.get("warc-block-digest"), block):
        record.problem = "the block does not match its digest"
    elif not is_partial and not _digest_matches(
        headers.get("warc-payload-digest"), record.payload
    ):
        record.problem = "the payload does not match its digest"
    return record


def _digest_matches(digest_header: str | None, content: bytes) -> bool:
    """Check content against a base32 or hex digest. A missing digest passes; an unknown algorithm fails."""
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return expected.upper().rstrip("=") in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
