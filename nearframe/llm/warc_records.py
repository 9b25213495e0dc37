"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_DOUBLE_CRLF = b"\r\n\r\n"
_MAGIC, _GZIP_MAGIC = b"WARC/", b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.I | re.M
)
_LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(rb"\ntransfer-encoding:[^\n]*\bchunked\b", re.I)
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n"
)
# Prefetch this far past the end of a split, which covers most records that start within it.
_OVERLAP_BYTES = 1 << 20
_READ_BYTES = 16 << 10
_GZIP_WBITS = 31


class Record(NamedTuple):
    """A WARC record: its header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block or, for an HTTP message, its body (dechunked but not decompressed)."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        separator = _HTTP_HEADER_END_PATTERN.search(self.block)
        if separator is None:
            return b""
        body = self.block[separator.end() :]
        return (
            _decode_chunked_body(body)
            if _CHUNKED_ENCODING_PATTERN.search(self.block, 0, separator.start())
            else body
        )


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _DOUBLE_CRLF
    )
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    scheme, remainder = re.fullmatch(r"(?:([a-z][\w+.-]*):)?(.*)", path, re.S).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), re.sub("^/+", "/", remainder)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(remainder, '/:@')}"
    )


class Split:
    """A byte range of an archive. Records that start in it are read in full, even past its end."""

    def __init__(self, file: pa.NativeFile, start: int, end: int, is_gzip: bool):
        self._file = file
        self._start = start
        self._end = end
        self._is_gzip = is_gzip
        self._size = file.size()
        self._data = file.read_at(min(end + _OVERLAP_BYTES, self._size) - start, start)
        self._searched = range(0)
        self._starts = range(0)
        self._successor = 0

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for everything that looks like a complete record."""
        magic = _GZIP_MAGIC if self._is_gzip else _MAGIC
        limit = self._end - self._start + len(magic) - 1
        pos = self._data.find(magic, 0, limit)
        while pos >= 0:
            offset = self._start + pos
            if next_offset := (
                self._inflate(offset)[1] if self._is_gzip else self._frame(offset)
            ):
                yield offset, next_offset
            pos = self._data.find(magic, pos + 1, limit)

    def record(self, offset: int) -> tuple[Record, int] | None:
        """Return the record at ``offset`` and the next offset, or None if no record is there."""
        data, next_offset = (
            self._inflate(offset) if self._is_gzip else (b"", self._frame(offset))
        )
        if not next_offset:
            return None
        header, _, block = bytes(
            data or self._read(offset, next_offset - offset)
        ).partition(_DOUBLE_CRLF)
        _, *lines = _LINE_FOLDING_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\r\n")
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
        return Record(fields, block[: -len(_DOUBLE_CRLF)]), next_offset

    def _frame(self, offset: int) -> int:
        """Return an uncompressed record's end offset without reading its block, or 0 if invalid.

        Headers have no size limit, so the read size grows until the terminating blank line is
        found. The result is cached for all candidates before that line, so no byte is rescanned
        regardless of how many candidates there are.
        """
        if self._read(offset, len(_VERSION_LINES[0])) not in _VERSION_LINES:
            return 0
        if offset not in self._searched:
            data = b""
            while _DOUBLE_CRLF not in data and offset + len(data) < self._size:
                data = bytes(self._read(offset, 2 * len(data) + 1024))
            header_size = (
                data.find(_DOUBLE_CRLF) + len(_DOUBLE_CRLF)
                if _DOUBLE_CRLF in data
                else 0
            )
            content_length_pos, record_size = _parse_declared_size(data, header_size)
            self._searched = range(offset, offset + (header_size or len(data)))
            self._starts, self._successor = (
                range(offset, offset + content_length_pos),
                offset + record_size,
            )
        if (
            offset in self._starts
            and self._read(self._successor - len(_DOUBLE_CRLF), len(_DOUBLE_CRLF))
            == _DOUBLE_CRLF
        ):
            return self._successor
        return 0

    def _inflate(self, offset: int) -> tuple[bytearray, int]:
        """Decompress a gzip member and return its content and end offset (0 if not a record)."""
        decompressor, data, record_size = (
            zlib.decompressobj(_GZIP_WBITS),
            bytearray(),
            0,
        )
        while not decompressor.eof and (compressed := self._read(offset, _READ_BYTES)):
            search_start = max(len(data) - len(_DOUBLE_CRLF), 0)
            try:
                data += decompressor.decompress(compressed)
            except zlib.error:
                break
            offset += len(compressed) - len(decompressor.unused_data)
            if not any(
                version.startswith(data[: len(version)]) for version in _VERSION_LINES
            ):
                break
            if (
                not record_size
                and (header_end := data.find(_DOUBLE_CRLF, search_start)) >= 0
            ):
                record_size = (
                    _parse_declared_size(data, header_end + len(_DOUBLE_CRLF))[1] or -1
                )
            if record_size and len(data) > record_size:
                break
        return data, (
            offset
            if decompressor.eof
            and len(data) == record_size
            and data.endswith(_DOUBLE_CRLF)
            else 0
        )

    def _read(self, offset: int, size: int) -> memoryview:
        size = max(min(size, self._size - offset), 0)
        pos = offset - self._start
        if size and pos + size > len(self._data):
            return memoryview(self._file.read_at(size, offset))
        return memoryview(self._data)[pos : pos + size]


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding, returning the body as is if it is not valid.

    Some crawlers dechunk the body but keep the Transfer-Encoding header.
    """
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, pos):
        chunk_size = int(size_match[1], 16)
        if not chunk_size:
            return b"".join(chunks)
        pos = size_match.end() + chunk_size
        chunks.append(body[size_match.end() : pos])
    return body


def _parse_declared_size(data: bytes | bytearray, header_size: int) -> tuple[int, int]:
    """Return the position of the header's last Content-Length field and the total record size.

    The header must be at the start of ``data``. Returns ``(0, 0)`` if it has no such field.
    """
    matches = [*_CONTENT_LENGTH_PATTERN.finditer(data, 0, header_size)]
    return (
        (matches[-1].start(), header_size + int(matches[-1][1]) + len(_DOUBLE_CRLF))
        if matches
        else (0, 0)
    )
