"""Encode and parse WARC records (ISO 28500), either uncompressed or in gzip members of one or more records each."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Generator, Iterator
from typing import NamedTuple

import pyarrow as pa

_VERSION = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_PARTIAL_HEADER_PATTERN = re.compile(
    rb"WARC/1\.\d+\r\n(?:(?:[^\s:]+:|[ \t])[^\r\n]*\r\n)*[^\n]*"
)
_READ_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP header if there is one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_HEADER_TERMINATOR)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: dict[str, object], block: bytes, compressed: bool) -> bytes:
    """Serialize a record, omitting fields whose value is None. Values must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )
    if not compressed:
        return record
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Parse the header at the start of ``data`` into (fields, content start, content end), or None if it is invalid."""
    end = data.find(_HEADER_TERMINATOR)
    if end < 0 or not data.startswith(_VERSION):
        return None
    lines = (
        data[:end]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        return None
    return (
        fields,
        end + len(_HEADER_TERMINATOR),
        end + len(_HEADER_TERMINATOR) + int(length),
    )


def _pop_record(
    buffer: bytearray, header: tuple[dict[str, str], int, int]
) -> WarcRecord | None:
    """Remove and return the first record in ``buffer``, or return None if it does not end where ``header`` declares."""
    fields, start, end = header
    if not buffer.startswith(_HEADER_TERMINATOR, end):
        return None
    record = WarcRecord(fields, bytes(buffer[start:end]))
    del buffer[: end + len(_HEADER_TERMINATOR)]
    return record


def _is_partial_header(data: bytes) -> bool:
    return _HEADER_TERMINATOR not in data and (
        len(data) < _READ_BYTES or bool(_PARTIAL_HEADER_PATTERN.fullmatch(data))
    )


class ArchiveSplit:
    """The byte range ``start`` to ``end`` of an archive. It is buffered up front; bytes past it are read on demand."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._data = file.read_at(min(end + _READ_BYTES, self._size) - start, start)

    def _read(self, offset: int, n: int) -> bytes:
        n = max(min(n, self._size - offset), 0)
        pos = offset - self._start
        return (
            self._data[pos : pos + n]
            if pos + n <= len(self._data) or not n
            else self._file.read_at(n, offset)
        )

    def _inflate(self, offset: int) -> Iterator[tuple[bytes, int | None]]:
        """Decompress the gzip member at ``offset`` in chunks. If it is valid, the last chunk carries its end offset."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof and (data := self._read(offset, _READ_BYTES)):
            try:
                chunk = decompressor.decompress(data)
            except zlib.error:
                return
            offset += len(data) - len(decompressor.unused_data)
            yield chunk, offset if decompressor.eof else None

    def candidates(self) -> Iterator[int]:
        """Yield every offset in the split whose magic bytes mark a possible record start."""
        magic = _GZIP_MAGIC if self._compressed else _VERSION
        pos = -1
        while (
            pos := self._data.find(
                magic, pos + 1, self._end - self._start + len(magic) - 1
            )
        ) >= 0:
            yield self._start + pos

    def successor(self, offset: int) -> int | None:
        """Return the end offset of the record or gzip member at ``offset``, or None if no valid one starts there."""
        if self._compressed:
            return next((end for _, end in self._inflate(offset) if end), None)
        data = self._read(offset, _READ_BYTES)
        while offset + len(data) < self._size and _is_partial_header(data):
            data = self._read(offset, 2 * len(data))
        if not (header := _parse_header(data)):
            return None
        end = offset + header[2]
        return (
            end + len(_HEADER_TERMINATOR)
            if self._read(end, len(_HEADER_TERMINATOR)) == _HEADER_TERMINATOR
            else None
        )

    def records(self) -> Iterator[tuple[int, WarcRecord | None]]:
        """Yield consecutive (offset, record) pairs from the start of the split. The record is None if malformed."""
        offset = self._start
        read_records = self._member_records if self._compressed else self._plain_record
        while offset is not None and offset < self._end:
            offset = yield from read_records(offset)

    def _plain_record(
        self, offset: int
    ) -> Generator[tuple[int, WarcRecord | None], None, int | None]:
        end = self.successor(offset)
        data = self._read(offset, end - offset) if end else b""
        header = _parse_header(data)
        yield offset, header and WarcRecord(header[0], data[header[1] : header[2]])
        return end

    def _member_records(
        self, offset: int
    ) -> Generator[tuple[int, WarcRecord | None], None, int | None]:
        """Stream a gzip member's records and return its end offset. The last is yielded only if the checksum passes."""
        buffer = bytearray()
        header = None
        end = None
        is_corrupt = False
        is_empty = True
        for chunk, end in self._inflate(offset):
            if not is_corrupt:
                buffer += chunk
            while buffer and not is_corrupt:
                if not (header := header or _parse_header(buffer)):
                    is_corrupt = not _is_partial_header(buffer)
                    break
                if end is None and len(buffer) <= header[2] + len(_HEADER_TERMINATOR):
                    break
                record, header = _pop_record(buffer, header), None
                is_corrupt, is_empty = record is None, False
                if record:
                    yield offset, record
        if buffer or is_empty:
            yield offset, None
        return end
