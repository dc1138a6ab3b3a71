"""Read and write web archive records (WARC 1.1, ISO 28500), uncompressed or gzipped.

Each record is written as a gzip member whose `sl` extra field holds its compressed and uncompressed
sizes. This lets a reader seek past the rest of a record without decompressing it.
"""

import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with `sl` as its only extra field, ending with that field's two sizes.
_GZIP_HEADER_FORMAT = "<4s6x6sII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_SIZED_START = _GZIP_MAGIC + b"\x08\x04"
_SIZED_FIELD = b"\x0c\x00sl\x08\x00"
_HEADER_TERMINATOR = b"\r\n\r\n"
_HEADER_STEP, _STEP = 1 << 10, 1 << 16
_MAX_HEADER_BYTES = 1 << 24


class MalformedArchiveError(ValueError):
    pass


def serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting null fields and escaping line breaks in values."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return "\r\n".join([first_line, *escaped]).encode() + _HEADER_TERMINATOR


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    fields = {**fields, "Content-Length": len(block)}
    record = serialize_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR
    body = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    compressed_size = _GZIP_HEADER_BYTES + len(body) + len(trailer)
    header = struct.pack(
        _GZIP_HEADER_FORMAT, _SIZED_START, _SIZED_FIELD, compressed_size, len(record)
    )
    return header + body + trailer


class _PlainStream:
    """Buffered reader that fetches bytes from an uncompressed archive on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._ahead = b""

    def read(self, size: int) -> bytes:
        parts = [self._ahead[:size]]
        self._ahead, size = self._ahead[size:], size - len(parts[0])
        while size:
            parts.append(self._fetch(min(size, _STEP)))
            if not parts[-1]:
                raise MalformedArchiveError("the file ends inside a record")
            size -= len(parts[-1])
        return b"".join(parts)

    def read_header(self, max_bytes: int) -> bytes:
        """Read through the next blank line, up to a limit of `max_bytes`."""
        while True:
            separators = (b"\n\r\n", b"\n\n")
            ends = [
                pos + len(sep)
                for sep in separators
                if (pos := self._ahead.find(sep)) >= 0
            ]
            if ends or len(self._ahead) >= max_bytes or not self._look_ahead():
                return self.read(min([*ends, max_bytes]))

    def at_end(self) -> bool:
        """Skip line breaks between records and return whether the stream is at EOF."""
        while not (remaining := self._ahead.lstrip(b"\r\n")):
            self._ahead = b""
            if not self._look_ahead():
                return True
        self._ahead = remaining
        return False

    def skip_block(self, size: int) -> None:
        """Skip the remaining `size` bytes of a record's content block."""
        unbuffered_size, self._ahead = size - len(self._ahead), self._ahead[size:]
        if unbuffered_size > 0:
            self._pass(unbuffered_size)

    def _look_ahead(self) -> bool:
        data = self._fetch(max(_HEADER_STEP, len(self._ahead)))
        self._ahead += data
        return bool(data)

    def _fetch(self, max_bytes: int) -> bytes:
        return self._file.read(max_bytes)

    def _pass(self, size: int) -> None:
        self._file.seek(self._file.tell() + size - 1)
        self.read(1)


class _GzipStream(_PlainStream):
    """Buffered reader for a gzipped archive with one or more members."""

    def __init__(self, file: BinaryIO):
        super().__init__(file)
        self._inflater, self._stored = None, b""
        self._member_end, self._member_rest = None, 0

    def _fetch(self, max_bytes: int) -> bytes:
        while self._inflater or self._open_member():
            compressed = self._stored or self._file.read(_STEP // 8)
            try:
                data = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise MalformedArchiveError(str(error)) from error
            self._stored = self._inflater.unconsumed_tail
            self._member_rest -= len(data)
            if self._inflater.eof:
                self._inflater, self._stored = None, self._inflater.unused_data
            if data:
                return data
            if self._inflater and not compressed:
                raise MalformedArchiveError("the file ends inside a gzip member")
        return b""

    def _open_member(self) -> bool:
        if len(self._stored) < _GZIP_HEADER_BYTES:
            self._stored += self._file.read(_STEP // 8)
        if not self._stored:
            return False
        header = self._stored[:_GZIP_HEADER_BYTES].ljust(_GZIP_HEADER_BYTES)
        prefix, extra_field, compressed_size, self._member_rest = struct.unpack(
            _GZIP_HEADER_FORMAT, header
        )
        has_sizes = (prefix, extra_field) == (_SIZED_START, _SIZED_FIELD)
        self._member_end = (
            self._file.tell() - len(self._stored) + compressed_size
            if has_sizes
            else None
        )
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        return True

    def _pass(self, size: int) -> None:
        if self._member_end and self._member_rest == size + len(_HEADER_TERMINATOR):
            self._file.seek(self._member_end - 1)
            if not self._file.read(1):
                raise MalformedArchiveError("the file ends inside a gzip member")
            self._inflater, self._stored = None, b""
        else:
            for offset in range(0, size, _STEP):
                self.read(min(size - offset, _STEP))


class WarcRecord:
    """A record with a parsed WARC header and a lazily read content block."""

    def __init__(self, stream: _PlainStream):
        version, self.headers = _parse_header(stream.read_header(_MAX_HEADER_BYTES))
        length = self.headers.get("content-length", "")
        if not version.startswith("WARC/") or not length.isdecimal():
            raise MalformedArchiveError(f"not the start of a record: {version[:40]!r}")
        self._stream, self.unread = stream, int(length)

    def read_http_header(self) -> tuple[str, dict[str, str]]:
        """Read the HTTP start line and header fields, if the block contains an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        if not (is_http and self.unread):
            return "", {}
        header = self._stream.read_header(min(self.unread, _MAX_HEADER_BYTES))
        self.unread -= len(header)
        return _parse_header(header)

    def read_rest(self) -> bytes:
        remaining, self.unread = self._stream.read(self.unread), 0
        return remaining


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a seekable file, skipping any content the caller leaves unread."""
    is_gzip = file.read(2) == _GZIP_MAGIC
    file.seek(0)
    stream = _GzipStream(file) if is_gzip else _PlainStream(file)
    while not stream.at_end():
        record = WarcRecord(stream)
        yield record
        stream.skip_block(record.unread)


def _parse_header(header: bytes) -> tuple[str, dict[str, str]]:
    """Return the first line and fields keyed by lowercase name, joining repeats with commas."""
    text = header.decode(errors="replace").replace("\r\n", "\n")
    first_line, *lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")
    fields = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields
