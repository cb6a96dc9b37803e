"""Serialize and parse WARC records (ISO 28500). Content blocks are read lazily."""

import gzip
import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

_VERSION = b"WARC/1.1"
_LINE_END = b"\r\n"
_MAX_LINE_BYTES = 1 << 20
_CONTROL_CHAR_ESCAPES = {code: quote(chr(code)) for code in [*range(0x20), 0x7F]}

# Each record is a gzip member whose extra field "ML" stores the member's length. Standard gzip
# readers ignore the field; this reader uses it to skip records without decompressing their blocks.
_GZIP_MAGIC = b"\x1f\x8b"
_MEMBER_HEADER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sH", 12, b"ML", 8)
)
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + 8
_INFLATE_CHUNK_BYTES = 1024


@dataclass
class Record:
    """A WARC record: headers keyed by lowercase name, and a stream positioned at its block."""

    headers: dict[str, str]
    stream: io.BufferedIOBase
    unread: int

    def read_http_head(self) -> tuple[str, dict[str, str]]:
        """Read the start line and headers of the HTTP message in the block."""
        return self._read_line().decode(errors="replace"), _fields(
            iter(self._read_line, b"")
        )

    def read_rest(self) -> bytes:
        """Read the remaining bytes of the block."""
        remaining = self.stream.read(self.unread)
        if len(remaining) < self.unread:
            raise EOFError("the file ends inside a record")
        self.unread = 0
        return remaining

    def _read_line(self) -> bytes:
        line = self.stream.readline(min(self.unread, _MAX_LINE_BYTES))
        self.unread -= len(line)
        return line


def compress_record(
    headers: Iterable[tuple[str, str | None]], block: bytes, level: int
) -> bytes:
    """Serialize a record as a gzip member, omitting null headers and escaping control characters."""
    fields = [*headers, ("Content-Length", str(len(block)))]
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    escaped = (
        line if line.isprintable() else line.translate(_CONTROL_CHAR_ESCAPES)
        for line in lines
    )
    record = _LINE_END.join([_VERSION, *map(str.encode, escaped), b"", block, b"", b""])
    body = zlib.compress(record, level, -zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record) % 2**32)
    return (
        _MEMBER_HEADER_PREFIX
        + struct.pack("<Q", _MEMBER_HEADER_BYTES + len(body))
        + body
    )


def read_records(file: io.BufferedIOBase) -> Iterator[Record]:
    """Yield records from a plain or gzipped file. Each is valid only until the iterator advances."""
    offset = 0
    while (header := file.read(_MEMBER_HEADER_BYTES)).startswith(_MEMBER_HEADER_PREFIX):
        yield _read_next_record(
            io.BufferedReader(_Inflater(file), _INFLATE_CHUNK_BYTES)
        )
        offset += max(
            int.from_bytes(header.removeprefix(_MEMBER_HEADER_PREFIX), "little"),
            len(header),
        )
        _skip_bytes(file, offset - file.tell())
    file.seek(offset)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if header.startswith(_GZIP_MAGIC)
        else file
    )
    while record := _read_next_record(stream):
        yield record
        _skip_bytes(stream, record.unread + len(_LINE_END))


def _skip_bytes(stream: io.BufferedIOBase, num_bytes: int) -> None:
    """Skip ``num_bytes`` bytes, reading the last one to detect a truncated file."""
    stream.seek(num_bytes - 1, io.SEEK_CUR)
    if not stream.read(1):
        raise EOFError("the file ends inside a record")


def _read_next_record(stream: io.BufferedIOBase) -> Record | None:
    lines = iter(stream.readline, b"")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a record begins with {version[:40]!r}")
    headers = _fields(lines)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    return Record(headers, stream, int(headers["content-length"]))


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse header fields up to the first empty line. Indented lines continue the previous field."""
    fields, name = {}, None
    for raw_line in lines:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


class _Inflater(io.RawIOBase):
    """Lazily decompresses the deflate stream that starts at the file's current position."""

    def __init__(self, file: io.BufferedIOBase) -> None:
        self._file = file
        self._state = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._state.eof:
            compressed = self._state.unconsumed_tail or self._file.read(len(buffer))
            data = self._state.decompress(compressed, len(buffer))
            if not (compressed or data or self._state.eof):
                raise EOFError("the file ends inside a record")
        buffer[: len(data)] = data
        return len(data)
