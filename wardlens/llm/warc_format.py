"""Serialisation and parsing of WARC 1.1 records (ISO 28500)."""

import gzip
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_COMPRESSION_LEVEL = 3


class Record(NamedTuple):
    """A WARC record: header fields, which may repeat, and a content block that determines `Content-Length`."""

    fields: list[tuple[str, str]]
    block: bytes

    def all(self, name: str) -> list[str]:
        """Return all values of a header field, matching its name case-insensitively."""
        name = name.lower()
        return [value for key, value in self.fields if key.lower() == name]

    def http_parts(self) -> tuple[bytes | None, bytes]:
        """Split the block into HTTP header and payload. The header is None if the block is not an HTTP message."""
        if not any(
            value.lower().startswith("application/http")
            for value in self.all("Content-Type")
        ):
            return None, self.block
        separator = _HTTP_HEADER_END.search(self.block)
        return self.block[: separator.start()], self.block[separator.end() :]


def format_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialise fields as header lines, skipping None values. Control characters in values are percent-encoded."""
    lines = (
        f"{name}: {_CONTROL_CHARS.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for name, value in fields
        if value is not None
    )
    return "".join(lines).encode()


def compress_record(record: Record) -> bytes:
    """Compress the record as a separate gzip member, so that readers can seek to any record."""
    header = format_fields([*record.fields, ("Content-Length", len(record.block))])
    return gzip.compress(
        b"WARC/1.1\r\n" + header + b"\r\n" + record.block + b"\r\n\r\n",
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raises ValueError on a malformed or truncated record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        record = Record(_parse_fields(stream), b"")
        length = "".join(record.all("Content-Length")[:1])
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a WARC record has no length, or is cut short")
        yield Record(record.fields, block)


def _parse_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    fields: list[tuple[str, str]] = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            name, value = fields.pop()
            fields.append((name, f"{value} {line.strip()}"))
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip(" \t")))
    return fields
