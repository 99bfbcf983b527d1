"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

MAX_HEADER_LINE_BYTES = 1 << 20
GZIP_MAGIC, GZIP_WINDOW = b"\x1f\x8b", 31

Fields = list[tuple[str, str]]


class Record(NamedTuple):
    fields: Fields
    block: bytes


class HttpMessage(NamedTuple):
    start_line: str
    fields: Fields
    payload: bytes


def format_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialise header fields as ``name: value`` lines, skipping those whose value is ``None``."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def parse_fields(lines: bytes) -> Fields:
    """Parse header lines into (lowercase name, value) pairs. Leading whitespace marks a continuation line."""
    unfolded = (
        lines.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.strip().lower(), value.strip(" \t"))
        for name, colon, value in parts
        if colon
    ]


def pack_record(fields: dict[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a separate gzip member, so that readers can seek to any record."""
    header = format_fields([*fields.items(), ("Content-Length", len(block))])
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header, block), level, wbits=GZIP_WINDOW
    )


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for concatenated gzip members. ``gzip.GzipFile`` is several times slower on small members."""

    def __init__(self, source: BinaryIO):
        self.source = source
        self.member = None
        self.pending = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (compressed := self.pending or self.source.read(1 << 14)) or self.member:
            member = self.member or zlib.decompressobj(GZIP_WINDOW)
            try:
                content = member.decompress(compressed, len(buffer))
            except zlib.error as exc:
                raise ValueError(str(exc)) from exc
            self.member, self.pending = (
                (None, member.unused_data)
                if member.eof
                else (member, member.unconsumed_tail)
            )
            if content:
                buffer[: len(content)] = content
                return len(content)
            if self.member and not compressed:
                raise ValueError("the last gzip member is cut short")
        return 0


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records of a plain or gzipped WARC file. Raises ``ValueError`` at the first corrupt record."""
    stream = (
        io.BufferedReader(_MultiMemberGzipReader(file), 1 << 16)
        if file.peek(2).startswith(GZIP_MAGIC)
        else file
    )
    while line := stream.readline(MAX_HEADER_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("expected the start of a WARC record")
        header_lines = []
        while (line := stream.readline(MAX_HEADER_LINE_BYTES)).strip(b"\r\n"):
            header_lines.append(line)
        fields = parse_fields(b"".join(header_lines))
        length = dict(fields).get("content-length", "")
        if not length.isdecimal():
            raise ValueError("a record has no valid Content-Length")
        block = _read_up_to(stream, int(length))
        if len(block) < int(length):
            raise ValueError("the last record is cut short")
        yield Record(fields, block)


def parse_http(block: bytes) -> HttpMessage:
    """Parse an HTTP request or response. As in payload digests, chunking is decoded but content encoding is not."""
    header, separator, body = block.partition(b"\r\n\r\n")
    if not separator or b"\n\n" in header:
        header, _, body = block.partition(b"\n\n")
    start_line, _, lines = header.partition(b"\n")
    fields = parse_fields(lines)
    if any(
        name == "transfer-encoding" and "chunked" in value.lower()
        for name, value in fields
    ):
        body = _decode_chunked_body(body)
    return HttpMessage(start_line.decode(errors="replace").strip(), fields, body)


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate far more memory than the data needs."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store a decoded body but keep the original header; such a body is returned unchanged.
    """
    chunks, position = [], 0
    while (end := body.find(b"\r\n", position)) >= 0:
        size_hex = body[position:end].partition(b";")[0].strip()
        if not size_hex or size_hex.strip(b"0123456789abcdefABCDEF"):
            break
        size = int(size_hex, 16)
        if not size:
            return b"".join(chunks)
        chunks.append(body[end + 2 : end + 2 + size])
        position = end + size + 4
    return body
