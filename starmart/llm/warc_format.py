"""The WARC record format (ISO 28500): framing, identifiers and digests."""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"
# A single Spark value must be smaller than 2 GB.
_MAX_BLOCK_BYTES = (1 << 31) - 1
# Compressed bytes per decompression call, which limits each call's output to 9 MB.
_DECOMPRESS_CHUNK_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A parsed record. Header names are lowercase and may repeat. If corrupt, only ``problem`` is set."""

    headers: list[tuple[str, str]]
    block: bytes
    problem: str | None = None


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_id(capture_key: str, role: str) -> str:
    """Return a deterministic id for a capture and role, so other tasks can reference the record."""
    digest = hashlib.sha1(f"{capture_key}/{role}".encode()).digest()
    return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_fields(header_bytes: bytes) -> list[tuple[str, str]]:
    """Parse ``name: value`` header lines, treating indented lines as continuations."""
    fields = []
    for line in header_bytes.decode(errors="replace").split("\n"):
        if line.startswith((" ", "\t")) and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}".strip())
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip().lower(), value.strip()))
    return fields


def _read_record(stream: BinaryIO) -> WarcRecord:
    """Read one record from a stream positioned just after its version line."""
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    headers = parse_fields(b"".join(header_lines))
    length = dict(headers).get("content-length", "")
    if not (
        length.isascii() and length.isdigit() and float(length) <= _MAX_BLOCK_BYTES
    ):
        return WarcRecord([], b"", "no valid Content-Length")
    block = stream.read(int(length))
    return (
        WarcRecord(headers, block)
        if len(block) == int(length)
        else WarcRecord([], b"", "cut off")
    )


def _decompress_gzip_members(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Decompress concatenated gzip members with less per-member overhead than ``gzip``."""
    decompressor = None
    for chunk in chunks:
        for start in range(0, len(chunk), _DECOMPRESS_CHUNK_BYTES):
            remaining = chunk[start : start + _DECOMPRESS_CHUNK_BYTES]
            # Skip any zero padding after a member.
            while remaining := remaining if decompressor else remaining.lstrip(b"\0"):
                decompressor = decompressor or zlib.decompressobj(wbits=31)
                yield decompressor.decompress(remaining)
                remaining = decompressor.unused_data
                decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise EOFError


class _ChunkedStream(io.RawIOBase):
    """A readable file-like object backed by an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self.parts, self.rest = filter(None, chunks), b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self.rest or memoryview(next(self.parts, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self.rest = chunk[:size], chunk[size:]
        return size


def parse_archive(chunks: Iterator[bytes]) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped archive, consuming ``chunks`` lazily.

    After a malformed record, parsing resumes at the next one.
    """
    first_chunk = next(chunks, b"")
    chunks = chain([first_chunk], chunks)
    if first_chunk.startswith(_GZIP_MAGIC):
        chunks = _decompress_gzip_members(chunks)
    stream = io.BufferedReader(_ChunkedStream(chunks))
    in_corrupt_region = False
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                record = _read_record(stream)
                in_corrupt_region = record.problem is not None
                yield record
            elif line.strip() and not in_corrupt_region:
                in_corrupt_region = True
                yield WarcRecord([], b"", "text outside a record")
    except (EOFError, zlib.error):
        yield WarcRecord([], b"", "broken compression")
