"""Executor-side encoding and decoding of WARC 1.1 records (ISO 28500)."""

import gzip
import io
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_LINE_END = b"\r\n"


class MalformedArchive(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of `payload`, without an algorithm prefix."""
    return b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def encode_fields(fields: Mapping[str, object]) -> bytes:
    """Encode fields as `name: value` lines, skipping None values."""
    return b"".join(
        f"{name}: {value}".encode() + _LINE_END
        for name, value in fields.items()
        if value is not None
    )


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a separate gzip member so that readers can seek to it."""
    header_bytes = (
        b"WARC/1.1"
        + _LINE_END
        + encode_fields({**headers, "Content-Length": len(block)})
    )
    return zlib.compress(
        _LINE_END.join([header_bytes, block, _LINE_END]), wbits=16 + zlib.MAX_WBITS
    )


def decode_records(archive: bytes) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield (headers, block) for each record of a plain or gzipped archive, decompressing incrementally."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            headers = read_fields(stream) if line.startswith(b"WARC/") else []
            content_length = dict(headers).get("content-length", "")
            if not content_length.isdecimal():
                raise MalformedArchive(
                    f"Expected a record with a length at {line[:40]!r}."
                )
            block = stream.read(int(content_length))
            if len(block) < int(content_length):
                raise MalformedArchive("The last record is cut off.")
            yield headers, block
    except (EOFError, zlib.error, gzip.BadGzipFile) as error:
        raise MalformedArchive(f"The compression is broken: {error}") from error


def read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read (lowercase name, value) pairs up to the next blank line.

    Names may repeat, and indented lines continue the previous value.
    """
    fields = []
    while line := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip().lower(), value.strip()))
    return fields


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into (start line and headers, body)."""
    head, _, body = block.partition(_LINE_END * 2)
    return head.decode("latin-1"), body
