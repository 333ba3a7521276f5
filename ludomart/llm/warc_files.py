"""Serialise and parse WARC files (ISO 28500) as chunk rows, with one chunk in memory at a time."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import Any

Chunk = dict[str, Any]

MAX_HEAD_BYTES = 1 << 20

_GZIP_MEMBER = 16 + zlib.MAX_WBITS
_RECORD_END = b"\r\n\r\n"


class BrokenArchiveError(ValueError):
    """A record is malformed, truncated, or does not match its declared length or digest."""


def serialise(chunks: Iterable[Chunk], gzip_level: int) -> Iterator[bytes]:
    """Serialise ordered chunks to compressed bytes, with one gzip member per record."""
    expected_chunk = None
    for chunk in chunks:
        record_id = chunk["record_id"]
        chunk_number = chunk["chunk_number"]
        if (record_id, chunk_number) != (expected_chunk or (record_id, 0)):
            raise BrokenArchiveError(
                f"chunk {chunk_number} of {record_id} is out of order"
            )
        if chunk_number == 0:
            headers = dict(chunk["headers"])
            compressor = zlib.compressobj(gzip_level, wbits=_GZIP_MEMBER)
            http_head = chunk["http_head"] or b""
            remaining_bytes = _content_length(headers) - len(http_head)
            yield compressor.compress(_encode_head(headers) + http_head)
        yield compressor.compress(chunk["data"])
        remaining_bytes = remaining_bytes - len(chunk["data"])
        expected_chunk = (record_id, chunk_number + 1)
        if chunk["is_last"]:
            if remaining_bytes:
                raise BrokenArchiveError(f"{record_id} does not have its stated length")
            expected_chunk = None
            yield compressor.compress(_RECORD_END) + compressor.flush()
    if expected_chunk:
        raise BrokenArchiveError(f"{expected_chunk[0]} lacks its last chunk")


def parse(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in an uncompressed stream."""
    while line := stream.readline(MAX_HEAD_BYTES):
        if line.startswith(b"WARC/"):
            yield from _record_chunks(stream, chunk_bytes)
        elif line.strip():
            raise BrokenArchiveError(f"a record starts with {line[:40]!r}")


def _record_chunks(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[Chunk]:
    headers = _parse_headers(_read_head(stream, MAX_HEAD_BYTES))
    record_id = _get_header(headers, "WARC-Record-ID")
    remaining_bytes = _content_length(headers)
    http_head = None
    if _get_header(headers, "Content-Type").lower().startswith("application/http"):
        http_head = _read_head(stream, min(remaining_bytes, MAX_HEAD_BYTES))
        remaining_bytes -= len(http_head)

    algorithm, expected_digest = _declared_digest(headers)
    hashers = {name: hashlib.new(name) for name in ("sha256", algorithm)}
    offsets = range(0, max(remaining_bytes, 1), chunk_bytes)
    for chunk_number, offset in enumerate(offsets):
        data = stream.read(read_size := min(chunk_bytes, remaining_bytes - offset))
        if len(data) < read_size:
            raise BrokenArchiveError(f"{record_id} is cut off")
        for hasher in hashers.values():
            hasher.update(data)
        if (
            offset == offsets[-1]
            and expected_digest
            and expected_digest not in _digest_encodings(hashers[algorithm].digest())
        ):
            raise BrokenArchiveError(f"{record_id} does not have its stated digest")
        yield {
            "record_id": record_id,
            "chunk_number": chunk_number,
            "is_last": offset == offsets[-1],
            "headers": headers,
            "http_head": http_head,
            "data": data,
            "bytes_so_far": offset + read_size,
            "digest_so_far": hashers["sha256"].hexdigest(),
        }


def _encode_head(headers: dict[str, str]) -> bytes:
    lines = ["WARC/1.1", *[f"{name}: {value}" for name, value in headers.items()]]
    if any("\r" in line or "\n" in line for line in lines):
        raise BrokenArchiveError(f"a header holds a line break: {lines}")
    return "\r\n".join(lines).encode() + _RECORD_END


def _read_head(stream: io.BufferedReader, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most `max_bytes`."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse headers, unfolding continuation lines and joining repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in (
        head.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").strip().splitlines()
    ):
        name, _, value = (
            part.strip() for part in line.decode(errors="replace").partition(":")
        )
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _get_header(headers: dict[str, str], name: str) -> str:
    if name in headers:
        return headers[name]
    return next(
        (value for key, value in headers.items() if key.lower() == name.lower()), ""
    )


def _content_length(headers: dict[str, str]) -> int:
    if not (length := _get_header(headers, "Content-Length")).isdecimal():
        raise BrokenArchiveError(f"a record has the length {length!r}")
    return int(length)


def _declared_digest(headers: dict[str, str]) -> tuple[str, str]:
    """Return the digest algorithm and expected value; an empty value skips verification.

    Revisit, truncated and segmented records are skipped because their digest describes a payload
    that they do not contain in full.
    """
    algorithm, _, value = (
        _get_header(headers, "WARC-Payload-Digest").lower().partition(":")
    )
    is_partial = _get_header(headers, "WARC-Truncated") or _get_header(
        headers, "WARC-Segment-Number"
    )
    has_full_payload = _get_header(headers, "WARC-Type") != "revisit" and not is_partial
    if has_full_payload and algorithm in ("md5", "sha1", "sha256", "sha512"):
        return algorithm, value.rstrip("=")
    return "sha256", ""


def _digest_encodings(digest: bytes) -> Iterator[str]:
    yield digest.hex()
    yield base64.b32encode(digest).decode().lower().rstrip("=")
