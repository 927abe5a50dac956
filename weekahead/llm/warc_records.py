"""Serialize and parse WARC 1.1 (ISO 28500) records, with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

CHUNK_BYTES = 1 << 16
MAX_RECORD_BYTES = 1 << 30

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record and the byte offset of its gzip member. Header names are lowercase.

    ``problem`` describes the error, if any. An invalid record keeps the fields that could be parsed.
    """

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_as_hex(digest: str) -> str | None:
    """Convert a labelled base32 or base16 digest to unprefixed lowercase hex, or None if invalid."""
    algorithm, _, value = digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return bytes.fromhex(value).hex()
        return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    except ValueError:
        return None


def whole_number(text: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, returning None if it is invalid or out of range."""
    try:
        number = int(text or "")
    except ValueError:
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member.

    Adds the block's length and digest headers, and omits headers whose value is None.
    """
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_lines = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header_bytes = "\r\n".join(["WARC/1.1", *header_lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP
    )


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[WarcRecord]:
    """Yield the records of a seekable stream in order, holding only one in memory at a time.

    A member that fails to decompress is reported, and reading resumes at the next gzip header.
    """
    position, pending = 0, b""
    while pending := pending or stream.read(CHUNK_BYTES):
        offset = position
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        record_size = 0
        try:
            while not decompressor.eof and (
                pending := pending or stream.read(CHUNK_BYTES)
            ):
                chunk = decompressor.decompress(pending)
                record_size += len(chunk)
                if record_size <= max_record_bytes:
                    chunks.append(chunk)
                position += len(pending) - len(decompressor.unused_data)
                pending = decompressor.unused_data
            error = None if decompressor.eof else "cut off"
        except zlib.error:
            error = "bad gzip"
        if error:
            yield WarcRecord(offset, problem=error)
            position = _seek_next_member(stream, offset + 1)
            pending = b""
        elif record_size > max_record_bytes:
            yield WarcRecord(offset, problem="too large")
        else:
            yield _parse_record(offset, b"".join(chunks))


def _seek_next_member(stream: BinaryIO, position: int) -> int:
    """Seek to the first gzip header at or after ``position``, or to EOF, and return the offset."""
    stream.seek(position)
    window = b""
    while chunk := stream.read(CHUNK_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        position += len(chunk)
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            position += magic_index - len(window)
            stream.seek(position)
            break
    return position


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its parsed headers and its body, skipping the start line."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def _parse_record(offset: int, member: bytes) -> WarcRecord:
    if not member.startswith(b"WARC/1."):
        return WarcRecord(offset, problem="not a record")
    headers, body = _split_headers(member)
    content_length = whole_number(headers.get("content-length"))
    if (
        content_length is None
        or content_length < 0
        or body[content_length:] != _BLANK_LINE
    ):
        return WarcRecord(offset, headers, problem="bad length")
    block = body[:content_length]
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers(block) if is_http else ({}, block)
    if headers.get("warc-type") == "revisit":
        payload = None
    error = None
    if _has_digest_mismatch(headers.get("warc-block-digest"), block):
        error = "bad block digest"
    elif payload is not None and _has_digest_mismatch(
        headers.get("warc-payload-digest"), payload
    ):
        error = "bad payload digest"
    return WarcRecord(offset, headers, http_headers, payload, error)


def _has_digest_mismatch(expected_digest: str | None, content: bytes) -> bool:
    algorithm = (expected_digest or "").lower().partition(":")[0]
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    return digest_as_hex(expected_digest) != hashlib.new(algorithm, content).hexdigest()
