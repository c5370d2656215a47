"""Serialize and parse WARC 1.1 records and the HTTP messages they contain."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_READ_BUFFER_BYTES = 1 << 20


class CorruptRecordError(ValueError):
    """Raised for an unreadable record; the message is a status code such as `bad_chunking`."""


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record without its terminator. Headers with a None value are omitted."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return header_text.encode() + block


def compress_gzip_member(record: bytes) -> bytes:
    """Terminate `record` and compress it as a separate gzip member so readers can seek to it.

    The last byte is always zero. It is the most significant byte of the uncompressed size, so a
    record of 16 MiB or more is followed by an empty member.
    """
    member = zlib.compress(record + _RECORD_TERMINATOR, zlib.Z_BEST_SPEED, _GZIP_WBITS)
    return member + zlib.compress(b"", wbits=_GZIP_WBITS) if member[-1] else member


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, skipping chunk extensions and trailers."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if end > len(body) or not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[size_line.end() : end])
        position = line_end.end()
    raise CorruptRecordError("bad_chunking")


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = _HEADER_CONTINUATION.sub(" ", raw_headers.decode(errors="replace")).split(
        "\n"
    )
    pairs = (line.split(":", 1) for line in lines if ":" in line)
    return {name.strip().lower(): value.strip(" \t\r") for name, value in pairs}


def extract_http_payload(message: bytes) -> bytes:
    """Extract the body of an HTTP message and decode its transfer encodings."""
    raw_headers, *body = _BLANK_LINE.split(message, maxsplit=1)
    payload = body[0] if body else b""
    for coding in reversed(
        _parse_headers(raw_headers).get("transfer-encoding", "").lower().split(",")
    ):
        if coding.strip() == "chunked":
            payload = decode_chunked(payload)
        elif coding.strip() in ("gzip", "deflate"):
            try:
                payload = zlib.decompress(payload, zlib.MAX_WBITS | 32)
            except zlib.error as error:
                raise CorruptRecordError("bad_compression") from error
    return payload


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer; return None if it is missing or invalid."""
    if (
        text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
    ):
        return int(text)
    return None


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's headers (with lowercase names) and block (None if truncated).

    Any data between records is skipped up to the next version line.
    """
    while line := stream.readline(_READ_BUFFER_BYTES):
        if not line.startswith(b"WARC/"):
            continue
        header_lines = []
        while (line := stream.readline(_READ_BUFFER_BYTES)).strip(b"\r\n"):
            header_lines.append(line)
        headers = _parse_headers(b"".join(header_lines))
        remaining = parse_int64(headers.get("content-length"))
        parts = []
        while (
            remaining
            and remaining > 0
            and (part := stream.read(min(remaining, _READ_BUFFER_BYTES)))
        ):
            parts.append(part)
            remaining -= len(part)
        yield headers, b"".join(parts) if remaining == 0 else None
