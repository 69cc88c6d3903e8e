"""Serialize and parse individual WARC 1.1 records and the HTTP responses they contain."""

import io
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_READ_BYTES = 1 << 20


class DamagedRecordError(ValueError):
    """Raised when a record's payload cannot be recovered. The message gives the reason."""


def record_id(name: str) -> str:
    """Derive a deterministic ID from ``name``, so a retried task writes the same records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def format_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    framed = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"".join([HTTP_HEAD, *framed, b"0\r\n\r\n"])


def extract_response_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping chunk sizes, chunk extensions and trailers."""
    header_end = _HEAD_END.search(message)
    if not header_end:
        raise DamagedRecordError("no HTTP header")
    offset, chunks = header_end.end(), []
    if not _CHUNKED.search(message, 0, offset):
        return message[offset:]
    while size_match := _CHUNK_SIZE.match(message, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if message[end : end + 2] != CRLF:
            break
        chunks.append(message[size_match.end() : end])
        offset = end + 2
    raise DamagedRecordError("broken chunk framing")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting header fields whose value is ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + 2 * CRLF


def format_segments(fields: dict, block: bytes, segment_bytes: int) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuation records if the block is too long."""
    if len(block) <= segment_bytes:
        yield format_record(fields, block)
        return
    yield format_record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        end = start + segment_bytes
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}/{number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield format_record(continuation, block[start:end])


def parse_int64(field: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, returning ``None`` if it is missing or invalid."""
    if (
        field
        and re.fullmatch(r"-?[0-9]{1,19}", field)
        and -(2**63) <= int(field) < 2**63
    ):
        return int(field)
    return None


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's fields, keyed by lowercase name, and its block (``None`` if truncated).

    Data between records is skipped, so parsing resumes after a corrupt record.
    """
    for line in stream:
        if not line.startswith(b"WARC/1."):
            continue
        fields, name = {}, ""
        while header_line := stream.readline().decode(errors="replace").rstrip():
            if header_line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {header_line.strip()}".strip()
            else:
                name, _, value = header_line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = parse_int64(fields.get("content-length"))
        block = io.BytesIO()
        while (remaining := (length or 0) - block.tell()) > 0:
            if not block.write(stream.read(min(remaining, _READ_BYTES))):
                break
        is_complete = block.tell() == length and stream.read(2) == CRLF
        yield fields, block.getvalue() if is_complete else None
