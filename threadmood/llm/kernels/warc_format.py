"""Serialization and parsing of individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping

# Every record starts with this prefix, followed by the minor version digit.
VERSION_PREFIX = b"WARC/1."

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_FIELD = re.compile(r"^([^\s:]+):[ \t]*([^\r\n]*)", re.MULTILINE)


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def format_fields(fields: Mapping[str, object]) -> str:
    """Format fields as ``name: value`` lines, omitting those whose value is None."""
    return "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header = f"WARC/1.1\r\n{format_fields(headers)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, _BLANK_LINE])


def split_records(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and content block of each record in a stream, buffering one at a time.

    Blocks are delimited by Content-Length, so they may contain arbitrary bytes, including other
    records. Bytes between records are skipped, and a truncated record is yielded with whatever
    data is available.
    """
    chunks, buffer = iter(chunks), bytearray()

    def read_more() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    def read_until(pattern: bytes) -> int:
        while (position := buffer.find(pattern)) < 0:
            if not read_more():
                return len(buffer)
        return position

    while (start := read_until(VERSION_PREFIX)) < len(buffer):
        del buffer[:start]
        header = bytes(buffer[: read_until(_BLANK_LINE)])
        length_match = _CONTENT_LENGTH.search(header)
        start = len(header) + len(_BLANK_LINE)
        end = start + (int(length_match[1]) if length_match else 0)
        while len(buffer) < end and read_more():
            pass
        yield header, bytes(buffer[start:end])
        del buffer[:end]


def _parse_fields(lines: bytes) -> dict[str, str]:
    """Parse fields into a dict keyed by lowercase name, joining repeated fields with commas."""
    fields = {}
    for name, value in _FIELD.findall(lines.decode(errors="replace")):
        name = name.lower()
        fields[name] = (
            f"{fields[name]}, {value.rstrip()}" if name in fields else value.rstrip()
        )
    return fields


def parse_record(raw_header: bytes, block: bytes) -> dict:
    """Parse a record into a row. ``intact`` checks its length and, for responses, its SHA-1."""
    headers = _parse_fields(raw_header)
    record_type = headers.get("warc-type")
    content_type = headers.get("content-type", "")
    start_line, fields, payload = None, {}, block
    if content_type.startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        first_line, _, field_lines = http_header.partition(b"\r\n")
        start_line = first_line.decode(errors="replace")
        fields = _parse_fields(field_lines)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _parse_fields(block), b""
    sha1 = hashlib.sha1(payload).digest()
    expected_digest = headers.get("warc-payload-digest", "")
    should_verify = record_type == "response" and expected_digest.startswith("sha1:")
    digest_mismatch = should_verify and expected_digest not in (
        format_digest(sha1),
        f"sha1:{sha1.hex()}",
    )
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": re.findall("<[^>]*>", headers.get("warc-concurrent-to", "")),
        "refers_to": headers.get("warc-refers-to"),
        "start_line": start_line,
        "fields": list(fields.items()),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": sha1.hex(),
        "intact": headers.get("content-length") == str(len(block))
        and not digest_mismatch,
    }
