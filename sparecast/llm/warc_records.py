"""The WARC 1.1 record format (ISO 28500): a version line, named fields, a block of declared length and two CRLFs."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a null URL, since every response record requires a target URI.
_UNKNOWN_TARGET_URI = "about:unknown"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_DOUBLE_CRLF = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 64 << 20


class DamagedArchive(ValueError):
    """Raised when a WARC file is malformed or truncated."""


class Capture(NamedTuple):
    """The id and URL of the page captured by a record."""

    page_id: int | None
    url: str | None

    def target(self) -> str:
        """Return the target URI, percent-encoding any characters that are not valid in a URI."""
        return (
            _UNKNOWN_TARGET_URI
            if self.url is None
            else quote(self.url, safe=_URI_SAFE_CHARS)
        )

    def record_id(self, digest: str) -> str:
        """Return a deterministic record id, so a revisit can reference a response written by another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {digest} {self.target()}').urn}>"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    page: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Serialize a response record or, if `original` is given, a revisit record with HTTP headers but no payload."""
    digest = payload_digest(payload)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b%b" % (header.encode(), block, _DOUBLE_CRLF)


def read_header(stream: BinaryIO) -> bytes | None:
    """Read the next record's header, including the trailing blank line. Return None at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise DamagedArchive(f"a record begins with {line[:20]!r}")
    header = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            raise DamagedArchive("a header does not end")
        header += line
    return bytes(header)


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}


def read_body_chunks(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield a record's content block in chunks of bounded size, followed by the record terminator."""
    remaining = _parse_int(fields.get("content-length"))
    if remaining is None or remaining < 0:
        raise DamagedArchive("a record does not state its length")
    while remaining:
        if not (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
            raise DamagedArchive("a block is cut short")
        remaining -= len(chunk)
        yield chunk
    yield _DOUBLE_CRLF


def parse_record(record: bytes) -> dict[str, object]:
    """Parse a record into columns. Payload size and digest are computed, or read from the headers for a revisit."""
    header, block = _split_header(record)
    fields = parse_fields(header)
    payload = block[: int(fields["content-length"])]
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, payload = _split_header(payload)
    if fields.get("warc-type") == "revisit":
        size = _parse_int(parse_fields(http_header).get("content-length"))
        payload = None
        digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    target_uri = fields.get("warc-target-uri")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": None if target_uri == _UNKNOWN_TARGET_URI else target_uri,
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _split_header(message: bytes) -> tuple[bytes, bytes]:
    ends = [
        pos + len(separator)
        for separator in (b"\n\r\n", b"\n\n")
        if (pos := message.find(separator)) >= 0
    ]
    header_end = min(ends, default=len(message))
    return message[:header_end], message[header_end:]


def _parse_int(text: str | None) -> int | None:
    return (
        int(text)
        if text and text.isascii() and text.removeprefix("-").isdigit()
        else None
    )
