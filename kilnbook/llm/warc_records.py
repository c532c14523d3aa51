"""Serialise and parse individual WARC 1.1 records for HTTP responses, and format their CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import re
import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from urllib.parse import quote

# Standard WARC profile URI for revisit records whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
PLACEHOLDER_URL = "about:blank"

UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
HOST_AND_REST_PATTERN = re.compile(r"[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#]*)([^#]*)")
HEADER_FIELD_PATTERN = re.compile(r"\r\n([^:\s]+):[ \t]*([^\r]*(?:\r\n[ \t][^\r]*)*)")


@dataclass(frozen=True)
class Capture:
    """A page to archive. For a revisit, ``original`` holds the page ID and URL of the referenced response."""

    page_id: int | None
    url: str | None
    payload: bytes
    original: tuple[int | None, str | None] | None
    time: datetime

    @cached_property
    def digest(self) -> str:
        """The payload digest, prefixed with the algorithm name."""
        return f"sha1:{payload_digest(self.payload)}"

    def record(self) -> bytes:
        """Serialise the record as a standalone gzip member to allow random access."""
        date = f"{self.time:%Y-%m-%dT%H:%M:%SZ}"
        block = HTTP_HEADER_TEMPLATE.format(len(self.payload)).encode() + (
            b"" if self.original else self.payload
        )
        fields = {
            "WARC-Type": "revisit" if self.original else "response",
            "WARC-Record-ID": self._record_id(self.page_id, self.url),
            "WARC-Date": date,
            "WARC-Target-URI": _format_target_uri(self.url),
            "WARC-Payload-Digest": self.digest,
            "Page-ID": self.page_id,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        if self.original:
            fields |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(*self.original),
                "WARC-Refers-To-Target-URI": _format_target_uri(self.original[1]),
                "WARC-Refers-To-Date": date,
                "Refers-To-Page-ID": self.original[0],
            }
        header = "".join(
            f"\r\n{name}: {value}"
            for name, value in fields.items()
            if value is not None
        )
        return gzip.compress(
            b"WARC/1.1" + header.encode() + BLANK_LINE + block + BLANK_LINE,
            compresslevel=1,
            mtime=0,
        )

    def index_line(self, filename: str, offset: int, length: int) -> str:
        """Format the record's CDXJ line. The key reverses the host labels so that a site's URLs sort together."""
        url = _format_target_uri(self.url)
        match = HOST_AND_REST_PATTERN.match(url.lower())
        key = (
            f"{','.join(reversed(match[1].split('.')))}){match[2] or '/'}"
            if match
            else url
        )
        mime = "warc/revisit" if self.original else "text/html"
        location = {"filename": filename, "offset": offset, "length": length}
        fields = {
            "url": url,
            "mime": mime,
            "status": 200,
            "digest": self.digest,
            **location,
        }
        return f"{key} {self.time:%Y%m%d%H%M%S} {json.dumps(fields)}\n"

    def _record_id(self, page_id: int | None, url: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_format_target_uri(url)} {page_id} {self.digest} {self.time}').urn}>"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of the payload in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_record(data: bytes) -> dict:
    """Parse a single, optionally gzipped WARC record. Raise ValueError on a length or SHA-1 digest mismatch.

    A revisit record has no payload, so the size and digest it declares for the referenced payload are returned.
    """
    header, _, body = (
        gzip.decompress(data) if data.startswith(GZIP_MAGIC) else data
    ).partition(BLANK_LINE)
    fields = _parse_headers(header)
    length = int(fields.get("content-length", -1))
    if (
        not header.startswith(b"WARC/")
        or not 0 <= length <= len(body)
        or body[length:].strip(b"\r\n")
    ):
        raise ValueError("The bytes are not one whole WARC record")
    http_header, payload = b"", body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)

    declared_digest = _base32_sha1(fields.get("warc-payload-digest", ""))
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_optional_int(_parse_headers(http_header).get("content-length"))
        digest = declared_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
        if declared_digest not in (None, digest):
            raise ValueError(
                f"The payload of {fields.get('warc-record-id')} does not match its digest"
            )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_optional_int(fields.get("page-id")),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _format_target_uri(url: str | None) -> str:
    return (
        UNSAFE_HEADER_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)
        if url
        else PLACEHOLDER_URL
    )


def _parse_headers(header: bytes) -> dict[str, str]:
    matches = HEADER_FIELD_PATTERN.findall(header.decode(errors="replace"))
    return {
        name.lower(): value.replace("\r\n", "").strip(" \t") for name, value in matches
    }


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None


def _base32_sha1(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.upper().partition(":")
    if algorithm != "SHA1":
        return None
    return (
        base64.b32encode(bytes.fromhex(value)).decode() if len(value) == 40 else value
    )
