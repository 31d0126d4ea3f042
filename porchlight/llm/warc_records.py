"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records."""

import gzip
import hashlib
import io
import re
from base64 import b32encode
from collections.abc import Iterator
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"
# The standard profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The standard requires a target URI for every capture; this is used when the URL is missing.
PLACEHOLDER_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(first_capture_key: int | str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts an archive."""
    fields = {"WARC-Date": date, "Content-Type": "application/warc-fields"}
    block = b"software: porchlight\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_record(
        "warcinfo", _make_record_id(first_capture_key, "warcinfo", date), fields, block
    )


def capture_record(page: dict, date: str) -> bytes:
    """Build a page's response record or, if it has an ``original``, a revisit with HTTP headers but no payload."""
    original = page["original"]
    digest = (
        b32encode(original["sha1"]).decode()
        if original
        else payload_digest(page["payload"])
    )
    fields = {
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    record_id = _make_record_id(page["page_id"], digest, date)
    if not original:
        return _build_gzip_record(
            RESPONSE,
            record_id,
            fields,
            _HTTP_HEADER_TEMPLATE % len(page["payload"]) + page["payload"],
        )
    fields |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(original["page_id"], digest, date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return _build_gzip_record(
        REVISIT, record_id, fields, _HTTP_HEADER_TEMPLATE % original["size"]
    )


def rewritten_record(capture: dict) -> bytes:
    """Rewrite a capture from another archive with new WARC headers, as a revisit if it has an ``original``.

    The date, target URI and HTTP headers are preserved. A revisit whose response was not found keeps its reference.
    """
    original = capture["original"]
    digest = capture["payload_digest"]
    fields = {
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _encode_target_uri(capture["url"]),
        "WARC-Payload-Digest": digest and f"sha1:{digest}",
        "WARC-Page-ID": capture["page_id"],
        "Content-Type": capture["content_type"],
        "WARC-Profile": capture["profile"],
        "WARC-Refers-To": capture["original_id"],
        "WARC-Truncated": capture["truncated"],
    }
    if original:
        fields |= {
            "WARC-Payload-Digest": f"sha1:{original['payload_digest']}",
            "WARC-Profile": capture["profile"] or IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original["place"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
    record_type, payload = (
        (REVISIT, b"")
        if original
        else (capture["record_type"], capture["payload"] or b"")
    )
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    return _build_gzip_record(
        record_type,
        _make_record_id(capture["place"]),
        non_null_fields,
        capture["http_head"] + payload,
    )


def _make_record_id(*parts: object) -> str:
    """Return a deterministic record id, so that tasks agree on it without coordination and retries reproduce it."""
    return f"<{uuid5(NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, punctuation) if url else PLACEHOLDER_URL


def _build_gzip_record(
    record_type: str, record_id: str, fields: dict, block: bytes
) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek directly to it."""
    header_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **fields,
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in header_fields.items())]
    )
    return gzip.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compresslevel=6,
        mtime=0,
    )


def iter_captures(archive: bytes) -> Iterator[dict]:
    """Yield the responses and revisits of a plain or gzipped archive, validating payloads against any declared SHA-1."""
    for fields, block in _iter_records(archive):
        if (record_type := fields.get("warc-type")) not in (RESPONSE, REVISIT):
            continue
        declared_digest = _parse_declared_sha1(fields)
        http_head = block
        payload = None
        if record_type == RESPONSE:
            offset = (
                _find_payload_offset(block)
                if fields.get("content-type", "").startswith("application/http")
                else 0
            )
            http_head = block[:offset]
            payload = block[offset:]
        digest = declared_digest if payload is None else payload_digest(payload)
        if declared_digest and digest != declared_digest:
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} does not match its digest"
            )
        yield {
            "page_id": (
                int(fields["warc-page-id"]) if "warc-page-id" in fields else None
            ),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "record_id": fields.get("warc-record-id"),
            "record_type": record_type,
            "original_id": fields.get("warc-refers-to"),
            "payload_digest": digest,
            "payload_bytes": None if payload is None else len(payload),
            "payload": payload,
            "http_head": http_head,
            "content_type": fields.get("content-type"),
            "profile": fields.get("warc-profile"),
            "truncated": fields.get("warc-truncated"),
        }


def _parse_declared_sha1(fields: dict[str, str]) -> str | None:
    """Return the declared payload digest in base32, or None if it is not a SHA-1. Some writers use hexadecimal."""
    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    if algorithm not in ("SHA1", "SHA-1"):
        return None
    return b32encode(bytes.fromhex(digest)).decode() if len(digest) == 40 else digest


def _find_payload_offset(message: bytes) -> int:
    """Return the offset of an HTTP message's payload. Some servers end lines with a bare line feed."""
    blank_line = _HEADER_END_PATTERN.search(message)
    return blank_line.end() if blank_line else len(message)


def _iter_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lowercase name, and its block, which is read by length and may hold any bytes."""
    stream = (
        gzip.open(io.BytesIO(archive))
        if archive.startswith(b"\x1f\x8b")
        else io.BytesIO(archive)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        lines = iter(lambda: stream.readline().decode().strip(), "")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block
