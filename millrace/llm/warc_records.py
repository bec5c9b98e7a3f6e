"""Serialize and parse WARC 1.1 records and their CDXJ index lines."""

import base64
import gzip
import json
import re
import uuid
import zlib
from datetime import datetime
from urllib.parse import quote

from millrace.llm.zip_directory import BadArchive

RESPONSE, REVISIT = "response", "revisit"

# Schema of a parsed record. page_id and refers_to are null in archives written by other tools.
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, date string, "
    "payload_digest string, refers_to long, refers_to_record string, payload binary"
)

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def format_record(page: dict, captured_at: datetime) -> bytes:
    """Serialize a page as one gzip member: a revisit if ``refers_to`` is set, else a response."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page["page_id"], page["sha1"]),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(page["sha1"]),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], page["sha1"])
        fields["Refers-To-Page-ID"] = page["refers_to"]
    return gzip.compress(
        _format_headers("WARC/1.1", fields) + block + _BLANK_LINE, 3, mtime=0
    )


def format_index_line(
    page: dict, captured_at: datetime, filename: str, offset: int, size: int
) -> str:
    url = _target_uri(page["url"])
    entry = {
        "url": url,
        "mime": "text/html" if page["refers_to"] is None else "warc/revisit",
        "status": 200,
        "digest": _format_digest(page["sha1"]),
        "length": size,
        "offset": offset,
        "filename": filename,
    }
    return f"{_surt_key(url)} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def parse_index_line(line: bytes) -> tuple[str | None, str, int, int]:
    """Parse a CDXJ index line into the record's URL, filename, offset and length."""
    entry = json.loads(line.split(b" ", 2)[-1])
    return (
        entry.get("url"),
        entry["filename"],
        int(entry["offset"]),
        int(entry["length"]),
    )


def parse_record(stored: bytes) -> dict:
    """Parse a record into ``RECORD_SCHEMA`` columns. An HTTP message's payload is its raw body."""
    record = (
        zlib.decompress(stored, zlib.MAX_WBITS | 16)
        if stored.startswith(_GZIP_MAGIC)
        else stored
    )
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    length = _parse_optional_int(fields.get("content-length"))
    if not version.startswith("WARC/") or length is None or length > len(body):
        raise BadArchive("an index line does not point to a whole WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "payload_digest": fields.get("warc-payload-digest"),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": (
            body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
        ),
    }


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((start_line, *lines)).encode() + _BLANK_LINE


def _record_id(page_id: int | None, sha1: str) -> str:
    """Build a deterministic ID, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{sha1}').urn}>"


def _target_uri(url: str | None) -> str:
    """Percent-encode characters that could break a header or an index line."""
    return quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def _format_digest(sha1: str) -> str:
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host labels reversed), the sort key of web archive indexes."""
    host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
