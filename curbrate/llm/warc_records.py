"""Encode and decode WARC 1.1 records, stored as one gzip member per record."""

import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from hashlib import sha1
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# Standard WARC profile for revisit records whose payload duplicates an earlier record's.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_READ_CHUNK_BYTES = 16_384


def encode_record(
    page: Mapping, payload: bytes | None, original: Mapping | None
) -> bytes:
    """Encode a gzipped response record with `payload`, or a revisit record of `original`.

    `page` and `original` have `page_id`, `url`, `captured_at`, `sha1` (hex) and `payload_bytes`.
    """
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    )
    block = http_header.encode() + (payload or b"")
    record_id, uri, date = _get_record_identifiers(page)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['sha1'])).decode()}",
    }
    if original:
        reference_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= zip(reference_fields, _get_record_identifiers(original))
        fields |= {
            "WARC-Refers-To-Page-ID": original["page_id"],
            "WARC-Profile": _REVISIT_PROFILE_URI,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    record = _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def decode_record(record: bytes) -> dict | None:
    """Parse the fields and payload of a response or revisit record; return None for other types.

    A response's size and digest are recomputed. Raises `ValueError` on a mismatch with the header.
    """
    header, _, body = record.partition(_BLANK_LINE)
    fields = _fields(header)
    block = body.removesuffix(_BLANK_LINE)
    if not header.startswith(b"WARC/") or _get_int_field(
        fields, "content-length"
    ) != len(block):
        raise ValueError("a gzip member doesn't hold exactly one WARC record")
    if (record_type := fields.get("warc-type")) not in ("response", "revisit"):
        return None
    http_header, _, payload = block.partition(_BLANK_LINE)
    declared_digest = (
        fields.get("warc-payload-digest", "").partition("sha1:")[2] or None
    )
    if record_type == "revisit":
        payload = None
        size = _get_int_field(_fields(http_header), "content-length")
        digest = declared_digest
    else:
        size = len(payload)
        digest = b32encode(sha1(payload).digest()).decode()
        if declared_digest not in (None, digest):
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} has another digest"
            )
    return {
        "page_id": _get_int_field(fields, "warc-page-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "record_type": record_type,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _get_int_field(fields, "warc-refers-to-page-id"),
        "payload": payload,
    }


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the byte offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_CHUNK_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _get_record_identifiers(page: Mapping) -> tuple[str, str, str]:
    """Return a capture's record ID, header-safe percent-encoded URI and WARC date."""
    uri = quote(page["url"] or "about:blank", safe=punctuation)
    captured_at = page["captured_at"] or datetime(1970, 1, 1)
    if captured_at.tzinfo:
        captured_at = captured_at.astimezone(UTC).replace(tzinfo=None)
    date = f"{captured_at.isoformat(timespec='seconds')}Z"
    record_key = f"{uri} {date} {page['page_id']} {page['sha1']}"
    return f"<{uuid5(NAMESPACE_URL, record_key).urn}>", uri, date


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _get_int_field(fields: Mapping[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None
