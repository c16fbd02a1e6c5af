"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

READ_BYTES = 1 << 15
# Maximum size that fits in one row. Also guards against decompression bombs.
MAX_RECORD_BYTES = (1 << 31) - 1024

_GZIP = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class CorruptRecordError(ValueError):
    """Raised when a record cannot be decompressed, has invalid framing, or fails digest verification."""


def _base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def encode_record(page: dict, date: str, level: int) -> bytes:
    """Encode `page_id, url, payload, payload_bytes, sha1, refers_to` as a gzip member; a revisit if `refers_to` is set."""
    page_id = page["page_id"]
    refers_to = page["refers_to"]
    digest = _base32(page["sha1"])
    block = _HTTP_HEADER % page["payload_bytes"]
    if refers_to is None:
        block += page["payload"]
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(page_id, digest),
        }
    else:
        fields = {
            "WARC-Type": "revisit",
            "WARC-Record-ID": _record_id(page_id, digest, page["url"]),
            "WARC-Profile": _SAME_PAYLOAD,
            "WARC-Refers-To": _record_id(refers_to, digest),
            "Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "Page-ID": page_id,
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP
    )


def iter_gzip_members(
    stream: BinaryIO,
) -> Iterator[tuple[int, bytes | CorruptRecordError]]:
    """Yield the offset and content of each gzip member, decompressing one buffer at a time.

    A corrupt byte range yields a single error, and reading resumes at the next valid member.
    """
    buffer, is_resyncing = b"", False
    while buffer := buffer or stream.read(READ_BYTES):
        offset = stream.tell() - len(buffer)
        try:
            content, buffer = _decompress_member(stream, buffer)
        except (zlib.error, CorruptRecordError) as error:
            if not is_resyncing:
                yield offset, CorruptRecordError(f"broken gzip member: {error}")
            buffer, is_resyncing = _seek_next_member(stream, offset + 1), True
        else:
            is_resyncing = False
            yield offset, content


def _decompress_member(stream: BinaryIO, buffer: bytes) -> tuple[bytes, bytes]:
    """Decompress one gzip member and return its content and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP)
    chunks = []
    remaining_bytes = MAX_RECORD_BYTES
    while True:
        chunks.append(decompressor.decompress(buffer, remaining_bytes + 1))
        remaining_bytes -= len(chunks[-1])
        if remaining_bytes < 0:
            raise CorruptRecordError(f"more than {MAX_RECORD_BYTES} bytes")
        if decompressor.eof:
            return b"".join(chunks), decompressor.unused_data
        if not (buffer := stream.read(READ_BYTES)):
            raise CorruptRecordError("the file ends inside it")


def _seek_next_member(stream: BinaryIO, position: int) -> bytes:
    """Scan from `position` and return the buffered bytes starting at the next gzip magic number, or empty bytes at EOF."""
    stream.seek(position)
    buffer = b""
    while chunk := stream.read(READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[magic_index:]
    return b""


def _parse_header_fields(head: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict keyed by lowercase name, unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n")[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _number(fields: dict[str, str], name: str) -> int | None:
    value = fields.get(name, "")
    return (
        int(value)
        if re.fullmatch("-?[0-9]{1,19}", value) and -(1 << 63) <= int(value) < 1 << 63
        else None
    )


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    """Verify `content` against the base32 or hex digest in header field `name`, if present."""
    if name in fields:
        algorithm, _, expected_digest = (
            fields[name].lower().replace("-", "").partition(":")
        )
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            raise CorruptRecordError(f"{name} has an unknown algorithm")
        digest = hashlib.new(algorithm, content).digest()
        if expected_digest.rstrip("=") not in (
            _base32(digest).lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptRecordError(f"{name} does not match")


def _normalize_sha1(labeled_digest: str) -> str | None:
    """Normalize a hex or base32 SHA-1 to base32. Return None for other digests, which could never match a response's."""
    match = re.fullmatch(
        "SHA-?1:(?:([0-9A-F]{40})|([A-Z2-7]{32}))", labeled_digest.upper()
    )
    return match and (match[2] or _base32(bytes.fromhex(match[1])))


def parse_record(content: bytes) -> dict:
    """Parse a decompressed record into column values, validating its framing and digests."""
    head, _, body = content.partition(_BLANK_LINE)
    fields = _parse_header_fields(head) if head.startswith(b"WARC/") else {}
    length = _number(fields, "content-length")
    if length is None or length < 0:
        raise CorruptRecordError("no WARC header with a Content-Length")
    if body[length:] != _BLANK_LINE:
        raise CorruptRecordError(
            "the record does not end where its Content-Length says"
        )
    payload, http_header = body[:length], b""
    _verify_digest(fields, "warc-block-digest", payload)
    if fields.get("content-type", "").startswith("application/http"):
        separator = re.search(rb"\r?\n\r?\n|\Z", payload)
        http_header = payload[: separator.start()]
        payload = payload[separator.end() :]

    if fields.get("warc-type") == "revisit":
        # The payload is stored elsewhere; a revisit only declares its length and digest.
        digest = _normalize_sha1(fields.get("warc-payload-digest", ""))
        payload = None
        size = _number(_parse_header_fields(http_header), "content-length")
    else:
        if "warc-truncated" not in fields:
            _verify_digest(fields, "warc-payload-digest", payload)
        digest = _base32(hashlib.sha1(payload).digest())
        size = len(payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _number(fields, "page-id"),
        "refers_to": _number(fields, "refers-to-page-id"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record of an archive with its `offset`. A corrupt record has only `offset` and `error`."""
    for offset, content in iter_gzip_members(stream):
        try:
            record = (
                {"error": str(content)}
                if isinstance(content, CorruptRecordError)
                else parse_record(content)
            )
        except CorruptRecordError as error:
            record = {"error": str(error)}
        yield record | {"offset": offset}
