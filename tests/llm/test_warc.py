"""Test WARC framing, digests, corruption handling and round trips. All records and corruption are synthetic."""

import gzip
import hashlib
import io
import random
from base64 import b32encode
from datetime import UTC, datetime

import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.llm import warc_format
from outskirts.llm.warc import read_archives, write_archives
from outskirts.llm.warc_format import encode_record, read_records
from tests.support import to_sorted_tuples


def make_warc_member(payload: bytes, page_id: int = 1) -> bytes:
    page = {
        "page_id": page_id,
        "url": "http://example.org/",
        "refers_to": None,
        "payload": payload,
    }
    page |= {"payload_bytes": len(payload), "sha1": hashlib.sha1(payload).digest()}
    return encode_record(page, "2025-01-01T00:00:00Z", 6)


def read_payloads(archive: bytes) -> list:
    return [
        record.get("payload", record.get("error"))
        for record in read_records(io.BytesIO(archive))
    ]


@pytest.mark.parametrize("buffer", [1, 7, 1 << 15])
def test_reads_gzip_members_across_buffer_boundaries(monkeypatch, buffer):
    monkeypatch.setattr(warc_format, "READ_BYTES", buffer)
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        random.Random(0).randbytes(70_000),
        make_warc_member(b"inner"),
    ]
    members = [make_warc_member(payload) for payload in payloads]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record["payload"] for record in records] == payloads
    assert [record["offset"] for record in records] == [
        sum(map(len, members[:n])) for n in range(4)
    ]


@pytest.mark.parametrize(
    ("alter", "error"),
    [
        (
            lambda record: record.replace(b"hello", b"jello"),
            "warc-block-digest does not match",
        ),
        (
            lambda record: record.replace(b"hello", b"jello").replace(
                b"WARC-Block", b"X"
            ),
            "payload-digest does not",
        ),
        (lambda record: record.replace(b"hello", b"hello!"), "does not end where"),
        (lambda record: record[:-1], "does not end where"),
        (lambda record: record * 2, "does not end where"),
        (
            lambda record: record.replace(b"Content-Length", b"Length", 1),
            "no WARC header",
        ),
        (lambda record: record.replace(b"sha1:", b"rot13:"), "unknown algorithm"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(alter, error):
    corrupt_member = gzip.compress(alter(gzip.decompress(make_warc_member(b"hello"))))
    error_message, next_payload = read_payloads(
        corrupt_member + make_warc_member(b"next")
    )
    assert error in error_message and next_payload == b"next"


@pytest.mark.parametrize(
    "damage", [b"no gzip", make_warc_member(b"cut short")[:-30], b"\x1f\x8b\x08" * 5]
)
def test_reading_resumes_after_corrupt_bytes(damage):
    before, error_message, after = read_payloads(
        make_warc_member(b"before") + damage + make_warc_member(b"after")
    )
    assert (before, after) == (
        b"before",
        b"after",
    ) and "broken gzip member" in error_message


def test_reports_truncated_file_and_oversized_member(monkeypatch):
    assert "ends inside" in read_payloads(make_warc_member(b"hello")[:-4])[0]
    monkeypatch.setattr(warc_format, "MAX_RECORD_BYTES", 1000)
    assert read_payloads(make_warc_member(bytes(5000)) + make_warc_member(b"next")) == [
        "broken gzip member: more than 1000 bytes",
        b"next",
    ]


def test_reads_third_party_records():
    digest = hashlib.sha256(b"a: b").hexdigest().encode()
    header = (
        b"WARC/1.0\r\nwarc-type:\r\n warcinfo\r\nWARC-Block-Digest: SHA-256:" + digest
    )
    (record,) = read_records(
        io.BytesIO(gzip.compress(header + b"\r\ncontent-length: 4\r\n\r\na: b\r\n\r\n"))
    )
    assert (record["record_type"], record["payload"], record["page_id"]) == (
        "warcinfo",
        b"a: b",
        None,
    )


@pytest.mark.parametrize(
    ("stated", "comparable"),
    [
        (f"sha1:{hashlib.sha1(b'page').hexdigest()}", True),
        (f"SHA-1:{b32encode(hashlib.sha1(b'page').digest()).decode().lower()}", True),
        (f"md5:{hashlib.md5(b'page').hexdigest()}", False),
        ("sha1:short", False),
    ],
)
def test_third_party_revisit_digest_matches_response_or_is_null(stated, comparable):
    header = f"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: {stated}\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    response, revisit = read_records(
        io.BytesIO(make_warc_member(b"page") + gzip.compress(header.encode()))
    )
    assert revisit["payload_digest"] == (
        response["payload_digest"] if comparable else None
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_edge_case_pages_round_trip_across_small_archives(spark, tmp_path):
    rows = [
        (1, "http://a/é b", "same", 0),
        (3, None, "same", 0),
        (3, None, "same", 0),
        (None, "u", "same", 0),
    ]
    rows += [(4, "u", None, 0), (5, "u", "", 0)]
    pages_df = create_literal_df(
        spark, "page_id long, url string, html string, payload int", rows
    )
    output_dir = f"{tmp_path}/a é"
    write_archives(
        pages_df.coalesce(1), output_dir, min_revisit_bytes=1, archive_bytes=1
    )
    records = read_archives(spark, output_dir).toArrow()
    assert to_sorted_tuples(
        records,
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
    ) == [
        (None, "u", "revisit", 3, None, 4),
        (1, "http://a/%C3%A9%20b", "revisit", 3, None, 4),
        *[(3, "about:blank", "response", None, b"same", 4)] * 2,
        (4, "u", "response", None, b"", 0),
        (5, "u", "response", None, b"", 0),
    ]
    assert len(set(to_sorted_tuples(records, "archive"))) == 6


def test_ignores_orphan_files_from_failed_tasks(spark, tmp_path):
    pages_df = create_literal_df(
        spark, "page_id long, url string, html string", [(1, "u", "kept")]
    )
    write_archives(
        pages_df, str(tmp_path), captured_at=datetime(2025, 1, 2, tzinfo=UTC)
    )
    (tmp_path / "pages-00009-000-0.warc.gz").write_bytes(
        make_warc_member(b"left behind")
    )
    assert to_sorted_tuples(read_archives(spark, str(tmp_path)), "payload", "date") == [
        (b"kept", "2025-01-02T00:00:00Z")
    ]


def test_corruption_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "a crawl.warc.gz").write_bytes(b"junk" + make_warc_member(b"good"))
    assert to_sorted_tuples(
        read_archives(spark, str(tmp_path), strict=False), "offset", "payload"
    ) == [(0, None), (4, b"good")]
    with pytest.raises(Exception, match="a crawl.warc.gz at byte 0"):
        read_archives(spark, str(tmp_path)).collect()
