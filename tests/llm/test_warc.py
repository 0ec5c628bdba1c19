import base64
import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime
from random import Random

import pytest

from coverbook.llm import queries
from coverbook.llm.warc import read_archives, write_archives
from coverbook.llm.warc_records import compress_record, read_records
from tests.llm.corpus import read_rows, with_conflicting_columns
from tests.support import create_df, in_order, records, collect_sorted_tuples

CAPTURED_AT = datetime(2025, 7, 1, tzinfo=UTC)
RECORD_LIKE_PAYLOAD = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
PAGES = [
    (1, "http://example.com/a", "<p>same</p>"),
    (5, "http://example.com/ü b\r\nPage-ID: 9", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (2, "http://example.com/none", None),
    (3, "http://example.com/empty", ""),
    (-4, "", RECORD_LIKE_PAYLOAD),
    (-4, "", RECORD_LIKE_PAYLOAD),
    (6, "http://example.com/long", Random(0).randbytes(500_000).hex()),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_gzip_members(archive: bytes) -> list[bytes]:
    """Decompress each gzip member. Members must be complete, with no extra bytes between them."""
    members = []
    while archive:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(archive))
        assert decompressor.eof
        archive = decompressor.unused_data
    return members


@pytest.mark.parametrize("streamed", [False, True])
def test_round_trip_with_revisits(spark, tmp_path, streamed):
    output_dir = tmp_path / "crawl one"
    write_archives(pages(spark, PAGES), str(output_dir), CAPTURED_AT)
    records_df = read_archives(spark, str(output_dir), streamed)
    revisits = {1: 5, None: 5, 2: 3}
    actual = collect_sorted_tuples(
        records_df,
        "page_id",
        "record_type",
        "refers_to",
        "payload_digest",
        "payload_bytes",
        "payload",
    )
    assert actual == in_order(
        (
            page_id,
            record_type,
            revisits.get(page_id),
            digest(html),
            len(payload),
            payload if record_type == "response" else b"",
        )
        for page_id, _, html in PAGES
        for record_type, payload in [
            ("revisit" if page_id in revisits else "response", (html or "").encode())
        ]
    )
    assert {row["fault"] for row in records(records_df)} == {None}
    assert collect_sorted_tuples(records_df.filter("page_id = 5"), "url") == [
        ("http://example.com/ü%20b%0D%0APage-ID:%209",)
    ]

    members = [
        member
        for path in output_dir.glob("part-*.warc.gz")
        for member in read_gzip_members(path.read_bytes())
    ]
    assert len(members) == len(PAGES) and all(
        member.startswith(b"WARC/1.1\r\n") for member in members
    )


def test_respects_min_revisit_size_and_archive_size_limit(spark, tmp_path):
    pages_df = pages(
        spark, [(n, "u", "tiny" if n < 20 else "x" * 1000) for n in range(40)]
    ).coalesce(1)
    write_archives(
        pages_df,
        str(tmp_path / "crawl"),
        CAPTURED_AT,
        min_revisit_bytes=5,
        archive_bytes=16_000,
    )
    records_df = read_archives(spark, str(tmp_path / "crawl"))
    assert collect_sorted_tuples(
        records_df.filter("record_type = 'response'"), "page_id"
    ) == [(n,) for n in (*range(20), 39)]
    assert records_df.select("archive").distinct().count() >= 4


def test_large_record_is_written_as_single_gzip_member(spark, tmp_path):
    pages_df = pages(
        spark, [(1, "u", "ab" * 2**23), (2, "u", "small"), (3, "u", "cd" * 2**23)]
    )
    write_archives(pages_df.coalesce(1), str(tmp_path / "crawl"), CAPTURED_AT)
    assert (
        sum(
            len(read_gzip_members(path.read_bytes()))
            for path in tmp_path.glob("crawl/part-*.warc.gz")
        )
        == 3
    )
    records_df = read_archives(spark, str(tmp_path / "crawl"))
    assert collect_sorted_tuples(records_df, "page_id", "payload_bytes", "fault") == [
        (1, 2**24, None),
        (2, 5, None),
        (3, 2**24, None),
    ]


def test_handles_empty_input(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "crawl"), CAPTURED_AT)
    assert collect_sorted_tuples(read_archives(spark, str(tmp_path / "crawl"))) == []


VALID_RECORD = compress_record(
    {"WARC-Type": "resource", "WARC-Payload-Digest": f"sha1:{digest('hello')}"},
    b"hello",
)


def mutate_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


# Deliberately corrupted records, as (expected fault, record bytes).
CORRUPT_RECORDS = [
    ("bad_gzip", VALID_RECORD[:-6] + b"\xff" + VALID_RECORD[-5:]),
    ("bad_gzip", b"not compressed \x1f\x8b\x08 at all" * 1000),
    ("bad_framing", mutate_record(b"Content-Length: 5", b"Content-Length: 4")),
    ("bad_framing", mutate_record(b"Content-Length: 5", b"Content-Length: 6")),
    (
        "bad_framing",
        mutate_record(b"Content-Length: 5", b"Content-Length: 99999999999"),
    ),
    ("bad_framing", mutate_record(b"WARC/1.1", b"HTTP/1.1")),
    ("bad_block_digest", mutate_record(b"hello", b"jello")),
    (
        "bad_payload_digest",
        mutate_record(b"Payload-Digest: sha1:V", b"Payload-Digest: sha1:W"),
    ),
    (
        None,
        mutate_record(
            digest("hello").encode(), hashlib.sha1(b"hello").hexdigest().encode()
        ),
    ),
]


@pytest.mark.parametrize(
    ("fault", "member"), CORRUPT_RECORDS, ids=range(len(CORRUPT_RECORDS))
)
def test_reader_reports_corrupt_record_and_continues(fault, member):
    parsed_records = list(
        read_records(io.BytesIO(VALID_RECORD + member + VALID_RECORD))
    )
    assert [record.fault for record in parsed_records] == [None, fault, None]
    assert [record.offset for record in parsed_records] == [
        0,
        len(VALID_RECORD),
        len(VALID_RECORD + member),
    ]
    assert parsed_records[2].payload == b"hello"


def test_detects_truncation_at_any_offset_in_record():
    for end in range(1, len(VALID_RECORD)):
        assert [
            record.fault
            for record in read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:end]))
        ] == [None, "truncated"]


def test_query_lists_every_page(spark, data):
    input_rows = read_rows(data["sf0.01"], "pages")
    expected = [
        (
            row["page_id"],
            len(row["html"].encode()),
            digest(row["html"]),
            "response",
            None,
        )
        for row in input_rows
    ]
    assert collect_sorted_tuples(
        queries.archived_pages(spark, data["sf0.01"])
    ) == in_order(expected)
