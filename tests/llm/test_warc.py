"""Tests for WARC round trips and corruption recovery. All pages and corruption are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import warc
from tallyworks.llm.methods.warc_records import (
    CorruptRange,
    Record,
    serialize_record,
    scan_records,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows, make_df, rows

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"plain",
    b"",
    b"looks like a start: WARC/1.1\r\n\x1f\x8b\x08\r\n\r\n and is none",
    random.Random(3).randbytes(400),
    b"last",
]


def make_record(block, gzip_level=None):
    fields = {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{len(block)}>"}
    return serialize_record(fields, block, gzip_level)


def read(content, limit=1 << 30):
    return list(scan_records(pa.BufferReader(bytes(content)), limit))


def summarize_entries(entries):
    return [
        entry.block if isinstance(entry, Record) else entry.problem for entry in entries
    ]


@pytest.mark.parametrize("gzip_level", [None, 0, 6])
@settings(max_examples=400)
@given(share=st.floats(0, 1), lost=st.integers(0, 300), garbage=st.binary(max_size=20))
def test_recovers_all_records_outside_corrupt_range(gzip_level, share, lost, garbage):
    records = [make_record(block, gzip_level) for block in BLOCKS]
    content = bytearray(b"".join(records))
    offsets = [0, *accumulate(map(len, records))]
    corrupt_start = int(share * len(content))
    content[corrupt_start : corrupt_start + lost] = garbage

    entries = read(content)
    recovered = [entry.block for entry in entries if isinstance(entry, Record)]
    spans = zip(BLOCKS, offsets, offsets[1:])
    intact = {
        block
        for block, start, end in spans
        if end <= corrupt_start or start >= corrupt_start + lost
    }
    assert intact <= set(recovered) <= set(BLOCKS)
    end_offsets = [0, *(entry.offset + entry.length for entry in entries)]
    assert end_offsets == [*(entry.offset for entry in entries), len(content)]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"junk" * 10_000, "no version line"),
        (
            make_record(b"12345").replace(b"Length: 5", b"Length: 4"),
            "wrong content length",
        ),
        (
            make_record(b"12345").replace(b"Length: 5", b"Length: x"),
            "wrong content length",
        ),
        (
            make_record(b"12345").replace(b"Length: 5", b"Length: 99999"),
            "truncated block",
        ),
        (make_record(b"12345").replace(b"12345", b"12346"), "wrong block digest"),
        (make_record(b"12345")[:40], "malformed header"),
        (make_record(b"12345", 6)[:-8] + b"bad crc!", "corrupt gzip member"),
        (gzip.compress(b"no record"), "no version line"),
        (gzip.compress(b""), "empty gzip member"),
        (make_record(bytes(2000)), "record too large"),
        (make_record(bytes(2000), 6), "record too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_offset_length_and_reason(damaged, problem):
    before = make_record(b"before", 6)
    after = make_record(b"after")
    entries = read(before + damaged + after, limit=1000)
    assert summarize_entries(entries) == [b"before", problem, b"after"]
    assert entries[1] == CorruptRange(len(before), len(damaged), problem)


def test_reports_truncated_gzip_member():
    assert summarize_entries(
        read(make_record(b"a", 6) + make_record(b"b", 6)[:-9])
    ) == [b"a", "truncated gzip member"]


def test_ignores_record_embedded_in_corrupt_record():
    outer = make_record(b"see: " + make_record(b"quoted")).replace(b"see", b"sea")
    assert summarize_entries(read(outer + make_record(b"real"))) == [
        "wrong block digest",
        b"real",
    ]


def test_parses_format_variants_from_other_writers():
    digest = hashlib.sha256(b"abc").hexdigest().encode()
    third_party_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n  <urn:test:1>\r\n"
        b"WARC-Block-Digest: SHA256:"
        + digest
        + b"\r\ncontent-length:3\r\n\r\nabc\r\n\r\n"
    )
    first, second = read(gzip.compress(third_party_record * 2))
    assert first == second
    assert (first.block, first.fields["warc-record-id"]) == (b"abc", "<urn:test:1>")


def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path, any_size):
    duplicate_html = "é" * 500
    short_html = "s" * 999
    long_html = "\r\n\r\nWARC/1.1\r\n" * 200_000
    pages = [
        *(
            (page_id, f"http://a.example/{page_id}", duplicate_html)
            for page_id in range(40)
        ),
        *[
            (39, "http://a.example/39", duplicate_html),
            (7, None, duplicate_html),
            (None, "", duplicate_html),
        ],
        *[
            (50, None, short_html),
            (51, None, short_html),
            (52, None, None),
            (53, None, ""),
        ],
        (54, "http://a.example/x y\r\nWARC-Type: revisit", long_html),
    ]
    archive_dir = tmp_path / "with space"
    pages_df = with_clashing_columns(make_df(spark, PAGE_SCHEMA, pages))
    assert warc.write_archives(pages_df, archive_dir) == len(pages)

    def expected_index_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == duplicate_html and page_id not in (39, None)
        type_and_reference = ("revisit", 39) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    entries = warc.read_archives(spark, archive_dir)
    assert_rows(
        warc.build_capture_index(entries),
        *[expected_index_row(page[0], page[2]) for page in pages],
    )
    assert_rows(warc.get_quarantine_log(entries))
    escaped_url = "http://a.example/x%20y%0D%0AWARC-Type:%20revisit"
    assert_rows(
        entries.filter("page_id = 54").select("url", "payload"),
        (escaped_url, long_html.encode()),
    )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_corrupt_response_is_quarantined_and_revisit_is_unresolved(
    spark, tmp_path, gzip_level
):
    pages = [(2, None, "x" * 1000), (1, None, "x" * 1000), (3, None, "")]
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        make_df(spark, PAGE_SCHEMA, pages).coalesce(1),
        archive_dir,
        gzip_level=gzip_level,
    )
    [(length,)] = rows(
        warc.read_archives(spark, archive_dir).filter("offset = 0").select("length")
    )
    [archive] = archive_dir.iterdir()
    content = bytearray(archive.read_bytes())
    content[length - 6] ^= 1
    archive.write_bytes(content)

    entries = warc.read_archives(spark, archive_dir)
    assert_rows(
        warc.get_quarantine_log(entries).select("offset", "length"), (0, length)
    )
    index = warc.build_capture_index(entries).drop("payload_digest")
    assert_rows(index, (1, None, "revisit", None), (3, 0, "response", None))


def test_writes_empty_table_and_rejects_existing_directory(spark, tmp_path):
    assert (
        warc.write_archives(make_df(spark, PAGE_SCHEMA, []), tmp_path / "archives") == 0
    )
    assert_rows(
        warc.build_capture_index(warc.read_archives(spark, tmp_path / "archives"))
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(make_df(spark, PAGE_SCHEMA, []), tmp_path / "archives")
