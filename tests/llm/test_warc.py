"""Tests for writing and reading WARC archives, using synthetic pages and simulated corruption."""

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from ebbline.llm import jobs, warc
from ebbline.llm.inputs import SCHEMAS
from ebbline.sources.frames import create_small_df
from tests.llm.corpus import generate_text, add_clashing_columns
from tests.support import to_sorted_tuples


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    record = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )
    return gzip.compress(record, level)


def read_blocks_by_range(data: bytes, range_bytes: int) -> list[bytes | None]:
    members_by_range = (
        warc.ArchiveReader(pa.BufferReader(data)).members(offset, offset + range_bytes)
        for offset in range(0, len(data), range_bytes)
    )
    return [
        member.block if member.headers else None
        for members in members_by_range
        for member in members
    ]


@pytest.mark.parametrize("size", [1, 97, 5000, 10**6])
def test_reads_each_record_once_despite_magic_bytes_and_nested_archives(size):
    random_bytes = random.Random(0).randbytes
    nested_archive = make_gzip_member(b"inner") * 3
    blocks = [
        b"first",
        b"\x1f\x8b\x08" * 20,
        gzip.compress(b"not a record"),
        nested_archive,
        b"",
        random_bytes(70_000),
        nested_archive,
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, level=0) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [1, 97, 10**6])
def test_reports_corrupt_records_once_without_losing_valid_records(size):
    corrupt_member = bytearray(make_gzip_member(b"broken"))
    corrupt_member[30] ^= 0xFF
    data = (
        make_gzip_member(b"a")
        + make_gzip_member(b"b")
        + corrupt_member
        + make_gzip_member(b"c")
        + make_gzip_member(b"cut short")[:-5]
    )
    assert read_blocks_by_range(data, size) == [b"a", b"b", None, b"c", None]


def test_pages_round_trip_with_small_byte_ranges_and_standard_gzip(spark, tmp_path):
    rows = [
        (n, f"https://example.org/{n}", f"<p>{generate_text(n, 30)}\r\n\r\n</p>")
        for n in range(60)
    ]
    rows += [(60, "https://example.org/a b\r\nX: é", "x" * 2**24), (61, None, "")]
    archive_dir = tmp_path / "my archives"
    warc.write_archives(
        add_clashing_columns(create_small_df(spark, rows, SCHEMAS["pages"])).coalesce(
            2
        ),
        str(archive_dir),
    )
    records_df = warc.read_archives(spark, str(archive_dir), range_bytes=5000)
    normalized_urls = {
        60: "https://example.org/a%20b%0D%0AX:%20%C3%A9",
        61: "about:blank",
    }
    expected = [
        (page_id, normalized_urls.get(page_id, url), html.encode())
        for page_id, url, html in rows
    ]
    assert (
        to_sorted_tuples(
            records_df.select(warc.parse_page_id("record_id"), "target_uri", "payload")
        )
        == expected
    )
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n")
            for file in archive_dir.glob("*.warc.gz")
        )
        == 62
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, tmp_path, either_join
):
    large_payload, small_payload = "é" * 50, "x" * 99
    pages = [
        (3, large_payload, 2),
        (2, large_payload, None),
        (4, large_payload, 2),
        (4, large_payload, 2),
        (None, large_payload, None),
    ]
    pages += [
        (5, small_payload, None),
        (6, small_payload, None),
        (7, None, None),
        (8, "", None),
    ]
    rows = [(page_id, "https://example.org/", html) for page_id, html, _ in pages]
    create_small_df(spark, rows, SCHEMAS["pages"]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = [
        {
            "page_id": page_id,
            "payload_bytes": len((html or "").encode()),
            "payload_digest": hashlib.sha256((html or "").encode()).hexdigest(),
            "record_type": "revisit" if original_id else "response",
            "refers_to": original_id,
        }
        for page_id, html, original_id in pages
    ]
    assert to_sorted_tuples(
        jobs.archive_pages(spark, str(tmp_path))
    ) == to_sorted_tuples(expected)


def test_handles_empty_input(spark, tmp_path):
    warc.write_archives(
        create_small_df(spark, [], SCHEMAS["pages"]), f"{tmp_path}/archives"
    )
    assert warc.read_archives(spark, f"{tmp_path}/archives").isEmpty()
