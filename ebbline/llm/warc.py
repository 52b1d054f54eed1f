"""Write web pages to WARC archives, and read archives in parallel by byte range.

Each record is a separate gzip member. Archives have no index, so each task scans its range for the gzip magic number,
validates a candidate by decompressing it and parsing its WARC header, and reads the records that start in the range.
"""

import re
import string
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract,
    sequence,
    sha2,
    substr,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.operators.joins import salted_join, sparse_join
from ebbline.sources.files import Folder
from ebbline.sources.scratch import materialize

RANGE_BYTES = 32 * 1024**2

# Smaller payloads are not deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100

SUFFIX = ".warc.gz"

RECORD_SCHEMA = """
    file STRING, offset BIGINT, record_type STRING, record_id STRING, target_uri STRING, date STRING,
    refers_to STRING, payload_digest STRING, payload_bytes BIGINT, payload BINARY"""

# Maps output columns to their source WARC headers.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_EMPTY_MEMBER = _GZIP_MAGIC + bytes(6) + b"\xff\x03" + bytes(9)
_BLANK_LINE = b"\r\n\r\n"
_LONGEST_STORED_BLOCK = 65_535
_READ_BYTES = 1024**2
_DECOMPRESS_CHUNK_BYTES = 8 * 1024
_MAX_TASKS = 100_000
_BATCH_BYTES = 8 * 1024**2


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    crawled_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to archives in a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a response and
    the others as revisits of it. Null html becomes an empty payload, and a null or empty URL becomes `about:blank`.
    Duplicate rows produce duplicate records, and a row with a null id is always written as a response.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    dedup_candidates = pages.where(
        col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    digests = materialize(dedup_candidates.select("page_id", "digest"))
    digest_counts = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = salted_join(
        digests,
        materialize(digest_counts.where(col("copies") > 1)),
        "digest",
        size="copies",
    )
    revisits = materialize(
        duplicates.where(col("page_id") != col("original")).drop("copies").distinct()
    )

    date = (
        (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = sparse_join(pages, revisits, ["page_id", "digest"], "left")
    members = records.mapInArrow(partial(_compress_pages, date), "member BINARY")
    # Spark's text writer provides the commit protocol, supports every Hadoop file system, and writes bytes unchanged.
    # It requires a line separator, so strip each member's trailing zero byte and write it back as the separator.
    lines = members.select(
        substr("member", lit(1), F.length("member") - 1).cast("string")
    )
    lines.write.text(folder, compression="none", lineSep="\0")
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.names("part-*.txt"):
        output_folder.rename(name, name.removesuffix(".txt") + SUFFIX)


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the archives in a folder by byte range, returning exactly one RECORD_SCHEMA row per record.

    `payload` is the body after any HTTP headers. For a revisit it is null, and `payload_bytes` comes from the HTTP
    Content-Length header. A corrupt region produces one row of type `damaged`, and reading resumes after it.
    Tasks open the files with PyArrow, so the folder may be on a shared disk, HDFS, S3, GCS or Azure.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    start_offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = (
        files.where("length > 0")
        .select("_metadata.file_path", explode(start_offsets))
        .toDF("file", "start")
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    repartitioned = ranges.repartitionByRange(
        min(max(ranges.count(), 1), _MAX_TASKS), "file", "start"
    )
    return repartitioned.mapInArrow(
        partial(_read_ranges, range_bytes, to_arrow_schema(schema)), schema
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by `write_archives`; return null for any other id."""
    return regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


class GzipMember(NamedTuple):
    """A gzip member containing a WARC record, or a corrupt region if `headers` is empty."""

    start: int
    end: int
    headers: Mapping[str, str]
    block: bytes


class ArchiveReader:
    """A buffered archive reader whose memory use is bounded by the largest record."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window, self._window_start = b"", 0

    def members(self, start: int, stop: int) -> Iterator[GzipMember]:
        """Yield members from the first confirmed record boundary in the range up to the first one after the range."""
        offset = (
            0
            if start == 0
            else next(filter(self._is_sure, self._candidates(start, stop)), self._size)
        )
        while offset < self._size and (offset < stop or not self._is_sure(offset)):
            member = self._decode(offset)
            if member is None:
                resume_offset = next(
                    filter(self._decode, self._candidates(offset + 1, self._size)),
                    self._size,
                )
                member = GzipMember(offset, resume_offset, {}, b"")
            yield member
            offset = member.end

    def _is_sure(self, start: int) -> bool:
        """Check that consecutive valid records run from `start` to EOF, or for longer than any stored deflate block.

        A payload that is itself an archive is incompressible, so its members appear verbatim in the enclosing member.
        These false positives cannot span more than one stored block.
        """
        offset = start
        while offset < self._size and offset - start <= _LONGEST_STORED_BLOCK:
            if (member := self._decode(offset)) is None:
                return False
            offset = member.end
        return True

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for offset in range(start, min(stop, self._size), _READ_BYTES):
            data = self._read(
                offset, min(_READ_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def _decode(self, start: int) -> GzipMember | None:
        """Return the member at `start` if it decompresses, passes its checksum and contains a complete WARC record."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        offset = start
        record = bytearray()
        while not decompressor.eof:
            data = self._read(offset, _DECOMPRESS_CHUNK_BYTES)
            try:
                record += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not b"WARC/".startswith(record[:5]):
                return None
            offset += len(data)
        headers, body = _split_headers(bytes(record))
        length = _parse_unsigned_int(headers.get("content-length"))
        if length is None or length > len(body) or body[length:].strip():
            return None
        end = offset - len(decompressor.unused_data)
        if self._read(end, len(_EMPTY_MEMBER)) == _EMPTY_MEMBER:
            end += len(_EMPTY_MEMBER)
        return GzipMember(start, end, headers, body[:length])

    def _read(self, start: int, size: int) -> bytes:
        size = min(size, self._size - start)
        if not 0 <= start - self._window_start <= len(self._window) - size:
            self._window, self._window_start = (
                self._file.read_at(max(size, _READ_BYTES), start),
                start,
            )
        return self._window[
            start - self._window_start : start - self._window_start + size
        ]


def _read_ranges(
    range_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            filesystem, path = FileSystem.from_uri(uri)
            rows, buffered_bytes = [], 0
            with filesystem.open_input_file(path) as file:
                for member in ArchiveReader(file).members(start, start + range_bytes):
                    rows.append(
                        {"file": uri, "offset": member.start, **_columns(member)}
                    )
                    buffered_bytes += len(member.block) + member.end - member.start
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def _columns(member: GzipMember) -> dict:
    if not member.headers:
        return {"record_type": "damaged"}
    columns = {
        column: member.headers.get(header) for column, header in _HEADER_COLUMNS.items()
    }
    is_http = member.headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers(member.block) if is_http else ({}, member.block)
    )
    if columns["record_type"] == "revisit":
        return columns | {
            "payload_bytes": _parse_unsigned_int(http_headers.get("content-length"))
        }
    return columns | {"payload_bytes": len(payload), "payload": payload}


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lower-cased name, and its body. The start line is skipped."""
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_unsigned_int(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() and len(text) < 19 else None


def _compress_pages(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [_compress(_build_record(date, **page)) for page in batch.to_pylist()]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_message(
        "HTTP/1.1 200 OK", http_headers, payload if original is None else b""
    )
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original}>",
    }
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": (
            f"<urn:sha256:{digest}>" if page_id is None else f"<urn:page:{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **({} if original is None else revisit_headers),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_message("WARC/1.1", headers, block) + _BLANK_LINE


def _build_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def _compress(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    A member ends with the most significant byte of its uncompressed length, so records of 16 MiB or more are followed
    by an empty member.
    """
    member = zlib.compress(record, level=3, wbits=_GZIP_FORMAT)
    return member if member[-1] == 0 else member + _EMPTY_MEMBER
