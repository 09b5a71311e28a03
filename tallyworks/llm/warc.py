"""Write pages to WARC archives and read archives back, tolerating corrupt data.

The reader validates each record's gzip member, version line, header, length and digest. On failure
it resumes at the next valid record and reports the skipped bytes as a corrupt range.
"""

from __future__ import annotations

import datetime
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import null_to_zero
from tallyworks.llm.common.files import creating, publish_new_folder, open_file
from tallyworks.llm.common.tasks import map_rows
from tallyworks.llm.methods.warc_records import (
    CorruptRange,
    Record,
    compute_labelled_digest,
    serialize_record,
    scan_records,
)
from tallyworks.operators.joins import join_lookup
from tallyworks.sources.scratch import Scratch, materialize

RESPONSE = "response"
REVISIT = "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")

_RECORD_COLUMNS = (
    "record_type",
    "record_id",
    "refers_to_id",
    "page_id",
    "url",
    "date",
    "payload",
)
_ENTRY_SCHEMA = """file string, offset long, length long, problem string, record_type string,
    record_id string, refers_to_id string, page_id string, url string, date string,
    payload binary"""


def write_archives(
    pages: DataFrame,
    path: str | os.PathLike,
    min_revisit_bytes: int = 1000,
    gzip_level: int | None = 1,
    captured_at: datetime.datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return the record count.

    ``path`` is a new directory with one archive per task, published once the write completes. Each
    record is a separate gzip member, or uncompressed if ``gzip_level`` is None.

    The payload is the full HTML in UTF-8, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` gets a response record, and lower
    ids get revisit records that refer to it. All other rows, including those with a null id, get
    response records. Duplicate rows each get a record. Null URLs are omitted, and spaces and control
    characters in URLs are percent-encoded.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content_key"),
    )
    capture_time = (captured_at or datetime.datetime.now()).astimezone(
        datetime.timezone.utc
    )
    date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")

    with Scratch() as scratch, publish_new_folder(pages.sparkSession, path) as folder:
        uri = folder.uri()
        suffix = ".warc" if gzip_level is None else ".warc.gz"

        def write_archive(captures: Iterator[tuple]) -> Iterator[tuple]:
            if first := next(captures, None):
                with creating(
                    uri, f"part-{TaskContext.get().partitionId():06d}{suffix}"
                ) as stream:
                    for record_count, capture in enumerate(chain([first], captures), 1):
                        stream.write(
                            serialize_record(
                                *_build_capture_record(date, *capture), gzip_level
                            )
                        )
                yield (record_count,)

        # Materialize the duplicate-payload lookup so its size is known. If it is small enough to
        # broadcast, the pages are not shuffled.
        originals = scratch.store(_find_original_pages(rows, min_revisit_bytes))
        captures = join_lookup(rows, originals, ["content_key"], "left")
        counts = map_rows(captures, write_archive, "written long")
        return counts.agg(null_to_zero(F.sum("written"))).first()[0]


def read_archives(
    spark: SparkSession, path: str | os.PathLike, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read an archive or a directory of archives into one row per valid record or corrupt range.

    ``file``, ``offset`` and ``length`` give the row's byte range. A corrupt range has ``problem``
    set and nulls in the remaining columns. A record has its ``record_type``, ``record_id``,
    ``refers_to_id``, ``page_id``, ``url`` and ``date`` where present, and its ``payload``: the
    content block without the HTTP header.

    Each task streams its files, holding one record in memory at a time. A record or gzip member
    larger than ``max_record_bytes`` is reported as corrupt. An empty file or directory yields no rows.
    """

    def scan_archives(files: Iterable[tuple]) -> Iterator[tuple]:
        for (uri,) in files:
            with open_file(uri) as file:
                for entry in scan_records(file, max_record_bytes):
                    yield uri, entry.offset, entry.length, *_entry_to_row(entry)

    files = (
        spark.read.format("binaryFile")
        .load(os.fspath(path))
        .select("_metadata.file_path")
    )
    entries = map_rows(files, scan_archives, _ENTRY_SCHEMA)
    return entries.withColumn("page_id", F.col("page_id").try_cast("long"))


def get_quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the corrupt ranges from the output of ``read_archives``."""
    return entries.filter(F.col("problem").isNotNull()).drop(*_RECORD_COLUMNS)


def build_capture_index(entries: DataFrame) -> DataFrame:
    """Return each response and revisit record with the size and SHA-1 of its resolved payload.

    A revisit inherits both from the referenced response, whose ``page_id`` is in ``refers_to``. If
    that response is missing, all three are null.
    """
    captures = materialize(
        entries.filter(F.col("record_type").isin(RESPONSE, REVISIT)).select(
            "page_id",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            "record_id",
            "refers_to_id",
        )
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = captures.filter(F.col("record_type") == RESPONSE)
    revisits = captures.filter(F.col("record_type") == REVISIT).drop(*payload_columns)
    lookup = responses.groupBy(F.col("record_id").alias("refers_to_id")).agg(
        F.max(F.struct(F.col("page_id").alias("refers_to"), *payload_columns)).alias(
            "response"
        )
    )
    resolved = join_lookup(revisits, lookup, ["refers_to_id"], "left").select(
        "*", "response.*"
    )
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.select("page_id", *payload_columns, "record_type", "refers_to")


def _find_original_pages(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the highest-id page for each shared payload of at least ``min_revisit_bytes``."""
    return (
        rows.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(
            F.max(F.struct("page_id", "url")).alias("last"),
            F.min("page_id").alias("first_id"),
        )
        .filter(F.col("first_id") < F.col("last.page_id"))
        .select("content_key", "last.*")
        .toDF("content_key", "original_id", "original_url")
    )


def _build_capture_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content_key: bytes,
    original_id: int | None,
    original_url: str | None,
) -> tuple[dict[str, object], bytes]:
    """Build the WARC header fields and content block for one page."""
    is_response = page_id is None or original_id in (None, page_id)
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    fields = {
        "WARC-Type": RESPONSE if is_response else REVISIT,
        "WARC-Record-ID": _make_record_id(page_id, url, content_key),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_response:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original_id, original_url, content_key),
        "WARC-Refers-To-Target-URI": _escape_url(original_url),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, http_header


def _make_record_id(page_id: int | None, url: str | None, content_key: bytes) -> str:
    """Return a deterministic record id that is stable across tasks and retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {content_key.hex()}').urn}>"


def _escape_url(url: str | None) -> str | None:
    return url and _UNSAFE_FIELD_CHARS.sub(lambda match: quote(match[0]), url)


def _entry_to_row(entry: Record | CorruptRange) -> tuple:
    """Return an entry's ``problem`` followed by its record column values."""
    if isinstance(entry, CorruptRange):
        return entry.problem, *[None] * len(_RECORD_COLUMNS)
    field_names = ("type", "record-id", "refers-to", "page-id", "target-uri", "date")
    is_http = (
        entry.fields.get("content-type", "").lower().startswith("application/http")
    )
    payload = entry.block.partition(b"\r\n\r\n")[2] if is_http else entry.block
    return None, *(entry.fields.get(f"warc-{name}") for name in field_names), payload
