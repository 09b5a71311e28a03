"""Serialize and parse WARC records (ISO 28500), recovering valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_VERSION_BYTES = len(_VERSION_LINES[0])
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_HEADER_END_PATTERN = re.compile(_BLANK_LINE)
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# The value of zlib's ``wbits`` that selects the gzip container.
_GZIP_WBITS = 31

_BUFFER_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated record and its byte range in the file.

    Header names in ``fields`` are lowercased.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A skipped byte range, with the first validation error found in it."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """A record failed validation. ``length`` is the number of corrupt bytes to skip, if known."""

    def __init__(self, reason: str, length: int = 1) -> None:
        super().__init__(reason)
        self.problem, self.length = reason, length


def compute_labelled_digest(content: bytes) -> str:
    """Return the SHA-1 of ``content`` in the WARC digest format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, uncompressed or as its own gzip member, omitting fields that are None."""
    headers = {
        **fields,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = (
        _VERSION_LINES[-1]
        + "\r\n".join(lines).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )
    if gzip_level is None:
        return record
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def scan_records(
    file: pa.NativeFile, max_record_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges in a file of plain records or gzip members.

    After a validation error, the reader resynchronizes at the next gzip header or version line
    that starts a valid record. Every byte of the file belongs to a record or a corrupt range.
    """
    return _BufferedRecordReader(file, max_record_bytes, members=True).entries()


class _BufferedRecordReader:
    """Reads a file through a buffer, so that only the current record is fully held in memory."""

    def __init__(
        self, file: pa.NativeFile, max_record_bytes: int, members: bool
    ) -> None:
        self._file, self._size = file, file.size()
        self._limit = max_record_bytes
        self._members = members
        self._buffer, self._buffer_offset = b"", 0

    def entries(self) -> Iterator[Record | CorruptRange]:
        offset, corrupt_range = 0, None
        while offset < self._size:
            try:
                is_gzip = (
                    self._members
                    and self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
                )
                entries = self._member(offset) if is_gzip else [self._record(offset)]
            except _CorruptRecordError as error:
                corrupt_range = corrupt_range or CorruptRange(offset, 0, error.problem)
                offset = self._search(_RECORD_START_PATTERN, offset + error.length)
                continue
            if corrupt_range:
                yield corrupt_range._replace(length=offset - corrupt_range.offset)
            yield from entries
            offset = offset + entries[0].length
            corrupt_range = None
        if corrupt_range:
            yield corrupt_range._replace(length=self._size - corrupt_range.offset)

    def _member(self, offset: int) -> list[Record | CorruptRange]:
        """Read a gzip member's entries (usually one record), each with the member's byte range."""
        decompressor, content, end = (
            zlib.decompressobj(_GZIP_WBITS),
            bytearray(),
            offset,
        )
        while not decompressor.eof:
            chunk = self._read(end, _CHUNK_BYTES)
            if not chunk:
                raise _CorruptRecordError("truncated gzip member")
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                raise _CorruptRecordError("corrupt gzip member") from None
            if len(content) > self._limit:
                raise _CorruptRecordError("record too large")
            end += len(chunk) - len(decompressor.unused_data)

        entries = list(
            _BufferedRecordReader(
                pa.BufferReader(content), self._limit, members=False
            ).entries()
        )
        if not any(isinstance(entry, Record) for entry in entries):
            raise _CorruptRecordError(
                entries[0].problem if entries else "empty gzip member", end - offset
            )
        return [entry._replace(offset=offset, length=end - offset) for entry in entries]

    def _record(self, offset: int) -> Record:
        record = self._framed(offset)
        if _digest_matches(record.fields.get("warc-block-digest", ""), record.block):
            return record
        # An apparent record nested in a corrupt one is just payload. But if bytes were lost, the
        # declared length may happen to reach the end of a real record, which must not be skipped.
        end = offset + record.length
        while (offset := self._search(_RECORD_START_PATTERN, offset + 1)) < end:
            with suppress(_CorruptRecordError):
                if offset + self._framed(offset).length >= end:
                    break
        raise _CorruptRecordError(
            "wrong block digest", 1 if offset < end else record.length
        )

    def _framed(self, offset: int) -> Record:
        """Parse the record at ``offset``, validating its header and framing but not its digest."""
        if self._read(offset, _VERSION_BYTES) not in _VERSION_LINES:
            raise _CorruptRecordError("no version line")
        header_end = self._search(_HEADER_END_PATTERN, offset)
        if header_end == self._size or header_end - offset > self._limit:
            raise _CorruptRecordError("truncated header")
        fields = _parse_fields(self._read(offset, header_end - offset))

        block_start = header_end + len(_BLANK_LINE)
        block_bytes = int(fields["content-length"])
        length = block_start + block_bytes + len(_BLANK_LINE) - offset
        if offset + length > self._size:
            raise _CorruptRecordError("truncated block")
        if length > self._limit:
            raise _CorruptRecordError("record too large")
        block = self._read(block_start, block_bytes)
        if self._read(block_start + block_bytes, len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError("wrong content length")
        return Record(offset, length, fields, block)

    def _search(self, pattern: re.Pattern, offset: int) -> int:
        """Return the offset of the next match, or the file size if there is none."""
        for start in range(offset, self._size, _CHUNK_BYTES):
            match = pattern.search(self._read(start, _CHUNK_BYTES + _VERSION_BYTES))
            if match and match.start() < _CHUNK_BYTES:
                return start + match.start()
        return self._size

    def _read(self, offset: int, size: int) -> bytes:
        start = offset - self._buffer_offset
        size = min(size, self._size - offset)
        if size and not 0 <= start <= len(self._buffer) - size:
            read_size = min(max(size, _BUFFER_BYTES), self._size - offset)
            self._buffer, self._buffer_offset, start = (
                self._file.read_at(read_size, offset),
                offset,
                0,
            )
        return self._buffer[start : start + size]


def _parse_fields(header: bytes) -> dict[str, str]:
    _, *lines = _FOLDED_LINE_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )
    split_lines = [line.partition(":") for line in lines]
    names = [name.lower() for name, colon, _ in split_lines if colon]
    fields = dict(zip(names, (value.strip(" \t") for _, _, value in split_lines)))
    # A truncated header that runs into the next record's header has duplicates of these fields.
    has_required_once = all(
        names.count(name) == 1
        for name in ("warc-type", "warc-record-id", "content-length")
    )
    if len(names) < len(lines) or not has_required_once:
        raise _CorruptRecordError("malformed header")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong content length")
    return fields


def _digest_matches(labelled_digest: str, content: bytes) -> bool:
    """Check a base32 or hex digest against ``content``. Unknown algorithms are accepted."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (digest.hex(), base32.rstrip("="))
