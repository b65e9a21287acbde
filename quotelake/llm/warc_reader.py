"""A splittable reader for WARC archives that have one gzip member per record.

Files are split into byte ranges without being opened. Each task scans its range for the gzip magic
bytes, validates each candidate by decompressing it and parsing its header, and reads the records
that start inside the range, even if they end beyond it.

A payload may itself be such an archive, embedded verbatim in a DEFLATE stored block, so its members
also pass validation. A stored block holds at most 65,535 bytes, so a candidate is accepted only if
it starts a contiguous chain of valid members that is longer than that or reaches EOF.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.llm.warc_records import (
    BLANK_LINE,
    Header,
    base32_sha1,
    resolve_filesystem,
    parse_header,
    extract_payload,
)

RANGE_BYTES = 4 << 20
DAMAGED = "damaged"

_RECORD_SCHEMA = (
    "path string, offset bigint, stored_bytes bigint, record_type string, "
    "headers map<string, string>, payload binary, payload_digest string"
)
# The two gzip magic bytes, followed by its only compression method (DEFLATE).
_GZIP_MAGIC = b"\x1f\x8b\x08"
_MAX_STORED_BLOCK = 65_535
_TASK_BYTES = 128 << 20
_FETCH_BYTES = 1 << 20
_STEP_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Recursively read the `*.warc.gz` files under `path`, returning one row per record.

    Each row has the file `path`, the record's `offset` and `stored_bytes` in that file, its
    `record_type`, `headers` keyed by lowercase name, `payload`, and `payload_digest` (base32
    SHA-1). Revisit records have an empty payload. Records are never truncated.

    Each corrupt byte range becomes one row of type `damaged`, without headers or payload, and
    reading resumes after it. The result is empty if no files match, and doesn't depend on
    `range_bytes`. Tasks open the files with Arrow, which must have access to the file system.
    """
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files = reader.format("binaryFile").load(path)
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ranges = files.where("length > 0").select("path", F.explode(starts).alias("start"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES)
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row in _read_range(
                split["path"], split["start"], split["start"] + range_bytes
            ):
                rows.append(row)
                n_bytes += row["stored_bytes"] + len(row.get("payload", b""))
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return ranges.repartition(n_tasks).mapInArrow(read_ranges, schema)


class _GzipMember(NamedTuple):
    start: int
    end: int
    header: Header
    record: bytes


class _ArchiveReader:
    """Reads one open archive, buffering large chunks because remote storage requests are slow."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._fetched, self._fetched_at = b"", 0

    def first_boundary(self, start: int, end: int | None = None) -> int:
        """Return the first confirmed record boundary at or after `start`, or `end` if none."""
        end = self._size if end is None else end
        while start and (candidate := self.first_member(start, end)):
            if self._leads_a_chain(candidate):
                return candidate.start
            start = candidate.start + 1
        return end if start else 0

    def first_member(self, start: int, end: int) -> _GzipMember | None:
        """Return the first valid gzip member that starts in `[start, end)`, if any."""
        while start < min(end, self._size):
            index = self._read(start, _STEP_BYTES + len(_GZIP_MAGIC) - 1).find(
                _GZIP_MAGIC
            )
            if 0 <= index < end - start and (member := self._member_at(start + index)):
                return member
            start += _STEP_BYTES if index < 0 else index + 1
        return None

    def _leads_a_chain(self, first: _GzipMember) -> bool:
        last = first
        while (
            last
            and last.end < self._size
            and last.end - first.start <= _MAX_STORED_BLOCK
        ):
            last = self._member_at(last.end)
        return last is not None

    def _member_at(self, start: int) -> _GzipMember | None:
        """Return the member at `start` if its checksum is valid and it holds exactly one record."""
        inflater = zlib.decompressobj(wbits=31)
        content = bytearray()
        header = None
        position = start
        try:
            while not inflater.eof and (chunk := self._read(position, _STEP_BYTES)):
                content += inflater.decompress(chunk)
                position += len(chunk)
                header = header or parse_header(content)
                if header and len(content) > header.block_end + len(BLANK_LINE):
                    return None
        except (zlib.error, ValueError):
            return None
        if not (inflater.eof and header and content[header.block_end :] == BLANK_LINE):
            return None
        return _GzipMember(
            start, position - len(inflater.unused_data), header, bytes(content)
        )

    def _read(self, offset: int, length: int) -> bytes:
        read_end = min(offset + length, self._size)
        if offset < self._fetched_at or read_end > self._fetched_at + len(
            self._fetched
        ):
            self._fetched, self._fetched_at = (
                self._file.read_at(_FETCH_BYTES, offset),
                offset,
            )
        return self._fetched[offset - self._fetched_at : read_end - self._fetched_at]


def _read_range(path: str, start: int, end: int) -> Iterator[dict]:
    """Yield rows from this range's first boundary to the next range's, so no bytes are skipped."""
    fs, fs_path = resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        reader, end = _ArchiveReader(file), min(end, file.size())
        offset = reader.first_boundary(start, end)
        stop = reader.first_boundary(end) if offset < end else offset
        while offset < stop:
            member = reader.first_member(offset, stop)
            if n_damaged := (member.start if member else stop) - offset:
                yield dict(
                    path=path,
                    offset=offset,
                    stored_bytes=n_damaged,
                    record_type=DAMAGED,
                )
            if member:
                yield _as_row(path, member)
            offset = member.end if member else stop


def _as_row(path: str, member: _GzipMember) -> dict:
    payload = extract_payload(member.header, member.record)
    return {
        "path": path,
        "offset": member.start,
        "stored_bytes": member.end - member.start,
        "record_type": member.header.fields["warc-type"],
        "headers": member.header.fields,
        "payload": payload,
        "payload_digest": base32_sha1(payload),
    }
