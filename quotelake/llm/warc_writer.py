"""Write web pages to WARC archives with payload deduplication.

Duplicates are detected by digest alone. Each partition then writes its own archive with one gzip
member per record, so that a reader can start at any record.
"""

import gzip
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.documents import to_utf8_bytes
from quotelake.llm.warc_records import base32_sha1, format_record, resolve_filesystem
from quotelake.operators.joins import lookup_join
from quotelake.sources.folders import Folder
from quotelake.sources.scratch import materialize

PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_COMPRESSION_LEVEL = 4
_WRITE_BYTES = 1 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to new archives in `folder`.

    Among pages sharing a payload of at least `min_revisit_bytes`, the one with the smallest id is
    written as a `response` and the rest as `revisit` records. Null ids sort last, and ties are
    broken by URL. Duplicate rows produce identical records. Null HTML becomes an empty payload, a
    null URL becomes `about:blank`, and spaces and control characters in URLs are percent-encoded.
    Pages are never truncated, other columns are ignored, and empty input writes no files.

    Returns each new file's `path`, `n_records` and `n_bytes`. A file is renamed into place only
    when complete, and a retried task overwrites its own file, so no record is lost or duplicated.
    """
    destination = Folder(pages.sparkSession, folder)
    destination.create()
    page_id = F.col("page_id").cast("bigint").alias("page_id")
    page = F.struct(F.isnull("page_id").alias("lacks_id"), page_id, "url")
    captures = pages.select(
        page.alias("page"), to_utf8_bytes("html").alias("payload")
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(_write_partition, folder=destination.uri, run_id=uuid4(), date=date)
    return materialize(
        lookup_join(captures, originals.drop("size"), ["digest"], "left").mapInArrow(
            write, "path string, n_records bigint, n_bytes bigint"
        )
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, run_id: UUID, date: str
) -> Iterator[pa.RecordBatch]:
    captures = (row.as_py() for batch in batches for row in batch.to_struct_array())
    if (first := next(captures, None)) is None:
        return
    task, (fs, path) = TaskContext.get(), resolve_filesystem(folder)
    filename = f"part-{task.partitionId():05d}-{run_id.hex}.warc.gz"
    temp_path = f"{path}/_{filename}.{task.taskAttemptId()}"
    n_records = 0
    n_bytes = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BYTES
    ) as file:
        for capture in chain([first], captures):
            member = gzip.compress(
                _build_record(capture, run_id, date), _COMPRESSION_LEVEL, mtime=0
            )
            n_records, n_bytes = n_records + 1, n_bytes + file.write(member)
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {
            "path": [f"{folder}/{filename}"],
            "n_records": [n_records],
            "n_bytes": [n_bytes],
        }
    )


def _build_record(capture: dict, run_id: UUID, date: str) -> bytes:
    def build_record_id(page: dict) -> str:
        record_key = repr((page["page_id"], page["url"], capture["digest"].hex()))
        return f"<{uuid5(run_id, record_key).urn}>"

    page = capture["page"]
    original = capture["original"]
    payload = capture["payload"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if original in (None, page):
        return format_record(fields, _HTTP_HEAD % len(payload) + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, _HTTP_HEAD % len(payload))


def _target_uri(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
