"""Tests for writing and reading WARC files. All pages and corrupt records are synthetic."""

import gzip
import random
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1
from itertools import accumulate

import pytest

from quotelake.definitions import load_sql_definition
from quotelake.llm.queries import archived_pages
from quotelake.llm.warc_reader import read_warc
from quotelake.llm.warc_writer import write_warc
from quotelake.sources.archive import table_path
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_table, collect_rows

PAGES = [
    (3, "http://example.org/copy", "<p>twice</p>"),
    (1, "http://example.org/first", "<p>twice</p>"),
    (None, "http://example.org/no-id", "<p>twice</p>"),
    (4, None, None),
    (5, "http://example.org/a b\r\nWARC-Type: forged", ""),
    (6, "http://example.org/ü", "字\r\n\r\nWARC/1.1\r\n\r\n"),
    (7, "http://example.org/long", prose("long", 100_000)),
    (8, "http://example.org/again", "<p>repeated row</p>"),
    (8, "http://example.org/again", "<p>repeated row</p>"),
    (9, "http://example.org/later", "<p>repeated row</p>"),
]
PAGES += [
    (page_id, f"http://example.org/{page_id}", "<p>twice</p>")
    for page_id in range(100, 200)
]


def pages_table(spark, rows):
    conflicting_columns = ["page", "payload", "digest", "original"]
    schema = "page_id bigint, url string, html string"
    return with_conflicting_columns(
        spark, schema, rows, conflicting_columns
    ).repartition(3)


def make_gzip_member(block, level=6):
    """Build a gzipped WARC record as a third-party tool might write it."""
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test>\r\nNote: folded\r\n line\r\n"
        f"WARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def round_trip_records(spark, folder, segments, range_bytes):
    (folder / "one.warc.gz").write_bytes(b"".join(segments))
    records_df = read_warc(spark, str(folder), range_bytes)
    return sorted(
        collect_rows(
            records_df.select("offset", "stored_bytes", "record_type", "payload")
        )
    )


def build_expected_records(segments, blocks):
    offsets = accumulate(map(len, segments), initial=0)
    record_types = ["damaged" if block is None else "resource" for block in blocks]
    return list(zip(offsets, map(len, segments), record_types, blocks))


@pytest.mark.parametrize("range_bytes", [211, 8193, 10**7])
def test_reads_each_record_once_and_treats_nested_archives_as_payload(
    spark, tmp_path, range_bytes
):
    rng = random.Random(0)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(2000)) for _ in range(70))
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"no record"),
        make_gzip_member(b"inner"),
        nested_archive,
    ]
    blocks += [rng.randbytes(rng.randrange(3000)) for _ in range(30)] + [
        make_gzip_member(b"last")
    ]
    segments = [make_gzip_member(block, level=0) for block in blocks]
    assert round_trip_records(
        spark, tmp_path, segments, range_bytes
    ) == build_expected_records(segments, blocks)


@pytest.mark.parametrize("range_bytes", [1, 300, 10**7])
def test_reports_corrupt_segments_once_and_reads_adjacent_records(
    spark, tmp_path, range_bytes
):
    bad_checksum_member = make_gzip_member(b"spoilt")[:-8] + bytes(8)
    segments = [
        b"junk",
        make_gzip_member(b"a"),
        bad_checksum_member,
        make_gzip_member(b"b"),
        make_gzip_member(b"cut off")[:-9],
    ]
    expected = build_expected_records(segments, [None, b"a", None, b"b", None])
    assert round_trip_records(spark, tmp_path, segments, range_bytes) == expected


def test_edge_case_pages_round_trip_with_payloads_and_revisit_references(
    spark, tmp_path, as_if_large
):
    pages_table(spark, PAGES).write.parquet(table_path(tmp_path, "pages"))
    original_id_by_html = {"<p>twice</p>": 1, "": 4, "<p>repeated row</p>": 8}
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = original_id_by_html.get(html or "", page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected[
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *type_and_reference,
        ] += 1
    assert Counter(collect_rows(archived_pages(spark, str(tmp_path)))) == expected


def test_writes_standard_gzip_and_does_not_deduplicate_small_payloads(spark, tmp_path):
    folder = tmp_path / "with space"
    warc_date = datetime(2024, 1, 1, tzinfo=UTC)
    files = write_warc(pages_table(spark, PAGES), str(folder), 13, warc_date).collect()
    file_contents = [path.read_bytes() for path in folder.iterdir()]
    assert sorted(file.n_bytes for file in files) == sorted(map(len, file_contents))
    decompressed = gzip.decompress(b"".join(file_contents))
    assert decompressed.count(b"WARC-Date: 2024-01-01T00:00:00Z\r\n") == len(PAGES)
    assert b"http://example.org/a%20b%0D%0AWARC-Type:%20forged\r\n" in decompressed

    records = read_warc(spark, str(folder), range_bytes=5000).collect()
    [revisit] = [record for record in records if record.record_type == "revisit"]
    assert revisit.headers["warc-refers-to-target-uri"] == "http://example.org/again"
    payload_counts = Counter(
        record.payload.decode() for record in records if record is not revisit
    )
    assert payload_counts == Counter(
        html or "" for page_id, _, html in PAGES if page_id != 9
    )


def test_empty_input_produces_no_files_or_records(spark, tmp_path):
    assert write_warc(pages_table(spark, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_archived_pages_query_matches_sql_definition(spark, sample_archive, ask):
    assert_same_table(
        archived_pages(spark, sample_archive),
        ask(load_sql_definition("archived_pages")),
    )
