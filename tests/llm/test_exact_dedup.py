"""Tests for exact deduplication, checked against grouping by the full normalized text."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.definitions import load_sql_definition
from quotelake.llm.exact_dedup import split_into_chunks, find_exact_duplicates
from quotelake.llm.queries import exact_copies
from quotelake.sources.scratch import CHECKPOINT_DIR
from tests.llm.corpus import EDGE_CASE_ROWS, documents_table, id_sort_key, prose
from tests.support import assert_same_table, collect_rows


def exact_dedup_reference(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (doc_id, len(text or ""))
        )
    for normalized, members in groups.items():
        members.sort(key=lambda member: (-member[1], id_sort_key(member[0])))
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, sha256(
                normalized.encode()
            ).digest()


@settings(database=None, deadline=None)
@given(st.binary(max_size=400), st.integers(1, 40), st.integers(8, 64))
def test_chunks_reconstruct_input_and_respect_size_bounds(data, n_repeats, mean_bytes):
    chunks = split_into_chunks(data * n_repeats, mean_bytes)
    assert b"".join(chunks) == data * n_repeats
    assert all(0 < len(chunk) <= 4 * mean_bytes for chunk in chunks)
    assert all(len(chunk) >= mean_bytes // 4 for chunk in chunks[:-1])


def test_insertion_changes_only_nearby_chunks():
    text = prose("chunks", 20_000).encode()
    before = split_into_chunks(text, 256)
    after = split_into_chunks(b"inserted" + text, 256)
    assert 128 < len(text) / len(before) < 512
    assert len(set(after) - set(before)) <= 3


@pytest.mark.parametrize("digest_bits", [64, 1])
def test_groups_by_text_despite_hash_collisions(spark, as_if_large, digest_bits):
    long_text = prose("long", 100_000)
    halves = [prose(seed, 300) for seed in "ab"]
    rows = [(i, prose(i % 40, 1 + i % 4)) for i in range(120)]
    rows += [(200 + i, prose("crowd", 50) + " " * (i % 3)) for i in range(100)]
    rows += [
        (400, long_text.replace("\n", " ")),
        (401, long_text + "x"),
        (402, "x" + long_text),
    ]
    rows += [
        (403, "".join(halves)),
        (404, "".join(halves[::-1])),
        (None, "tie"),
        (405, "tie"),
    ]
    rows += [
        (406, "é é"),
        (407, "éé  "),
        (408, "é\xa0é"),
        (409, "É é"),
        *EDGE_CASE_ROWS,
    ]
    result_df = find_exact_duplicates(
        documents_table(spark, rows), chunk_bytes=256, digest_bits=digest_bits
    )
    assert Counter(collect_rows(result_df.drop("recipe"))) == Counter(
        exact_dedup_reference(rows)
    )


def test_chunk_ids_are_unique_when_some_hashes_collide(spark):
    rows = [(i, f"Text{i % 300}") for i in range(330)]
    rows += [(None, "Text1"), (7, "Text7"), (8, "Another")]
    result = find_exact_duplicates(
        documents_table(spark, rows), digest_bits=10
    ).toArrow()
    assert Counter(collect_rows(result.drop("recipe"))) == Counter(
        exact_dedup_reference(rows)
    )
    chunk_ids = {
        (chunk["digest"], chunk["variant"]) for [chunk] in result["recipe"].to_pylist()
    }
    assert len(chunk_ids) == 301 and {variant for _, variant in chunk_ids} >= {0, 1, 2}


def test_checkpoints_are_much_smaller_than_input(spark):
    rows = [(i, prose(i % 18, 20_000)) for i in range(20)]
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing = set(checkpoint_dir.iterdir())
    assert (
        find_exact_duplicates(documents_table(spark, rows)).filter("kept").count() == 18
    )
    new_files = [
        file
        for path in set(checkpoint_dir.iterdir()) - existing
        for file in path.glob("*.parquet")
    ]
    assert (
        sum(file.stat().st_size for file in new_files)
        < sum(len(text) for _, text in rows) / 20
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents_table(spark, [])).isEmpty()


def test_query_matches_sql_definition(spark, sample_archive, ask):
    assert_same_table(
        exact_copies(spark, sample_archive), ask(load_sql_definition("exact_copies"))
    )
