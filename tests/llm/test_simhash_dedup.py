"""Tests for SimHash deduplication against a brute-force, all-pairs reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quotelake.llm.queries import near_copies
from quotelake.llm.simhash_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    find_hamming_edges,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents_table,
    id_sort_key,
    prose,
)
from tests.support import collect_rows, table


def simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]


def simhash_dedup_reference(rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 3)
    )
    canonical_ids = {}
    for doc_id, fingerprint in sorted(
        doc_fingerprints, key=lambda pair: id_sort_key(pair[0])
    ):
        yield doc_id, fingerprint, canonical_ids.setdefault(
            components[fingerprint], doc_id
        )


def corpus():
    rows = [(i, f"{prose(i % 5, 300)} Edit {i}") for i in range(100)]
    rows += [(200 + i, prose("crowd", 30).upper()) for i in range(80)]
    return [
        *rows,
        (300, "two words"),
        (301, "TWO\twords "),
        (302, "É"),
        (303, "é"),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 512), (1, 8), (3, 512), (3, 24)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))):
        flippable_bits = rng.sample(range(64), rng.choice([12, 64]))
        for _ in range(120):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(6)))
            )
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = table(spark, "fingerprint bigint", zip(signed_fingerprints))
    signed_edges = collect_rows(
        find_hamming_edges(fingerprints_df, max_distance, max_bucket)
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in signed_edges]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


def test_near_duplicate_groups_match_reference(spark, as_if_large):
    signed_rows = collect_rows(find_near_duplicates(documents_table(spark, corpus())))
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in signed_rows
    ]
    assert Counter(unsigned_rows) == Counter(simhash_dedup_reference(corpus()))


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    rows = corpus()
    canonical_docs = {
        (canonical_id, fingerprint)
        for doc_id, fingerprint, canonical_id in simhash_dedup_reference(rows)
        if doc_id == canonical_id
    }
    expected = {
        (doc_id, text, *CONFLICTING_COLUMNS)
        for doc_id, text in rows
        if (doc_id, simhash(text)) in canonical_docs
    }
    assert Counter(
        collect_rows(drop_near_duplicates(documents_table(spark, rows)))
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents_table(spark, [])).isEmpty()


def test_near_copies_query_matches_reference_on_sample(spark, sample_archive, ask):
    reference_rows = simhash_dedup_reference(
        collect_rows(ask("SELECT doc_id, text FROM documents"))
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in reference_rows
    ]
    assert Counter(collect_rows(near_copies(spark, sample_archive))) == Counter(
        expected
    )
