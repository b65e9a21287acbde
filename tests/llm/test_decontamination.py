"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import random
from collections import Counter

import numpy as np
import pytest

from quotelake.llm.benchmark_index import FULL_WEIGHT, LeakRule
from quotelake.llm.decontamination import drop_contaminated, find_leaks
from quotelake.llm.queries import benchmark_leaks
from quotelake.llm.terms import split_words
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents_table,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, get_physical_plan, collect_rows, table

# Synthetic benchmark data.
QUESTION_PREFIX = "which of the following statements is true of"
BENCHMARK_ITEMS = [
    (item_id, prose(f"item {item_id}", 12 + 4 * (item_id % 6))) for item_id in range(10)
]
BENCHMARK_ITEMS += [
    (item_id, f"{QUESTION_PREFIX} {prose(item_id, 9)}") for item_id in range(10, 18)
]


def benchmark_table(spark, items):
    return with_conflicting_columns(
        spark, "item_id bigint, text string", items, ["shingles", "hash"]
    )


def make_near_duplicates():
    rng, rows = random.Random(0), []
    for doc_id in range(70):
        tokens = rng.choice(BENCHMARK_ITEMS)[1].split()
        for _ in range(doc_id % 5):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        prefix, suffix = (
            words(f"{doc_id}{side}", rng.choice([0, 15])) for side in "<>"
        )
        rows.append((doc_id, " ".join(prefix + tokens + suffix)))
    return rows


def find_contamination_brute_force(rows, rule):
    def get_shingles(text):
        return split_words([text.encode()]).ngrams(rule.shingle_words)

    def get_weighted_counts(hashes):
        weights = {
            key: FULL_WEIGHT - 2 * max(item_counts[key].bit_length() - 1, 0)
            for key in hashes
        }
        return Counter(
            {key: count * weights[key] for key, count in Counter(hashes).items()}
        )

    def simhash(weighted_counts):
        bits = (
            np.array(list(weighted_counts), np.uint64)[:, None]
            >> np.arange(64, dtype=np.uint64)
            & 1
        )
        return np.array(list(weighted_counts.values())) @ np.where(bits, 1, -1) > 0

    item_hashes = {
        item_id: get_shingles(text).hashes.tolist() for item_id, text in BENCHMARK_ITEMS
    }
    item_counts = Counter(key for hashes in item_hashes.values() for key in set(hashes))
    for doc_id, text in rows:
        shingles = get_shingles(text)
        for item_id, hashes in item_hashes.items():
            item = get_weighted_counts(hashes)
            length = min(len(hashes), len(shingles))
            matches = []
            for start in range(len(shingles) - length + 1):
                window = get_weighted_counts(
                    shingles.hashes[start : start + length].tolist()
                )
                similarity = (window & item).total() / (window | item).total()
                distance = int((simhash(window) != simhash(item)).sum())
                if distance <= rule.radius and similarity >= rule.min_similarity:
                    span = int(shingles.starts[start]), int(
                        shingles.ends[start + length - 1]
                    )
                    matches.append((doc_id, item_id, True, *span, distance, similarity))
            if matches:
                yield max(matches, key=lambda leak: leak[-1])


@pytest.mark.parametrize(
    ("rule", "block_shingles"), [(LeakRule(), 10_000), (LeakRule(2, 9, 0.3), 100)]
)
def test_leaks_match_brute_force(spark, rule, block_shingles):
    rows = make_near_duplicates()
    expected = list(find_contamination_brute_force(rows, rule))
    assert len(expected) > 30 and any(leak[-1] < 0.8 for leak in expected)
    args = (
        documents_table(spark, rows),
        benchmark_table(spark, BENCHMARK_ITEMS),
        rule,
        block_shingles,
    )
    assert_rows(find_leaks(*args), expected)
    contaminated_ids = {leak[0] for leak in expected}
    clean_rows = [
        (*row, *CONFLICTING_COLUMNS) for row in rows if row[0] not in contaminated_ids
    ]
    assert_rows(drop_contaminated(*args), clean_rows)


def test_simhash_filter_does_not_miss_near_duplicates(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(150):
        tokens = rng.choice(BENCHMARK_ITEMS)[1].split()
        for pos in rng.sample(range(len(tokens)), 2):
            tokens[pos] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(tokens)))
    similarity_only_matches = list(
        find_contamination_brute_force(rows, LeakRule(radius=64))
    )
    assert any(distance > 20 for *_, distance, _ in similarity_only_matches)
    leaks_df = find_leaks(
        documents_table(spark, rows), benchmark_table(spark, BENCHMARK_ITEMS)
    )
    assert_rows(leaks_df, similarity_only_matches)


def test_leaks_are_unaffected_by_many_unrelated_benchmark_items(spark):
    rows = make_near_duplicates()
    unrelated_items = [(n, f"other{n} " * 1000) for n in range(100, 2200)]
    # Item 99 contains the first item's text, which lowers the weight of those shingles.
    items = [*BENCHMARK_ITEMS, (99, f"{BENCHMARK_ITEMS[0][1]} {prose('longer', 9)}")]
    baseline, with_unrelated = (
        Counter(
            collect_rows(
                find_leaks(
                    documents_table(spark, rows), benchmark_table(spark, item_rows)
                )
            )
        )
        for item_rows in (items, items + unrelated_items)
    )
    assert baseline and baseline == with_unrelated


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = prose("leak", 30)
    filler = prose("filler", 60_000) + " "
    reformatted = item.upper().replace(" ", ",\n")
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "One")]
    contaminated_rows = [
        (1, filler + item),
        (2, reformatted),
        (2, reformatted),
        (None, f"{item} {item}"),
    ]
    spans = [
        (len(filler), len(filler + item)),
        *[(0, len(reformatted))] * 2,
        (0, len(item)),
    ]
    expected = [
        (doc_id, item_id, True, start, end - 1, 0, 1.0)
        for (doc_id, _), (start, end) in zip(contaminated_rows, spans)
        for item_id in (1, None)
    ]
    tables = documents_table(
        spark, contaminated_rows + EDGE_CASE_ROWS
    ), benchmark_table(spark, items)
    assert Counter(collect_rows(find_leaks(*tables))) == Counter(expected)
    assert_rows(
        drop_contaminated(*tables),
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS],
    )


def test_long_line_is_partial_leak_unless_shared_across_items(spark):
    instruction = prose("task", 12)
    question = prose("question", 11)
    answer = prose("answer", 9)
    item = "\n".join([instruction, question, prose("choices", 30), answer])
    items = [(1, item), (2, f"{instruction}\n{prose('other', 30)}")]
    parts = [item, question, instruction, answer]
    rows = [
        (doc_id, f"{prose(doc_id, 40)} {part}") for doc_id, part in enumerate(parts)
    ]
    leaks_df = find_leaks(documents_table(spark, rows), benchmark_table(spark, items))
    assert_rows(
        leaks_df.select("doc_id", "item_id", "is_whole"), [(0, 1, True), (1, 1, False)]
    )


def test_long_sentence_is_partial_leak_unless_shared_across_items(spark):
    shared, long, short = (" ".join(words(size, size)) + "." for size in (15, 13, 12))
    item = " ".join([shared, long, short, prose("rest", 36).replace("\n", " ")])
    items = [(1, item), (2, f"{shared} {prose('other', 36)}")]
    parts = [item, long, shared, short]
    rows = [
        (doc_id, f"{prose(doc_id, 40)} As {part}") for doc_id, part in enumerate(parts)
    ]
    leaks_df = find_leaks(documents_table(spark, rows), benchmark_table(spark, items))
    assert_rows(
        leaks_df.select("doc_id", "item_id", "is_whole"), [(0, 1, True), (1, 1, False)]
    )


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    documents_df = documents_table(spark, BENCHMARK_ITEMS)
    empty_benchmark_df = benchmark_table(spark, [])
    assert find_leaks(
        documents_table(spark, []), benchmark_table(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert find_leaks(documents_df, empty_benchmark_df).isEmpty()
    assert drop_contaminated(documents_df, empty_benchmark_df).count() == len(
        BENCHMARK_ITEMS
    )


def test_scans_documents_once_without_shuffle(spark):
    documents_df = table(spark, "doc_id bigint, text string", BENCHMARK_ITEMS)
    for transform in (find_leaks, drop_contaminated):
        plan = get_physical_plan(
            transform(documents_df, benchmark_table(spark, BENCHMARK_ITEMS))
        )
        assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_query_finds_verbatim_copies_in_sample(spark, sample_archive, ask):
    normalize_sql = r"regexp_replace(lower({}.text), '\s', '', 'g')".format
    verbatim = ask(
        "SELECT doc_id, item_id FROM documents, benchmark "
        f"WHERE contains({normalize_sql('documents')}, {normalize_sql('benchmark')})"
    )
    actual = set(
        collect_rows(benchmark_leaks(spark, sample_archive).select("doc_id", "item_id"))
    )
    assert (
        set() < set(collect_rows(verbatim)) <= actual
        and len(actual) <= 1.2 * verbatim.num_rows
    )
