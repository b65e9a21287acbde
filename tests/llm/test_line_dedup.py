"""Tests for line and passage deduplication, checked against brute-force implementations."""

import os
import random
from collections import Counter
from itertools import count, groupby

import pytest

from quotelake.llm import line_dedup
from quotelake.llm.documents import per_text
from quotelake.llm.licenses import scan_licenses
from quotelake.llm.line_dedup import remove_repeated_runs
from quotelake.llm.queries import unrepeated_texts
from quotelake.llm.winnowing import MatchCriteria
from quotelake.sources.archive import read_table
from quotelake.sources.scratch import CHECKPOINT_DIR
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents_table,
    prose,
    words,
)
from tests.support import collect_rows


def dedup_lines_brute_force(texts, rule):
    doc_lines = [text.split("\n") for text in texts]
    non_blank = [
        [(i, line.strip()) for i, line in enumerate(lines) if line.strip()]
        for lines in doc_lines
    ]
    suffixes = [
        (doc, lines[pos:])
        for doc, lines in enumerate(non_blank)
        for pos in range(len(lines))
    ]
    deleted = set()
    for rank, (doc, suffix) in enumerate(suffixes):
        for _, earlier_suffix in suffixes[:rank]:
            pairs = [*zip(suffix, earlier_suffix), ((0, "end"), (0, "of match"))]
            run = suffix[
                : next(
                    n for n, (left, right) in enumerate(pairs) if left[1] != right[1]
                )
            ]
            if (
                len(run) >= rule.min_lines
                or sum(len(line) for _, line in run) >= rule.min_chars
            ):
                deleted.update((doc, i) for i, _ in run)
    for doc, lines in enumerate(non_blank):
        for (start, _), (end, _) in zip(lines, lines[1:]):
            if {(doc, start), (doc, end)} <= deleted:
                deleted.update((doc, i) for i in range(start, end))
    return [
        "\n".join(line for i, line in enumerate(lines) if (doc, i) not in deleted)
        for doc, lines in enumerate(doc_lines)
    ]


def find_eligible_spans(lines, rule, doc_frequencies):
    """Yield (content, word positions) for each passage or line run eligible for deduplication."""
    tokens = " ".join(lines).split()
    size = rule.min_passage_words
    word_offset = 0
    for i in range(len(tokens) - size + 1):
        yield " ".join(tokens[i : i + size]), range(i, i + size)
    for i, line in enumerate(lines):
        is_common = doc_frequencies[line] >= rule.min_boilerplate_documents
        is_boilerplate = is_common and len(line.split()) >= rule.min_boilerplate_words
        for run in {tuple(lines[i : i + n]) for n in range(1, rule.min_lines + 1)}:
            is_long = len(run) >= rule.min_lines or len("".join(run)) >= rule.min_chars
            if is_long or (is_boilerplate and len(run) == 1):
                yield run, range(word_offset, word_offset + len(" ".join(run).split()))
        word_offset += len(line.split())


def find_isolated_boundary_words(lines, deleted, rule):
    """Yield positions of long-passage boundary words that are the passage's only word on a line."""
    word_to_line = dict(
        enumerate(i for i, line in enumerate(lines) for _ in line.split())
    )
    for is_deleted, positions in groupby(word_to_line, deleted.__contains__):
        run = list(positions)
        n_excess = len(run) - rule.min_passage_words if is_deleted else 0
        for pos, step in [(run[0], 1), (run[-1], -1)]:
            if (
                n_excess > 0
                and word_to_line.get(pos - step)
                == word_to_line[pos]
                != word_to_line[pos + step]
            ):
                n_excess -= 1
                yield pos


def dedup_passages_brute_force(texts, rule):
    """Yield each text's remaining words after deduplication, by line, omitting empty lines."""
    seen = set()
    doc_frequencies = Counter(
        line for text in texts for line in set(map(str.strip, text.split("\n")))
    )
    for text in texts:
        lines, deleted = [
            line.strip() for line in text.split("\n") if line.strip()
        ], set()
        for content, positions in find_eligible_spans(lines, rule, doc_frequencies):
            if content in seen:
                deleted.update(positions)
            seen.add(content)
        deleted -= set(find_isolated_boundary_words(lines, deleted, rule))
        positions = count()
        remaining = (
            [word for word in line.split() if next(positions) not in deleted]
            for line in lines
        )
        yield list(filter(None, remaining))


def words_by_line(text):
    return list(filter(None, map(str.split, text.split("\n"))))


def shortened(spark, rows, rule=MatchCriteria()):
    return remove_repeated_runs(documents_table(spark, rows), rule)


@pytest.mark.parametrize(
    "rule", [MatchCriteria(1, 99), MatchCriteria(3, 99), MatchCriteria(5, 14)]
)
def test_line_dedup_matches_brute_force(spark, as_if_large, rule):
    rng = random.Random(rule.min_lines)
    lines = ["a", " a\r", "b", "cc", "dddddd", "eeeeeeeeeeeeeee", "", " "]
    texts = [
        "\n".join(rng.choices([*lines, f"only {doc_id}"], k=rng.randrange(18)))
        for doc_id in range(60)
    ]
    results = (
        shortened(spark, list(enumerate(texts)), rule)
        .orderBy("document.doc_id")
        .collect()
    )
    assert [row.document.text for row in results] == dedup_lines_brute_force(
        texts, rule
    )


def test_keeps_first_occurrence_of_passage_and_all_headings(spark, as_if_large):
    passage = prose("shared", 55)
    rows = [
        (doc_id, f"Contents\nOwn {doc_id}\n{passage}\nEnd {doc_id}")
        for doc_id in range(300)
    ]
    rows += [(None, passage)]
    by_id = {row.document.doc_id: row for row in shortened(spark, rows).collect()}
    assert (by_id[0].document.text, by_id[0].deleted_runs) == (rows[0][1], [])
    n_bytes = len(passage.encode())
    assert (by_id[None].document.text, by_id[None].deleted_runs) == (
        "",
        [(0, 1, 0, n_bytes)],
    )
    for doc_id in range(1, 300):
        assert by_id[doc_id].document.text == f"Contents\nOwn {doc_id}\nEnd {doc_id}"
        start = len(f"Contents\nOwn {doc_id}\n")
        assert by_id[doc_id].deleted_runs == [(2, 3, start, start + n_bytes)]


@pytest.mark.parametrize("rule", [MatchCriteria(3, 99, 4), MatchCriteria(2, 9, 6)])
def test_passage_dedup_matches_brute_force(spark, as_if_large, rule):
    rng = random.Random(rule.min_passage_words)
    fragments = [
        "Né. ",
        "Né. ",
        "Go on! ",
        "Go on! ",
        "Is it so?  ",
        "and ",
        "3.5",
        "\n",
        "\r\n\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(60)]
    results = (
        shortened(spark, list(enumerate(texts)), rule)
        .orderBy("document.doc_id")
        .collect()
    )
    remaining = [words_by_line(row.document.text) for row in results]
    assert remaining == list(dedup_passages_brute_force(texts, rule))


def test_removes_passage_regardless_of_sentence_and_line_breaks(spark):
    def join_in_chunks(tokens, size, separator):
        return separator.join(
            " ".join(tokens[i : i + size]) for i in range(0, len(tokens), size)
        )

    pairs = [
        (
            join_in_chunks(words(1, 60), 20, ".\n"),
            join_in_chunks(words(1, 60), 20, ". "),
        )
    ]
    pairs += [
        (join_in_chunks(words(n, n), 21, sep),) * 2
        for n, sep in [(55, ". "), (51, " "), (25, " ")]
    ]
    too_short = " ".join(words("short", 24))
    texts = [original for original, _ in pairs] + [too_short, f"Own {too_short} words"]
    duplicates = [
        f"Before{i} {duplicate} after{i}" for i, (_, duplicate) in enumerate(pairs)
    ]
    results = (
        shortened(spark, list(enumerate(texts + duplicates)))
        .orderBy("document.doc_id")
        .collect()
    )
    assert [row.document.text for row in results] == texts + [
        f"Before{n} after{n}" for n in range(4)
    ]


def test_removes_inline_passage_including_partial_first_sentence(spark):
    opening, rest = prose("pasted", 60).replace("\n", " ").split(". ", 1)
    sentence = rest.split(". ")[0]
    cases = [
        (f"First. {opening}. {rest} Last.", None),
        (f"Süch {opening}. {rest} and so on.\nEnd", "Süch and so on.\nEnd"),
        (f"Top\n{rest} Same line.", "Top\nSame line."),
        (f"Same line. {rest} \r\nEnd", "Same line.\nEnd"),
        (f"{rest} Between. {rest}", "Between."),
        (f"{prose('own', 24)} {sentence}. One sentence is too little.", None),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    results = shortened(spark, rows).orderBy("document.doc_id").collect()
    for row, (text, expected) in zip(results, cases, strict=True):
        assert row.document.text == (expected or text)
        spans = {
            text.encode()[run.start : run.end].decode().strip()
            for run in row.deleted_runs
        }
        passage = f"{opening}. {rest}" if opening in text else rest
        assert spans == ({passage} if expected else set())


def test_removes_short_line_at_boilerplate_threshold(spark):
    boilerplate = "Sign up for our weekly letter"
    below_threshold = "This page was left as is"
    rows = [(doc_id, f"Own {doc_id}\n{boilerplate}") for doc_id in range(20)]
    rows += [
        (doc_id, f"Own {doc_id}\n{below_threshold}") for doc_id in range(20, 39)
    ] * 2
    expected = [
        (doc_id, f"Own {doc_id}" if 0 < doc_id < 20 else text) for doc_id, text in rows
    ]
    result_df = shortened(spark, rows).select("document.doc_id", "document.text")
    assert Counter(collect_rows(result_df)) == Counter(expected)


def test_duplicate_rows_get_identical_results(spark, as_if_large):
    passage = prose("shared", 55)
    rows = [(1, passage), (2, f"Own\n{passage}")] * 50
    result_df = shortened(spark, rows).select("document.doc_id", "document.text")
    assert Counter(collect_rows(result_df)) == {(1, passage): 50, (2, "Own"): 50}


def test_null_and_blank_texts_are_unchanged(spark):
    rows = [(1, None), (2, ""), (3, "\n \n")]
    result_df = shortened(spark, rows).select("document.doc_id", "document.text")
    assert sorted(collect_rows(result_df)) == rows


def test_preserves_edge_case_rows_and_extra_columns(spark):
    many_lines = "\n".join(map(str, range(30_000)))
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{many_lines}\n{many_lines}\nend"),
        (2, "echo\n" * 5000 + "end"),
    ]
    expected = [*EDGE_CASE_ROWS, (1, f"{many_lines}\nend"), (2, "echo\nend")]
    result_df = shortened(spark, rows).select("document.*")
    assert Counter(collect_rows(result_df)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_removes_thousands_of_runs_from_one_document(spark):
    footer = "Home\nAbout\nContact"
    unique_lines = [f"Own {i}" for i in range(20_000)]
    [result] = shortened(
        spark, [(1, "\n".join(f"{footer}\n{line}" for line in unique_lines))]
    ).collect()
    assert result.document.text == "\n".join([footer, *unique_lines])
    assert [run.first_line for run in result.deleted_runs] == list(range(4, 80_000, 4))


def test_only_runs_checkpoint_is_retained(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR)
    existing = set(os.listdir(checkpoint_dir))
    shortened(spark, [(1, prose("shared", 55)), (2, prose("shared", 55))])
    [checkpoint] = set(os.listdir(checkpoint_dir)) - existing
    assert spark.read.parquet(f"{checkpoint_dir}/{checkpoint}").columns == [
        "document_key",
        "runs",
    ]


def test_text_without_duplicates_passes_through_python_udf_once(spark, monkeypatch):
    n_bytes = spark.sparkContext.accumulator(0)

    def per_text_spy(compute, *args, **kwargs):
        def count_and_compute(texts, *extra_args):
            n_bytes.add(sum(map(len, texts)))
            return compute(texts, *extra_args)

        return per_text(count_and_compute, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "per_text", per_text_spy)
    rows = [(doc_id, prose(doc_id, 80)) for doc_id in range(10)]
    result_df = shortened(spark, rows).select("document.doc_id", "document.text")
    assert sorted(collect_rows(result_df)) == rows
    assert n_bytes.value == sum(len(text.encode()) for _, text in rows)


def test_words_of_any_length_match_only_if_byte_identical(spark):
    tokens = [
        f"{'a' * n_before}b{'a' * n_after}"
        for n_before in range(26)
        for n_after in range(26)
    ]
    tokens += ["b\x00", "\x00b", "\x00", "\x00\x00"]
    rows = [(1, " ".join(tokens)), (2, "\t".join([*tokens[::-1], "end"]))]
    result_df = shortened(spark, rows, MatchCriteria(min_passage_words=1)).orderBy(
        "document.doc_id"
    )
    assert [row.document.text for row in result_df.collect()] == [rows[0][1], "end"]


def test_result_can_be_chained_without_materializing(spark):
    footer = "Home\nContact\nAll rights reserved"
    result_df = scan_licenses(
        shortened(spark, [(1, footer), (2, footer)]).select("document.*")
    )
    assert dict(collect_rows(result_df.select("doc_id", "license"))) == {
        1: "All-Rights-Reserved",
        2: None,
    }


def test_empty_input_returns_no_rows(spark):
    assert shortened(spark, []).isEmpty()


def test_keeps_every_distinct_line_and_deduplicates_long_lines(
    spark, sample_archive, ask
):
    def count_lines(result):
        return Counter(
            line.strip()
            for (text,) in collect_rows(result)
            for line in text.split("\n")
        )

    before = count_lines(ask("SELECT text FROM documents WHERE text IS NOT NULL"))
    documents_df = read_table(spark, sample_archive, "documents")
    rule = MatchCriteria(min_passage_words=None)
    after = count_lines(
        remove_repeated_runs(documents_df, rule).select("document.text").dropna()
    )
    assert (
        after.keys() - {""} == before.keys() - {""} and after.total() < before.total()
    )
    assert all(count == 1 for line, count in after.items() if len(line) >= 100)


def test_query_matches_brute_force(spark, sample_archive, ask):
    input_table = ask(
        "SELECT text FROM documents WHERE text IS NOT NULL ORDER BY doc_id"
    )
    texts = input_table["text"].to_pylist()
    result_df = (
        unrepeated_texts(spark, sample_archive)
        .filter("text IS NOT NULL")
        .orderBy("doc_id")
    )
    remaining = [words_by_line(row.text) for row in result_df.collect()]
    assert remaining == list(dedup_passages_brute_force(texts, MatchCriteria()))
    assert remaining != list(map(words_by_line, texts))
