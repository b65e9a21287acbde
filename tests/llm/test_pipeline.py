"""End-to-end pipeline tests on a corpus that exercises every filtering stage."""

from collections import Counter

import corpus_pipeline
from quotelake.sources.archive import read_table, table_path
from quotelake.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    junk,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import table

ITEM = prose("item", 30)
PASSAGE = prose("passage", 60)
ONE_SENTENCE = " ".join(words("one sentence", 3000))
# Every passage differs in case, so this text passes through line dedup intact and reaches SimHash.
RECASED = " ".join(
    word if n % 20 else word.title() for n, word in enumerate(ONE_SENTENCE.split())
)

CLEAN_ROWS = [(i, prose(i, 40 + 3 * i)) for i in range(80)]
CLEAN_ROWS += [(100, f"Above.\n{PASSAGE}"), (101, ONE_SENTENCE)]
JUNK_ROWS = [(200 + i, junk(i, 100)) for i in range(20)]
SHORTENED = (300, f"{PASSAGE}\n{prose('own', 50)}")
EXACT_COPY = (301, CLEAN_ROWS[5][1])
NEAR_COPY = (302, f"{RECASED} Edited.")
LEAKY = (303, f"{prose('host', 90)} {ITEM}")


def write_corpus_archive(spark, folder, rows, item=ITEM):
    schema = "doc_id bigint, text string, n_chars bigint, source string"
    document_rows = [
        (doc_id, text, text and len(text) or None, None) for doc_id, text in rows
    ]
    with_conflicting_columns(spark, schema, document_rows).write.parquet(
        table_path(folder, "documents")
    )
    benchmark_df = table(spark, "item_id bigint, text string", [(1, item)])
    benchmark_df.write.parquet(table_path(folder, "benchmark"))
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [
        *CLEAN_ROWS,
        *JUNK_ROWS,
        SHORTENED,
        EXACT_COPY,
        NEAR_COPY,
        LEAKY,
        *EDGE_CASE_ROWS,
    ]
    archive = write_corpus_archive(spark, tmp_path, rows)
    documents_df = read_table(spark, archive, "documents")
    expected_ids = Counter(row[0] for row in rows)
    removed_by_stage = [
        [*dict(JUNK_ROWS), 9001, 9002, 9003, 9005, None],
        [301],
        [302, 9008],
        [303],
    ]

    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        result_df, expected_ids = materialize(
            stage(spark, documents_df, archive)
        ), expected_ids - Counter(removed_ids)
        assert result_df.dtypes == documents_df.dtypes
        assert (
            Counter(row.doc_id for row in result_df.select("doc_id").collect())
            == expected_ids
        )
        documents_df = result_df
    deduped_row = documents_df.filter("doc_id = 300").first()
    assert (deduped_row.text, deduped_row.n_chars) == (
        prose("own", 50),
        len(prose("own", 50)),
    )

    pieces_df = (
        corpus_pipeline.run(spark, archive)
        .selectExpr("inline(pieces)")
        .filter("start = 0")
    )
    assert Counter(piece.doc_id for piece in pieces_df.collect()) == expected_ids


def test_line_dedup_removes_long_duplicate_passage_at_any_position(spark, tmp_path):
    passage = prose("pasted", 51).replace("\n", " ")
    rows = [
        (1, f"One. {passage} End."),
        (2, f"Two. {passage} Stop."),
        (3, f"As {passage} Done."),
    ]
    documents_df = read_table(
        spark, write_corpus_archive(spark, tmp_path, rows), "documents"
    )
    deduped_df = corpus_pipeline.dedup_lines(
        spark, documents_df, str(tmp_path)
    ).orderBy("doc_id")
    expected = [rows[0][1], "Two. Stop.", "As Done."]
    assert [row.text for row in deduped_df.collect()] == expected


def test_line_dedup_and_decontamination_fully_remove_repeated_leak(spark, tmp_path):
    item = f"{' '.join(words('opening', 14))}. {prose('rest', 34)}"
    rows = [
        (1, f"One. {item} End."),
        (2, f"Two. {item} Stop."),
        (3, f"As {item} Done."),
    ]
    rows += [(4, f"So {item.replace('. ', '. Aside. ', 1)} Over.")]
    archive = write_corpus_archive(spark, tmp_path, rows, item)
    deduped_df = corpus_pipeline.dedup_lines(
        spark, read_table(spark, archive, "documents"), archive
    )
    clean_df = corpus_pipeline.decontaminate(spark, deduped_df, archive)
    remaining = sorted((row.doc_id, row.text) for row in clean_df.collect())
    assert remaining == [(2, "Two. Stop."), (3, "As Done.")]


def test_line_dedup_preserves_edge_case_rows(spark, tmp_path):
    documents_df = read_table(
        spark, write_corpus_archive(spark, tmp_path, EDGE_CASE_ROWS), "documents"
    )
    deduped_df = corpus_pipeline.dedup_lines(spark, documents_df, str(tmp_path))
    assert Counter(deduped_df.collect()) == Counter(documents_df.collect())


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_archive(spark, tmp_path, [])
    ).isEmpty()
