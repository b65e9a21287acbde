"""Tests for the label model (on votes with known accuracies) and classifier (on held-out data)."""

from collections import Counter

import numpy as np
import pytest

from quotelake.llm.label_model import fit_label_model
from quotelake.llm.quality import drop_low_quality, score_quality, train_quality_model
from quotelake.llm.queries import quality_scores
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents_table,
    junk,
    prose,
)
from tests.support import collect_rows


def generate_mixed_quality_docs(seeds):
    """Generate one (doc_id, text) row per seed, with junk text for multiples of five."""
    return [
        (seed, (prose if seed % 5 else junk)(seed, 30 + seed * 7 % 300))
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    documents_df = documents_table(
        spark, generate_mixed_quality_docs(range(400)) + EDGE_CASE_ROWS
    )
    return train_quality_model(documents_df, max_examples=300)


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracy_on_good, accuracy_on_bad = np.array(
        [[0.98, 0.95, 0.7, 0.6, 0.9], [0.9, 0.5, 0.6, 0.55, 0.3]]
    )
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.8)

    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.03)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    predictions = label_model.posterior(votes) > 0.5, votes.sum(axis=1) >= 0
    model_accuracy, majority_accuracy = (
        (predicted == is_good[:, 0]).mean() for predicted in predictions
    )
    assert model_accuracy > majority_accuracy + 0.05


def test_classifier_rejects_unseen_junk_and_keeps_unseen_prose(spark, model):
    scored_rows = score_quality(
        documents_table(spark, generate_mixed_quality_docs(range(1000, 1200))), model
    ).collect()
    assert {row.doc_id for row in scored_rows if not row.kept} == set(
        range(1000, 1200, 5)
    )


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    documents_df = documents_table(
        spark, (generate_mixed_quality_docs(range(400)) + EDGE_CASE_ROWS)[::-1]
    ).repartition(5)
    retrained_model = train_quality_model(documents_df, max_examples=300)
    assert retrained_model.weights == pytest.approx(model.weights, abs=1e-4)


@pytest.mark.parametrize("n_copies", [0, 100])
def test_keeps_all_rows_of_clean_corpus(spark, n_copies):
    rows = [(i, prose(i, 1 + i * 7 % 400)) for i in range(200)] + [
        (0, prose(0, 90))
    ] * n_copies
    documents_df = documents_table(spark, rows)
    assert drop_low_quality(
        documents_df, train_quality_model(documents_df)
    ).count() == len(rows)


def test_drops_only_edge_case_rows_without_words(spark, model):
    documents_df = documents_table(spark, EDGE_CASE_ROWS)
    rows_with_words = [
        (*row, *CONFLICTING_COLUMNS)
        for row in EDGE_CASE_ROWS
        if any(map(str.isalpha, row[1] or ""))
    ]
    assert Counter(collect_rows(drop_low_quality(documents_df, model))) == Counter(
        rows_with_words
    )
    rejected_rows = score_quality(documents_df, model).filter("NOT kept").collect()
    assert [row.quality_score for row in rejected_rows] == [0.0] * (
        len(EDGE_CASE_ROWS) - len(rows_with_words)
    )


def test_empty_training_set_yields_neutral_model(spark):
    empty_df = documents_table(spark, [])
    untrained_model = train_quality_model(empty_df)
    assert score_quality(empty_df, untrained_model).isEmpty()
    assert collect_rows(
        score_quality(documents_table(spark, [(1, "text")]), untrained_model)
    ) == [(1, 0.5, True)]


def test_quality_scores_query_agrees_with_sample_labels(spark, sample_archive, ask):
    kept_by_doc_id = dict(
        collect_rows(quality_scores(spark, sample_archive).select("doc_id", "kept"))
    )
    labels = ask(
        "SELECT doc_id, quality FROM labels JOIN documents USING (doc_id) WHERE text > ''"
    )
    confusion_matrix = Counter(
        (quality, kept_by_doc_id[doc_id]) for doc_id, quality in collect_rows(labels)
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
