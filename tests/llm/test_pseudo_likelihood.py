"""Tests for the masked language model: gradients, probabilities and held-out performance."""

import random

import numpy as np
import pytest

from quotelake.llm.pseudo_likelihood import score_documents, train_masked_model
from quotelake.llm.queries import pseudo_likelihoods
from quotelake.llm.window_network import Architecture, WindowNetwork
from quotelake.sources.archive import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents_table

N_UNSEEN_WORDS = 2**14


def generate_bracket_text(seed, n_pairs=400):
    """Generate random pairs of matching open/close tokens.

    Open tokens are predictable only from the right context, and close tokens only from the left.
    """
    return " ".join(
        f"open{k} close{k}" for k in random.Random(seed).choices(range(8), k=n_pairs)
    )


def mean_token_log_likelihood(scores_df):
    return scores_df.selectExpr("sum(pseudo_log_likelihood) / sum(n_tokens)").first()[0]


@pytest.fixture(scope="module")
def model(spark):
    documents_df = documents_table(
        spark, [(seed, generate_bracket_text(seed)) for seed in range(300)]
    )
    return train_masked_model(documents_df, n_unseen_words=N_UNSEEN_WORDS, epochs=2)


def test_gradient_matches_finite_differences():
    architecture = Architecture(
        1, n_embeddings=5, embedding_size=2, hidden_size=3, n_classes=4
    )
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=len(architecture.untrained(np.ones(4), 0)))
    examples = rng.integers(5, size=(20, 2)), rng.integers(4, size=20)

    def loss(delta):
        return (
            -WindowNetwork(architecture, parameters + delta)
            .log_probabilities(*examples)
            .sum()
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(parameters))
    ]
    gradient = WindowNetwork(architecture, parameters).gradient(*examples)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_token_probabilities_sum_to_one(model):
    contexts = model.contexts(model.tokens_of([b"open1 close1 unseen open2"]))
    network = WindowNetwork(model.architecture, model.parameters)
    vocabulary = model.vocabulary
    n_endings = model.architecture.n_endings
    seen_tokens = model.tokens_of([generate_bracket_text(0).encode()])
    word_hashes, indices = np.unique(seen_tokens.hashes, return_index=True)
    assert (
        len(word_hashes)
        == model.word_counts.filter("n > 1").count()
        == model.word_counts.count()
    )
    classes = np.append(model.classes(seen_tokens)[indices], np.arange(n_endings))
    unseen_mass = vocabulary.unseen_counts * N_UNSEEN_WORDS / n_endings
    counts = np.append(vocabulary.counts[seen_tokens.ranks[indices]], unseen_mass)
    within_class_probs = counts / vocabulary.class_masses[classes]
    for context in contexts:
        class_log_probs = network.log_probabilities(
            np.tile(context, (len(classes), 1)), classes
        )
        assert np.exp(class_log_probs) @ within_class_probs == pytest.approx(
            1, abs=1e-4
        )


def test_words_with_same_suffix_are_counted_separately(spark):
    rows = [(doc_id, f"w{doc_id}on") for doc_id in range(6000)]
    documents_df = documents_table(spark, [*rows, (-1, generate_bracket_text(0))])
    scores_df = score_documents(
        documents_df, train_masked_model(documents_df, epochs=0)
    )
    singleton_scores = [
        row.pseudo_log_likelihood for row in scores_df.filter("doc_id >= 0").collect()
    ]
    assert len(singleton_scores) == len(rows) and np.ptp(singleton_scores) < 1e-4


def test_joined_and_broadcast_word_counts_give_same_scores(spark, as_if_large):
    texts = [f"w{n}on w{n // 2}on w{n}on w{n % 7}ly w{n}ed" for n in range(5000)]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    train_df = documents_table(spark, rows[100:])
    eval_df = documents_table(spark, rows)
    models = (
        train_masked_model(train_df, epochs=0, n_broadcast_words=n) for n in (1, 20_000)
    )
    joined_scores, broadcast_scores = (
        [
            row.pseudo_log_likelihood
            for row in score_documents(eval_df, lm).sort("doc_id").collect()
        ]
        for lm in models
    )
    assert len(joined_scores) == len(rows) and joined_scores == pytest.approx(
        broadcast_scores
    )


def test_predicts_held_out_tokens_from_left_and_right_context(model):
    held_out = model.tokens_of([generate_bracket_text("held out").encode()])
    probabilities = np.exp(model.log_probabilities(held_out))
    assert probabilities[0::2].mean() > 0.8 and probabilities[1::2].mean() > 0.8


def test_score_is_sum_of_masked_token_log_probabilities(spark, model):
    tokens_by_id = {
        doc_id: generate_bracket_text(-doc_id, doc_id).split()[:-1]
        for doc_id in range(1, 7)
    }
    rows = [(doc_id, " ".join(tokens)) for doc_id, tokens in tokens_by_id.items()]
    for row in score_documents(documents_table(spark, rows), model).collect():
        tokens, expected = tokens_by_id[row.doc_id], 0
        for pos in range(len(tokens)):
            window = " ".join(tokens[max(pos - 2, 0) : pos + 3])
            expected += model.log_probabilities(model.tokens_of([window.encode()]))[
                min(pos, 2)
            ]
        assert row.n_tokens == len(tokens)
        assert row.pseudo_log_likelihood == pytest.approx(expected, rel=1e-4)
        assert row.pseudo_perplexity == pytest.approx(
            np.exp(-expected / len(tokens)), rel=1e-4
        )


def test_trains_on_and_scores_edge_case_rows(spark):
    documents_df = documents_table(spark, EDGE_CASE_ROWS)
    trained_model = train_masked_model(documents_df, n_unseen_words=N_UNSEEN_WORDS)
    rows = score_documents(documents_df, trained_model).collect()
    by_id = {row.doc_id: tuple(row)[1:] for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and by_id[9007][0] == 100_000
    assert by_id[9001] == by_id[9002] == by_id[9005] == (0, 0.0, None)
    assert all(np.isfinite(row.pseudo_log_likelihood) for row in rows)


def test_empty_training_set_gives_uniform_distribution(spark):
    empty_df = documents_table(spark, [])
    untrained_model = train_masked_model(empty_df, n_unseen_words=N_UNSEEN_WORDS)
    assert score_documents(empty_df, untrained_model).isEmpty()
    scores_df = score_documents(
        documents_table(spark, [(1, "any three words")]), untrained_model
    )
    assert scores_df.first().pseudo_perplexity == pytest.approx(
        N_UNSEEN_WORDS, rel=1e-4
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_archive):
    documents_df = read_table(spark, sample_archive, "documents")
    train_df = documents_df.filter("doc_id < 800")
    held_out_df = documents_df.filter("doc_id >= 800")
    models = (train_masked_model(train_df, epochs=epochs) for epochs in (0, 1))
    unigram_score, context_score = (
        mean_token_log_likelihood(score_documents(held_out_df, lm)) for lm in models
    )
    assert context_score - unigram_score > 0.1


def test_query_scores_every_document(spark, sample_archive):
    scores_df = pseudo_likelihoods(spark, sample_archive).filter(
        "pseudo_log_likelihood <= 0"
    )
    assert scores_df.count() == read_table(spark, sample_archive, "documents").count()
