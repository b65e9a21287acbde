"""A weakly supervised quality classifier that needs no labelled data (Ratner et al., 2016).

1. Overlapping labelling functions vote on every document, and Spark counts the vote patterns.
2. A label model estimates each function's accuracy from those counts and produces soft labels.
3. The labels train a linear model on hashed features, which also covers texts where they abstain.

Only the third step uses a sample. Voting and scoring scan all documents without shuffling any text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.averaging import REPLICA_SCHEMA, average_replicas, serialize_replica
from quotelake.llm.documents import doc_id, per_text, to_utf8_bytes
from quotelake.llm.label_model import LabelModel, fit_label_model, sigmoid
from quotelake.llm.quality_signals import LABELLERS, Labeller, WordFeatures
from quotelake.operators.ranking import top_n

MAX_LABELLERS = 12
KEEP_THRESHOLD = 0.5

_EXAMPLES_PER_TASK = 4000
_STEPS = 40_000
_LEARNING_RATE = 1.0
# Added to the word count when averaging features, to shrink the evidence from very short texts.
_SHRINKAGE_WORDS = 6


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the classifier's `weights`, with the intercept last."""

    labels: LabelModel
    weights: np.ndarray


def train_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_examples: int = 20_000,
    n_features: int = 2**17,
) -> QualityModel:
    """Fit a label model on all `documents` and train a classifier on up to `max_examples` of them.

    Training examples are distinct texts sampled by hash, so the model is independent of ids and
    partitioning. Null texts are treated as empty. With no documents, the model predicts 0.5.
    """
    if not 1 <= len(labellers) <= MAX_LABELLERS or max_examples < 1:
        raise ValueError(f"needs 1 to {MAX_LABELLERS} labellers, and max_examples >= 1")
    votes = per_text(
        lambda texts: _apply_labellers(WordFeatures(texts), labellers).tolist(),
        "array<byte>",
    )
    pattern_counts = (
        documents.select(votes.alias("votes")).groupBy("votes").count().toArrow()
    )
    patterns = np.array(pattern_counts["votes"].to_pylist()).reshape(-1, len(labellers))
    counts = pattern_counts["count"].to_numpy()
    label_model = fit_label_model(patterns, counts)

    def build_examples(texts: list[bytes]) -> list[tuple]:
        batch, examples = WordFeatures(texts), []
        posteriors = label_model.posterior(_apply_labellers(batch, labellers))
        for posterior, word_features in zip(
            posteriors, batch.words.split(batch.features(n_features))
        ):
            features, freqs = np.unique(word_features, return_counts=True)
            examples.append(
                (posterior, features, freqs / (len(word_features) + _SHRINKAGE_WORDS))
            )
        return examples

    def train_replica(examples: pa.Table) -> pa.Table:
        weights = _fit_logistic_regression(examples.sort_by("draw"), n_features)
        return pa.Table.from_batches([serialize_replica(weights, examples.num_rows)])

    example = per_text(
        build_examples, "label double, features array<int>, shares array<double>"
    )
    replicas = (
        _sample_examples(documents, int(counts.sum()), max_examples)
        .select("task", "draw", example.alias("example"))
        .select("task", "draw", "example.*")
        .groupBy("task")
        .applyInArrow(train_replica, REPLICA_SCHEMA)
    )
    return QualityModel(
        label_model, average_replicas(replicas, np.zeros(n_features + 1, np.float32))
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `quality_score` (probability of high quality) and `kept` flag.

    Null texts and texts with no words score 0. Long texts are not truncated, and rows with null or
    duplicate ids are scored normally. Other columns are ignored, and empty input returns no rows.
    """
    score = _build_score_column(documents.sparkSession, model).alias("quality_score")
    return documents.select(doc_id(), score).withColumn(
        "kept", F.col("quality_score") >= threshold
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Filter `documents` to the rows that `score_quality` marks as kept, preserving all columns."""
    return documents.filter(
        _build_score_column(documents.sparkSession, model) >= threshold
    )


def _apply_labellers(batch: WordFeatures, labellers: Sequence[Labeller]) -> np.ndarray:
    return np.stack([labeller.votes(batch) for labeller in labellers], axis=1)


def _sample_examples(
    documents: DataFrame, n_documents: int, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` distinct texts, with their hash (`draw`) and assigned `task`."""
    n_tasks = max(1, min(n_documents, max_examples) // _EXAMPLES_PER_TASK)
    fraction = max_examples / max(n_documents, 1)
    sampled = (
        documents.select(to_utf8_bytes().alias("text"))
        .withColumn("draw", F.xxhash64("text"))
        .filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .withColumn("task", F.pmod("draw", n_tasks))
    )
    return top_n(sampled, ["task"], ["draw"], max_examples // n_tasks, "place")


def _fit_logistic_regression(examples: pa.Table, n_features: int) -> np.ndarray:
    """Fit a logistic regression to soft labels using SGD with linear learning rate decay."""
    labels = examples["label"].to_numpy()
    features = examples["features"].to_numpy()
    values = examples["shares"].to_numpy()
    weights, intercept = np.zeros(n_features), 0.0
    sample_indices = np.random.default_rng(0).integers(len(labels), size=_STEPS)
    for i, learning_rate in zip(sample_indices, np.linspace(_LEARNING_RATE, 0, _STEPS)):
        log_odds = intercept + weights[features[i]] @ values[i]
        step = learning_rate * (labels[i] - sigmoid(log_odds))
        weights[features[i]] += step * values[i]
        intercept += step
    return np.append(weights, intercept)


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_weights = spark.sparkContext.broadcast(model.weights)

    def score_batch(texts: list[bytes]) -> np.ndarray:
        batch = WordFeatures(texts)
        weights = broadcast_weights.value
        n_words = batch.words.counts()
        word_weights = weights.take(batch.features(len(weights) - 1))
        log_odds = weights[-1] + batch.words.sums(sum(word_weights.T)) / (
            n_words + _SHRINKAGE_WORDS
        )
        return np.where(n_words > 0, sigmoid(log_odds), 0.0)

    return per_text(score_batch, "double")
