"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context, and the log
probabilities are summed. Tokens are words, identified by their 64-bit hashes. The probability is
factorized so that the cost of a prediction doesn't grow with the vocabulary size:

    P(token | context) = P(token class | context) * P(token | token class)

The most frequent tokens each have their own class. The rest are grouped by their two-letter suffix,
a strong signal of language and part of speech. A window network predicts the first factor, and the
second comes from exact corpus-wide word counts. The counts stay in a table: only those of the most
frequent words are broadcast, and a document's remaining words are looked up with a join.

Counting, training and scoring each scan every token without shuffling any text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.averaging import REPLICA_SCHEMA, average_replicas, serialize_replica
from quotelake.llm.documents import (
    WorkerCache,
    doc_id,
    per_text,
    iter_text_batches,
    to_utf8_bytes,
)
from quotelake.llm.terms import Characters, Terms, hash_to_slots
from quotelake.llm.window_network import Architecture, WindowNetwork
from quotelake.operators.joins import lookup_join
from quotelake.sources.scratch import materialize

_TOKENS_PER_STEP = 2048
# Embedding id for positions before the start or after the end of a text.
_PADDING_ID = 0
_SCORE_SCHEMA = "n_tokens bigint, pseudo_log_likelihood double, rare_words array<bigint>, uses array<bigint>"


class Vocabulary(NamedTuple):
    """The top `words` and their `counts` by descending frequency, plus the mass of each class.

    `unseen_counts` holds the pseudo-count of an unseen word, indexed by suffix id.
    """

    words: np.ndarray
    counts: np.ndarray
    unseen_counts: np.ndarray
    class_masses: np.ndarray


@dataclass(frozen=True)
class Tokens(Terms):
    """Words with their suffix ids (`endings`) and vocabulary `ranks` (-1 if out of vocabulary)."""

    endings: np.ndarray
    ranks: np.ndarray


@dataclass(frozen=True)
class MaskedModel:
    """A trained model, broadcast without its `word_counts` table (`word`, `ending`, `n`)."""

    architecture: Architecture
    vocabulary: Vocabulary
    parameters: np.ndarray
    word_counts: DataFrame | None = None

    def tokens_of(self, texts: list[bytes]) -> Tokens:
        """Tokenize the texts into words."""
        words, suffixes = _tokenize_words(texts, self.architecture)
        return Tokens(
            **vars(words), endings=suffixes, ranks=self._ranks.get_indexer(words.hashes)
        )

    def classes(self, tokens: Tokens) -> np.ndarray:
        """Return the class id of each token."""
        return self._own_or_ending(tokens, self.architecture.n_classes)

    def contexts(self, tokens: Tokens) -> np.ndarray:
        """Return the embedding ids of each token's context window within its text.

        Tokens too rare to have their own embedding fall back to their suffix embedding.
        """
        radius = self.architecture.reach
        n_embeddings = self.architecture.n_embeddings
        positions = np.arange(len(tokens)) + radius * (tokens.text_no + 1)
        padded_ids = np.full(len(tokens) + radius * len(tokens.bounds), _PADDING_ID)
        padded_ids[positions] = (
            _PADDING_ID + 1 + self._own_or_ending(tokens, n_embeddings - 1)
        )
        columns = [
            padded_ids[positions + offset]
            for offset in range(-radius, radius + 1)
            if offset
        ]
        return np.stack(columns, axis=1)

    def log_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return log P(token | context) per token, treating out-of-vocabulary words as unseen."""
        network = WindowNetwork(self.architecture, self.parameters)
        contexts = self.contexts(tokens)
        classes = self.classes(tokens)
        in_vocabulary = tokens.ranks >= 0
        counts = self.vocabulary.unseen_counts[tokens.endings]
        counts[in_vocabulary] = self.vocabulary.counts[tokens.ranks[in_vocabulary]]
        log_probs = np.log(counts / self.vocabulary.class_masses[classes])
        for start in range(0, len(tokens), _TOKENS_PER_STEP):
            batch = slice(start, start + _TOKENS_PER_STEP)
            log_probs[batch] += network.log_probabilities(
                contexts[batch], classes[batch]
            )
        return log_probs

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.vocabulary.words)

    def _own_or_ending(self, tokens: Tokens, n_ids: int) -> np.ndarray:
        word_ids = self.architecture.n_endings + tokens.ranks
        return np.where(
            (tokens.ranks >= 0) & (word_ids < n_ids), word_ids, tokens.endings
        )


def train_masked_model(
    documents: DataFrame,
    architecture: Architecture = Architecture(),
    n_unseen_words: int = 2**21,
    epochs: int = 1,
    seed: int = 0,
    n_broadcast_words: int = 2**18,
) -> MaskedModel:
    """Train a model on all `documents`, reserving mass for at least `n_unseen_words` unseen words.

    In each epoch, every partition trains a replica of the network on all its tokens, and the
    replicas are averaged. The result therefore depends slightly on the partitioning, but not on
    `n_broadcast_words`. Null and empty texts contribute nothing, and duplicate rows are counted
    each time. If the corpus has no tokens, all words are equally likely.
    """
    texts = documents.select(to_utf8_bytes().alias("text"))
    counts = materialize(_count_words(texts, architecture))
    vocabulary = _build_vocabulary(
        counts, architecture, n_unseen_words, n_broadcast_words
    )
    class_priors = vocabulary.class_masses / vocabulary.class_masses.sum()
    initial_parameters = architecture.untrained(class_priors, seed)
    model = MaskedModel(architecture, vocabulary, initial_parameters, counts)
    for epoch in range(epochs):
        replicas = _train_replicas(texts, model, seed + epoch)
        model = replace(model, parameters=average_replicas(replicas, model.parameters))
    return model


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `pseudo_log_likelihood` (nats) and `pseudo_perplexity` per row.

    Null texts and texts with no words get a log-likelihood of 0 and a null perplexity. Long texts
    are not truncated, and rows with null or duplicate ids are scored normally. Other columns are
    ignored.
    """
    model_cache = _broadcast_model(documents.sparkSession, model)

    def score_batch(texts: list[bytes]) -> list[tuple]:
        tokens = model_cache.get().tokens_of(texts)
        log_likelihoods = tokens.sums(model_cache.get().log_probabilities(tokens))
        by_text = zip(
            tokens.split(tokens.hashes.view(np.int64)), tokens.split(tokens.ranks < 0)
        )
        rare_counts = (
            np.unique(words[is_rare], return_counts=True) for words, is_rare in by_text
        )
        return list(zip(tokens.counts(), log_likelihoods, *zip(*rare_counts)))

    row_id = F.monotonically_increasing_id().alias("row_no")
    scored = documents.select(
        doc_id(), per_text(score_batch, _SCORE_SCHEMA).alias("score")
    )
    scored = materialize(scored.select(row_id, "doc_id", "score.*"))
    log_likelihood = F.col("pseudo_log_likelihood") + F.zeroifnull("gain")
    mean_log_likelihood = F.try_divide("pseudo_log_likelihood", "n_tokens")
    return (
        scored.join(
            _rare_word_gains(scored, model).hint("shuffle_hash"), "row_no", "left"
        )
        .select("doc_id", "n_tokens", log_likelihood.alias("pseudo_log_likelihood"))
        .withColumn("pseudo_perplexity", F.exp(-mean_log_likelihood))
    )


def _rare_word_gains(scored: DataFrame, model: MaskedModel) -> DataFrame:
    """Return each row's `gain` in nats from using the actual counts of words scored as unseen."""
    rare_counts = F.inline(F.arrays_zip("rare_words", "uses")).alias("word", "uses")
    unseen_count = F.get(F.lit(model.vocabulary.unseen_counts.tolist()), "ending")
    return (
        lookup_join(scored.select("row_no", rare_counts), model.word_counts, ["word"])
        .groupBy("row_no")
        .agg(F.sum(F.col("uses") * F.log(F.col("n") / unseen_count)).alias("gain"))
    )


def _tokenize_words(
    texts: list[bytes], architecture: Architecture
) -> tuple[Terms, np.ndarray]:
    """Return the words in `texts` and their suffix ids."""
    characters = Characters(texts)
    words = characters.words()
    return words, hash_to_slots(characters.endings(words), architecture.n_endings)


def _iter_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    return (texts for batch in batches for texts in iter_text_batches(batch["text"]))


def _count_words(texts: DataFrame, architecture: Architecture) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_batch in _iter_texts(batches):
            words, suffixes = _tokenize_words(text_batch, architecture)
            tokens = pa.table({"word": words.hashes.view(np.int64), "ending": suffixes})
            grouped = tokens.group_by(["word", "ending"], use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    return (
        texts.mapInArrow(
            count_partition, "word bigint, ending bigint, count_all bigint"
        )
        .groupBy("word")
        .agg(F.min("ending").cast("int").alias("ending"), F.sum("count_all").alias("n"))
    )


def _build_vocabulary(
    counts: DataFrame, architecture: Architecture, n_unseen_words: int, n_words: int
) -> Vocabulary:
    """Build a vocabulary of the top `n_words` words, or more if the network distinguishes more."""
    n_suffixes = architecture.n_endings
    n_classes = architecture.n_classes
    n_words = max(n_words, architecture.n_embeddings, n_classes)
    top_words = counts.orderBy(F.desc("n"), "word").limit(n_words).toArrow()
    words, suffixes, top_counts = (
        top_words[name].to_numpy() for name in ("word", "ending", "n")
    )

    masses = np.zeros(n_classes)
    n_singletons = np.zeros(n_suffixes)
    totals = counts.groupBy("ending").agg(F.sum("n"), F.count_if(F.col("n") == 1))
    for suffix, mass, singleton_count in totals.collect():
        masses[suffix], n_singletons[suffix] = mass, singleton_count
    word_class_counts = top_counts[: n_classes - n_suffixes]
    np.subtract.at(masses, suffixes[: len(word_class_counts)], word_class_counts)
    # Give empty classes an epsilon mass, since the network takes its logarithm.
    masses[n_suffixes:] = np.finfo(np.float64).eps
    masses[n_suffixes : n_suffixes + len(word_class_counts)] = word_class_counts

    # Good-Turing smoothing: each class reserves the mass of its singletons for unseen words.
    unseen_masses = n_singletons + 1 / n_suffixes
    masses[:n_suffixes] += unseen_masses
    unseen_counts = unseen_masses / (n_singletons + n_unseen_words / n_suffixes)
    return Vocabulary(words.view(np.uint64), top_counts, unseen_counts, masses)


def _train_replicas(texts: DataFrame, model: MaskedModel, seed: int) -> DataFrame:
    model_cache = _broadcast_model(texts.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_model = model_cache.get()
        rng = np.random.default_rng(seed)
        n_tokens = 0
        network = WindowNetwork(base_model.architecture, base_model.parameters)
        for tokens in map(base_model.tokens_of, _iter_texts(batches)):
            contexts = base_model.contexts(tokens)
            classes = base_model.classes(tokens)
            n_steps = -(-len(tokens) // _TOKENS_PER_STEP)
            # Stride across the whole batch so that no step overfits to a single document.
            for step in rng.permutation(n_steps):
                network.learn(contexts[step::n_steps].copy(), classes[step::n_steps])
            n_tokens += len(tokens)
        yield serialize_replica(network.parameters, n_tokens)

    return texts.mapInArrow(train_partition, REPLICA_SCHEMA)


def _broadcast_model(
    spark: SparkSession, model: MaskedModel
) -> WorkerCache[MaskedModel]:
    architecture = model.architecture

    def rebuild(parameters: np.ndarray, *vocabulary: np.ndarray) -> MaskedModel:
        return MaskedModel(architecture, Vocabulary(*vocabulary), parameters)

    return WorkerCache(spark, rebuild, model.parameters, *model.vocabulary)
