"""Text quality signals: word ratios for the labellers and hashed features for the classifier.

None of the signals depend on a language-specific vocabulary.
"""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from quotelake.llm.label_model import ABSTAIN, ACCEPT, REJECT
from quotelake.llm.terms import Characters, mix, hash_to_slots

# Unicode classifies these as punctuation, but they are rare in prose.
_MARKUP = "#%&*@\\_{}"


class WordFeatures:
    """Per-word features for a batch of texts. A word's gap is the separator text that follows it."""

    def __init__(self, texts: Sequence[bytes]):
        self.characters = characters = Characters(texts)
        self.words = words = characters.words()
        starts = words.starts + characters.bounds[words.text_no]
        self.lengths = words.ends - words.starts
        self._ends = starts + self.lengths
        text_ends = characters.bounds[words.text_no + 1]
        next_starts = np.append(starts[1:], characters.bounds[-1])
        self.gap_lengths = np.minimum(next_starts, text_ends) - self._ends

        is_upper = characters.map(str.isupper)
        self.is_capitalised = is_upper[starts]
        self.is_shouted = (
            self.is_capitalised & is_upper[self._ends - 1] & (self.lengths > 1)
        )

        self._in_text = words.hashes + mix(words.text_no.astype(np.uint64))
        has_previous = np.arange(len(words)) > words.bounds[words.text_no]
        previous = np.roll(self._in_text, 1) * has_previous
        self.repeats_previous = self._in_text == previous
        self.repeats_pair = pd.Index(mix(previous) + self._in_text).duplicated()

    def repeats_word(self) -> np.ndarray:
        """Return a mask of the words that occurred earlier in the same text."""
        return pd.Index(self._in_text).duplicated()

    def gap_has(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Return a mask of the words whose gap contains a character matching `predicate`."""
        matches = np.append(
            np.flatnonzero(self.characters.map(predicate)), self.characters.bounds[-1]
        )
        return (
            matches[np.searchsorted(matches, self._ends)]
            < self._ends + self.gap_lengths
        )

    def features(self, n_features: int) -> np.ndarray:
        """Return four hashed features per word: identity, shape, gap and repetition flags."""
        shape = (
            np.minimum(self.lengths, 12) << 2
            | self.is_capitalised << 1
            | self.is_shouted
        )
        code_points = self.characters.points
        has_second_char = self.gap_lengths > 1
        gap = (
            code_points[self._ends] << 21
            | code_points.take(self._ends + 1, mode="clip") * has_second_char
        )
        repeat_flags = self.repeats_previous << 1 | self.repeats_pair
        raw_features = [self.words.hashes, shape, gap, repeat_flags]
        tagged = [
            values.astype(np.uint64) << 2 | tag
            for tag, values in enumerate(raw_features)
        ]
        return hash_to_slots(mix(np.stack(tagged, axis=1)), n_features).astype(np.int32)


class Labeller(NamedTuple):
    """A labelling function based on the fraction of words that `flags` marks as low quality.

    It accepts a text if the fraction is at most `accept_to` and rejects it if the fraction is at
    least `reject_from`. It abstains in between, and on texts with fewer than `min_words` words.
    """

    name: str
    flags: Callable[[WordFeatures], np.ndarray]
    accept_to: float
    reject_from: float
    min_words: int = 4

    def votes(self, batch: WordFeatures) -> np.ndarray:
        """Return the vote for each text in the batch."""
        n_words = batch.words.counts()
        fraction = batch.words.sums(self.flags(batch)) / np.maximum(n_words, 1)
        cases = [
            n_words < self.min_words,
            fraction >= self.reject_from,
            fraction <= self.accept_to,
        ]
        return np.select(cases, [ABSTAIN, REJECT, ACCEPT], ABSTAIN)


def _is_symbol(character: str) -> bool:
    return unicodedata.category(character)[0] == "S" or character in _MARKUP


# The labellers overlap by design: each kind of low-quality text triggers several of them, which
# lets the label model estimate their accuracy.
LABELLERS = (
    Labeller("symbols", lambda batch: batch.gap_has(_is_symbol), 0.05, 0.3),
    Labeller(
        "exclamations", lambda batch: batch.gap_has(lambda char: char in "!?"), 0.1, 0.4
    ),
    Labeller(
        "punctuation", lambda batch: batch.gap_lengths > 1, 0.35, 0.7, min_words=12
    ),
    Labeller("wide_gaps", lambda batch: batch.gap_lengths > 2, 0.1, 0.4),
    Labeller("shouting", lambda batch: batch.is_shouted, 0.1, 0.4),
    Labeller(
        "long_words_only", lambda batch: batch.lengths > 4, 0.7, 0.8, min_words=30
    ),
    Labeller("stutter", lambda batch: batch.repeats_previous, 0.05, 0.3, min_words=8),
    Labeller(
        "repeated_pairs", lambda batch: batch.repeats_pair, 0.3, 0.55, min_words=8
    ),
    Labeller("repeated_words", WordFeatures.repeats_word, 0.6, 0.85, min_words=8),
)
