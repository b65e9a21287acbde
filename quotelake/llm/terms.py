"""Tokenize a batch of texts into words and word n-grams, stored as arrays of 64-bit hashes.

A word is a run of letters, marks and digits, or a single character of a script that is written
without spaces, such as Chinese. Each character is NFKC-normalized and case-folded before hashing.
"""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh64_intdigest

# An odd base is invertible modulo 2^64, so all words can share one table of powers.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


@dataclass(frozen=True)
class Terms:
    """Flattened terms for a batch of texts. Text `n` has the slice `bounds[n]:bounds[n + 1]`.

    `starts` and `ends` are code point offsets relative to the text that contains the term.
    """

    hashes: np.ndarray
    text_no: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def counts(self) -> np.ndarray:
        """Return the number of terms in each text."""
        return np.diff(self.bounds)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-term `values` for each text."""
        return np.bincount(self.text_no, values, len(self.bounds) - 1).astype(
            np.float64
        )

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """Split the per-term `values` into one array per text."""
        return np.split(values, self.bounds[1:-1])

    def ngrams(self, n: int) -> "Terms":
        """Return all n-grams of `n` consecutive terms, without crossing text boundaries."""
        size = max(len(self) - n + 1, 0)
        hashes = self.hashes[:size]
        for offset in range(1, n):
            hashes = mix(
                hashes * np.uint64(_BASE) + self.hashes[offset : offset + size]
            )
        start_indices = np.flatnonzero(self.text_no[:size] == self.text_no[n - 1 :])
        return Terms(
            hashes[start_indices],
            self.text_no[start_indices],
            self.starts[start_indices],
            self.ends[start_indices + n - 1],
            np.searchsorted(start_indices, self.bounds),
        )


class Characters:
    """Concatenated code points for a batch of texts, with a newline after each text."""

    def __init__(self, texts: Sequence[bytes]):
        decoded = [text.decode(errors="replace") + "\n" for text in texts]
        self.points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        self.bounds = np.cumsum([0, *map(len, decoded)])
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def map(
        self,
        func: Callable[[str], object],
        dtype: type = bool,
        indices: np.ndarray | None = None,
    ) -> np.ndarray:
        """Map all characters, or those at `indices`, calling `func` once per distinct character."""
        table = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        table[self._alphabet] = [func(chr(code_point)) for code_point in self._alphabet]
        return table.take(self.points if indices is None else self.points[indices])

    def endings(self, words: Terms) -> np.ndarray:
        """Hash the two-character suffix of each word."""
        last_indices = words.ends + self.bounds[words.text_no] - 1
        indices = np.stack(
            [last_indices - (words.ends - words.starts > 1), last_indices]
        )
        penultimate, last = self.map(_hash_letter, np.uint64, indices)
        return penultimate * np.uint64(_BASE) + last

    def words(self) -> Terms:
        """Split all texts into hashed words."""
        values = self.map(_hash_letter, np.uint64)
        is_letter = values != 0
        is_joinable = self.map(_joins_neighbours)
        is_continuation = is_joinable & np.roll(is_joinable, 1)
        starts = np.flatnonzero(is_letter & ~is_continuation)
        ends = np.flatnonzero(is_letter & ~np.roll(is_continuation, -1)) + 1

        values *= _powers(_BASE, len(values))
        hashes = (
            np.add.reduceat(values, starts)
            * _powers(_INVERSE_BASE, len(values))[starts]
        )
        bounds = np.searchsorted(starts, self.bounds)
        text_no = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        text_offsets = self.bounds[text_no]
        return Terms(
            mix(hashes), text_no, starts - text_offsets, ends - text_offsets, bounds
        )


def split_words(texts: Sequence[bytes]) -> Terms:
    """Split UTF-8 texts into hashed words."""
    return Characters(texts).words()


def mix(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a position-independent hash of each `[start, end)` slice of the unsigned `values`."""
    prefix_sums = _powers(_BASE, len(values) + 1)
    prefix_sums[1:] *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    range_sums = prefix_sums[ends] - prefix_sums[starts]
    lengths = (ends - starts).astype(np.uint64)
    return mix(range_sums * _powers(_INVERSE_BASE, len(values))[starts] + lengths)


def hash_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Map hashes uniformly to `[0, n_slots)`, using multiply-shift to avoid a slow division."""
    return ((hashes >> 32) * np.uint64(n_slots) >> 32).view(np.int64)


def in_dense_span(is_hit: np.ndarray, min_density: float) -> np.ndarray:
    """Flag positions that lie in any span whose fraction of hits is at least `min_density`."""
    # The tolerance keeps rounding errors from excluding a span exactly at the threshold.
    prefix_sums = np.concatenate([[0.0], np.cumsum(is_hit - min_density * (1 - 1e-6))])
    prefix_min = np.minimum.accumulate(prefix_sums)[:-1]
    suffix_max = np.maximum.accumulate(prefix_sums[::-1])[::-1][1:]
    return suffix_max >= prefix_min


def _is_letter(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def _joins_neighbours(character: str) -> bool:
    return _is_letter(character) and unicodedata.east_asian_width(character) != "W"


def _hash_letter(character: str) -> int:
    if not _is_letter(character):
        return 0
    return (
        xxh64_intdigest(unicodedata.normalize("NFKC", character).casefold().encode())
        | 1
    )


def _powers(base: int, count: int) -> np.ndarray:
    """Return `base**i` modulo 2^64 for `0 <= i < count`, via an outer product of short vectors."""
    width = 1024
    low = np.uint64(base) ** np.arange(width, dtype=np.uint64)
    high = np.uint64(base) ** np.arange(0, count, width, dtype=np.uint64)
    return np.outer(high, low).ravel()[:count]
