"""Winnowing (Schleimer et al., 2003) over the lines and words of a batch of texts.

A *window* is the shortest run, starting at a given line or word, that is long enough to count as a
duplicate. Its fingerprint is its minimum line or word n-gram hash, so identical runs always share a
fingerprint. Windows that select the same position are merged into a *stretch*.

Word windows ignore line and sentence boundaries, so a duplicate passage is detected regardless of
its position or line wrapping. Words are whitespace-delimited tokens.
"""

from dataclasses import dataclass
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from quotelake.llm.terms import mix, range_hashes

WINNOWED_SCHEMA = (
    "fingerprints array<bigint>, hashes array<bigint>, extents array<bigint>, "
    "line_hashes array<bigint>, line_extents array<bigint>"
)
HASHED_SCHEMA = "hashes array<bigint>, extents array<bigint>"
RUNS_SCHEMA = "array<struct<first_line: int, last_line: int, start: int, end: int>>"

# An extent is a packed integer: the start word index, then the word count in this many low bits.
_LENGTH_BITS = 32
_SPACE, _LINE_FEED, _TAB, _RETURN = b" \n\t\r"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds at which a repeated run of text counts as a duplicate.

    A run of whole lines qualifies if it has at least `min_lines` lines or `min_chars` characters.
    A run of at least `min_passage_words` words also qualifies, regardless of start position and
    whitespace. Set `min_passage_words` to `None` to compare whole lines only.

    A single short repeated line, such as a heading, is ignored unless it is boilerplate: it has at
    least `min_boilerplate_words` words and appears in `min_boilerplate_documents` or more documents.
    """

    min_lines: int = 3
    min_chars: int = 100
    min_passage_words: int | None = 25
    min_boilerplate_words: int = 5
    min_boilerplate_documents: int = 20

    def __post_init__(self):
        if min(self.thresholds) < 1:
            raise ValueError(
                "min_lines, min_chars and min_passage_words must be at least 1"
            )
        if self.min_boilerplate_documents < 2:
            raise ValueError("min_boilerplate_documents must be at least 2")

    @property
    def thresholds(self) -> tuple[int, int, float]:
        """The minimum line, whole-line character and word counts at which a run qualifies."""
        min_words = inf if self.min_passage_words is None else self.min_passage_words
        return self.min_lines, self.min_chars, min_words


class _Windows(NamedTuple):
    """Sliding windows over line or word `hashes`. Item `i` spans words `bounds[i]:bounds[i + 1]`.

    `firsts` and `lasts` hold each window's inclusive index range. A window is extended up to
    `farthest`, as long as it would not qualify without its first item. A duplicate run is the union
    of these extensions.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    farthest: np.ndarray
    fingerprint_size: int

    def stretches(self) -> tuple[np.ndarray, ...]:
        """Return the fingerprint, hash, and start and end word offsets of each stretch."""
        size = self.fingerprint_size
        positions = np.arange(len(self.hashes) - size + 1)
        ngram_hashes = range_hashes(self.hashes, positions, positions + size)
        min_indices = _window_argmin(ngram_hashes, self.firsts, self.lasts - size + 1)
        # The selected positions are non-decreasing from one window to the next.
        edges = np.flatnonzero(np.diff(min_indices, prepend=-1, append=-1) != 0)
        starts = self.firsts[edges[:-1]]
        ends = self.farthest[edges[1:] - 1] + 1
        return ngram_hashes[min_indices[edges[:-1]]], *self._hashed(starts, ends)

    def extensions(self, max_ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the hash and word offsets of each extension with `end <= max_ends[start]`."""
        candidates = np.flatnonzero(
            self.bounds[self.lasts + 1] <= max_ends[self.bounds[self.firsts]]
        )
        farthest = self.farthest[candidates]
        counts = farthest - self.lasts[candidates] + 1
        starts = np.repeat(self.firsts[candidates], counts)
        ends = np.repeat(farthest + 2 - np.cumsum(counts), counts) + np.arange(
            len(starts)
        )
        is_within = self.bounds[ends] <= max_ends[self.bounds[starts]]
        return self._hashed(starts[is_within], ends[is_within])

    def _hashed(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        return (
            range_hashes(self.hashes, starts, ends),
            self.bounds[starts],
            self.bounds[ends],
        )


class _TokenizedBatch:
    """Concatenated, tokenized texts. Text `n` spans words `bounds[n]:bounds[n + 1]`."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join([*texts, b""])
        self.octets = octets = np.frombuffer(self.data, np.uint8)
        is_whitespace = (octets == _SPACE) | ((octets >= _TAB) & (octets <= _RETURN))
        edges = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.line_starts = np.append(0, np.flatnonzero(octets == _LINE_FEED) + 1)
        self.origins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.origins)

    def windows(
        self, lines: tuple[np.ndarray, ...], rule: MatchCriteria
    ) -> list[_Windows]:
        """Return the line windows, plus the word windows if `rule` enables passage matching."""
        n_words = rule.min_passage_words
        word_windows = [self._word_windows(n_words)] if n_words else []
        return [self._line_windows(lines, rule), *word_windows]

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, word offsets and character counts of the non-blank lines."""
        bounds = np.unique(np.searchsorted(self.starts, self.line_starts))
        spans = map(
            slice, self.starts[bounds[:-1]].tolist(), self.ends[bounds[1:] - 1].tolist()
        )
        contents = [self.data[span] for span in spans]
        n_chars = np.fromiter(
            (len(line.decode(errors="replace")) for line in contents), np.int64
        )
        return np.fromiter(map(xxh64_intdigest, contents), np.uint64), bounds, n_chars

    def reach(self, extents: pa.Array) -> np.ndarray:
        """Return, for each word, the maximum end of the `extents` that start at or before it."""
        starts, lengths = np.divmod(extents.flatten().to_numpy(), 1 << _LENGTH_BITS)
        starts += np.repeat(
            self.bounds[:-1], extents.value_lengths().fill_null(0).to_numpy()
        )
        ends = np.zeros(len(self.starts), np.int64)
        np.maximum.at(ends, starts, starts + lengths)
        return np.maximum.accumulate(ends)

    def by_text(self, parts: list[tuple[np.ndarray, ...]]) -> list[tuple]:
        """Group hashes and packed extents by text. Each part is `(*hashes, starts, ends)`."""
        *hashes, starts, ends = map(np.concatenate, zip(*parts))
        text_offsets = self.bounds[self.text_of(starts)]
        extents = ((starts - text_offsets) << _LENGTH_BITS) + ends - starts
        order = np.argsort(starts, kind="stable")
        columns = [column[order].view(np.int64) for column in (*hashes, extents)]
        return [
            tuple(column[span] for column in columns)
            for span in self.shares(starts[order])
        ]

    def shares(self, word_indices: np.ndarray) -> list[slice]:
        """Return the slice of the sorted `word_indices` that belongs to each text."""
        edges = np.searchsorted(word_indices, self.bounds).tolist()
        return list(map(slice, edges, edges[1:]))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def _line_windows(
        self, lines: tuple[np.ndarray, ...], rule: MatchCriteria
    ) -> _Windows:
        hashes, bounds, n_chars = lines
        min_lines, min_chars, min_words = rule.thresholds
        text_ends = np.searchsorted(bounds, self.bounds)[self.text_of(bounds[:-1]) + 1]
        lasts = np.minimum(
            np.arange(len(hashes)) + min_lines - 1,
            _find_window_ends(n_chars, min_chars),
        )
        next_lasts = np.minimum(np.append(lasts, len(hashes))[1:], text_ends)
        firsts = np.flatnonzero(lasts < text_ends)
        # Skip windows with enough words for a passage; the word windows already cover them.
        firsts = firsts[bounds[lasts[firsts] + 1] - bounds[firsts] < min_words]
        farthest = np.maximum(lasts, next_lasts - 1)
        return _Windows(hashes, bounds, firsts, lasts[firsts], farthest[firsts], 1)

    def _word_windows(self, n_words: int) -> _Windows:
        hashes = self._word_hashes()
        bounds = np.arange(len(hashes) + 1)
        text_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        firsts = np.flatnonzero(bounds[:-1] + n_words <= text_ends)
        lasts = firsts + n_words - 1
        # Shorter n-grams add false candidates, longer ones add fingerprints. Results are the same.
        return _Windows(hashes, bounds, firsts, lasts, lasts, n_words // 3 + 1)

    def _word_hashes(self) -> np.ndarray:
        """Hash each word's length and bytes, reading in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hash_blocks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            return mix(
                blocks[positions]
                << (np.maximum(8 - n_remaining, 0) * 8).view(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        counts = (lengths[long_words] - 1) // 8
        bounds = np.append(0, np.cumsum(counts))
        word_indices = np.repeat(long_words, counts)
        offsets = 8 * (
            np.arange(len(word_indices)) - np.repeat(bounds[:-1], counts) + 1
        )
        tail_hashes = hash_blocks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += range_hashes(tail_hashes, bounds[:-1], bounds[1:])
        return hashes


def winnow(texts: list[bytes], rule: MatchCriteria) -> list[tuple]:
    """Return each text's stretches and candidate boilerplate lines as `WINNOWED_SCHEMA`."""
    batch = _TokenizedBatch(texts)
    hashes, bounds, n_chars = lines = batch.lines()
    stretches = batch.by_text(
        [windows.stretches() for windows in batch.windows(lines, rule)]
    )
    has_min_words = np.diff(bounds) >= rule.min_boilerplate_words
    indices = np.flatnonzero(has_min_words & (n_chars < rule.min_chars))
    short_lines = batch.by_text(
        [(hashes[indices], bounds[indices], bounds[indices + 1])]
    )
    return [
        stretch_cols + line_cols
        for stretch_cols, line_cols in zip(stretches, short_lines)
    ]


def extensions_within(
    texts: list[bytes], extents: pa.Array, rule: MatchCriteria
) -> list[tuple]:
    """Return each text's extensions contained in one of its `extents`, as `HASHED_SCHEMA`."""
    batch = _TokenizedBatch(texts)
    max_ends = batch.reach(extents)
    lines = batch.lines()
    return batch.by_text(
        [windows.extensions(max_ends) for windows in batch.windows(lines, rule)]
    )


def merged_runs(
    texts: list[bytes], extents: pa.Array, rule: MatchCriteria
) -> list[list[tuple]]:
    """Merge each text's overlapping or adjacent `extents` into runs, returned as `RUNS_SCHEMA`.

    A run includes the surrounding whitespace on its lines, except for one separator on each side.
    Unrelated lines often start or end with the same word, so a single word that spills into a
    neighbouring line is trimmed if the passage still qualifies without it.
    """
    batch = _TokenizedBatch(texts)
    is_covered = batch.reach(extents) > np.arange(len(batch.starts))
    continues_run = np.append(is_covered, False) & np.append(False, is_covered)
    continues_run[batch.bounds] = False
    firsts = np.flatnonzero(is_covered & ~continues_run[:-1])
    lasts = np.flatnonzero(is_covered & ~continues_run[1:])

    word_to_line = np.append(
        np.searchsorted(batch.line_starts, batch.starts, "right") - 1, -1
    )
    for edges, step in ((firsts, 1), (lasts, -1)):
        edge_lines = word_to_line[edges]
        is_lone_word = (word_to_line[edges - step] == edge_lines) & (
            word_to_line[edges + step] != edge_lines
        )
        edges += step * (is_lone_word & (lasts - firsts >= rule.thresholds[-1]))

    lines = word_to_line[np.stack([firsts, lasts])]
    ends_before = np.append(-1, batch.ends)
    starts_after = np.append(batch.starts, len(batch.data))
    starts = np.maximum(batch.line_starts[lines[0]], ends_before[firsts] + 1)
    ends = np.minimum(batch.line_starts[lines[1] + 1], starts_after[lasts + 1]) - 1
    text_offsets = batch.origins[batch.text_of(firsts)]
    lines -= np.searchsorted(batch.line_starts, text_offsets)
    runs = list(
        zip(
            *lines.tolist(),
            (starts - text_offsets).tolist(),
            (ends - text_offsets).tolist(),
        )
    )
    return [runs[span] for span in batch.shares(firsts)]


def _find_window_ends(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Return, for each start, the first index where the running sum reaches `threshold`."""
    prefix_sums = np.cumsum(sizes)
    return np.searchsorted(prefix_sums, prefix_sums - sizes + threshold)


def _window_argmin(
    hashes: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
) -> np.ndarray:
    """Return the index of each window's minimum hash, taking the leftmost on ties.

    Uses a sparse-table range minimum query: two spans of power-of-two width cover each window, and
    each level's minima are computed from the previous level.
    """
    min_indices = firsts.copy()
    sizes = lasts - firsts + 1
    max_size = int(sizes.max(initial=0))
    min_hashes = hashes
    offsets = np.zeros(len(hashes), np.min_scalar_type(max_size))
    width = 1
    while 2 * width <= max_size:
        is_right_lower = min_hashes[width:] < min_hashes[:-width]
        offsets = (
            is_right_lower * (offsets[width:] + width)
            + ~is_right_lower * offsets[:-width]
        )
        min_hashes = np.minimum(min_hashes[width:], min_hashes[:-width])
        width = 2 * width
        covered = np.flatnonzero((sizes >= width) & (sizes < 2 * width))
        left = firsts[covered]
        right = lasts[covered] - width + 1
        span_starts = np.where(min_hashes[right] < min_hashes[left], right, left)
        min_indices[covered] = span_starts + offsets[span_starts]
    return min_indices
