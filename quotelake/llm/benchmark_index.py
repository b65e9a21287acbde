"""Benchmark item index that tasks use for sliding-window contamination detection in documents."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from quotelake.llm.hamming import N_BITS, MultiIndex, bits_of, from_bits
from quotelake.llm.terms import Terms, in_dense_span, split_words

# Default shingle weight. Shingles that are common across items are down-weighted.
FULL_WEIGHT = 16
# Windows are fingerprinted in batches of about this many shingles to bound memory usage.
_SHINGLE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for matching a document window to a benchmark item of the same length.

    The weighted Jaccard similarity of their shingle multisets must be at least `min_similarity`.
    A `radius` below 64 also limits the Hamming distance between their SimHash fingerprints. Any
    such limit reduces recall: at a similarity of 0.5, fingerprints differ by 17 bits on average.

    Partial leaks are common, such as a question without its answers or a fragment left after
    deduplication. Lines of at least `min_line_words` words and sentences of at least
    `min_sentence_words` are therefore also matched individually, unless shared by different items.
    """

    shingle_words: int = 3
    radius: int = N_BITS
    min_similarity: float = 0.5
    min_line_words: int = 10
    min_sentence_words: int = 13

    def __post_init__(self):
        if self.shingle_words < 1 or not (
            0 <= self.radius <= N_BITS and self.min_similarity > 0
        ):
            raise ValueError(
                "needs shingle_words >= 1, 0 <= radius <= 64 and min_similarity > 0"
            )


class Leak(NamedTuple):
    """A full or partial benchmark item match, spanning code points [`start`, `end`) of a text."""

    item_id: int | None
    is_whole: bool
    start: int
    end: int
    distance: int
    similarity: float


class _Item(NamedTuple):
    item_key: int
    item_id: int | None
    is_whole: bool
    hashes: np.ndarray
    weights: np.ndarray


class BenchmarkIndex:
    """Index for finding near-duplicates of benchmark items in text.

    Each row of `items` holds the `shingles` of a full item (`is_whole`) or one of its parts. Parts
    share their item's `item_key` and `item_id`. `common_shingles` holds the `hash` and `weight` of
    every down-weighted shingle.
    """

    def __init__(self, items: pa.Table, common_shingles: pa.Table, rule: LeakRule):
        by_length = defaultdict(list)
        self._rule = rule
        self._common = pd.Index(common_shingles["hash"].to_numpy().view(np.uint64))
        self._weights = np.append(
            common_shingles["weight"].to_numpy(), FULL_WEIGHT
        ).astype(np.int32)
        metadata_rows = zip(
            *items.select(["item_key", "item_id", "is_whole"]).to_pydict().values()
        )
        for metadata, shingles in zip(metadata_rows, items["shingles"].to_numpy()):
            hashes = shingles.view(np.uint64)
            by_length[len(hashes)].append(_Item(*metadata, hashes, self._weigh(hashes)))
        self._groups = [_LengthGroup(group, rule) for group in by_length.values()]
        item_hashes = _hash_set(
            [item for group in by_length.values() for item in group]
        )
        self._known = item_hashes.union(self._common)

    def leaks(self, texts: list[bytes]) -> list[list[Leak]]:
        """Return the best leak per text and item: full match, then most similar, then earliest."""
        shingles = split_words(texts).ngrams(self._rule.shingle_words)
        # Unknown shingles have full weight and only add to the union, so the fraction of known
        # shingles in a window is an upper bound on its similarity to any item.
        is_known = self._known.get_indexer(shingles.hashes) >= 0
        positions = np.flatnonzero(in_dense_span(is_known, self._rule.min_similarity))
        weights = np.zeros(len(shingles), np.int32)
        weights[positions] = self._weigh(shingles.hashes[positions])

        matches = [
            match
            for group in self._groups
            for match in group.leaks(shingles, weights, positions)
        ]
        best_leaks: list[dict] = [{} for _ in texts]
        for text_no, item_key, leak in sorted(
            matches, key=lambda match: _rank(match[-1])
        ):
            best_leaks[text_no].setdefault(item_key, leak)
        return [list(by_item.values()) for by_item in best_leaks]

    def _weigh(self, hashes: np.ndarray) -> np.ndarray:
        return self._weights[self._common.get_indexer(hashes)]


class _LengthGroup:
    """Items with the same shingle count, which is used as the sliding window size."""

    def __init__(self, items: list[_Item], rule: LeakRule):
        self._items = items
        self._rule = rule
        self._length = len(items[0].hashes)
        self._known = _hash_set(items)
        vote_sums = [
            _simhash_votes(item.hashes, item.weights).sum(axis=0) for item in items
        ]
        self._simhashes = from_bits(np.array(vote_sums) > 0)
        self._hamming = (
            MultiIndex(self._simhashes, rule.radius) if rule.radius < N_BITS else None
        )
        self._overlaps = (
            None if self._hamming else _PrefixFilterIndex(items, rule.min_similarity)
        )

    def leaks(
        self, shingles: Terms, weights: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, int, Leak]]:
        """Yield `(text_no, item_key, leak)` for every match within the candidate `positions`."""
        all_starts, all_ends = self._windows(shingles, weights, positions)
        batch_size = _SHINGLE_BATCH_SIZE // self._length + 1
        for offset in range(0, len(all_starts), batch_size):
            starts = all_starts[offset : offset + batch_size]
            ends = all_ends[offset : offset + batch_size]
            fingerprints = self._fingerprints(shingles.hashes, weights, starts, ends)
            if self._hamming:
                candidates = self._hamming.search(fingerprints)
            else:
                candidates = self._overlaps.search(
                    shingles.hashes, weights, starts, ends
                )
            for window_idx, item_idx, *_ in candidates:
                item = self._items[item_idx]
                start = starts[window_idx]
                end = ends[window_idx]
                similarity = _weighted_jaccard(
                    item, shingles.hashes[start:end], weights[start:end]
                )
                if similarity >= self._rule.min_similarity:
                    span = shingles.starts[start], shingles.ends[end - 1]
                    distance = int(
                        fingerprints[window_idx] ^ self._simhashes[item_idx]
                    ).bit_count()
                    leak = Leak(
                        item.item_id, item.is_whole, *span, distance, similarity
                    )
                    yield shingles.text_no[start], item.item_key, leak

    def _windows(
        self, shingles: Terms, weights: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of windows where this group's shingles have enough weight to match."""
        text_no = shingles.text_no[positions]
        lengths = np.minimum(self._length, shingles.bounds[text_no + 1] - positions)
        is_window = (lengths == self._length) | (positions == shingles.bounds[text_no])
        last_indices = (
            np.minimum(np.arange(len(positions)) + lengths, len(positions)) - 1
        )
        is_contiguous = (last_indices - np.arange(len(positions)) == lengths - 1) & (
            positions[last_indices] - positions == lengths - 1
        )
        start_indices = np.flatnonzero(is_window & is_contiguous)

        is_in_group = self._known.get_indexer(shingles.hashes[positions]) >= 0
        matched_weights, total_weights = (
            _window_sums(values, start_indices, last_indices[start_indices] + 1)
            for values in (weights[positions] * is_in_group, weights[positions])
        )
        start_indices = start_indices[
            matched_weights / total_weights >= self._rule.min_similarity
        ]
        return (
            positions[start_indices],
            positions[start_indices] + lengths[start_indices],
        )

    def _fingerprints(
        self,
        hashes: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        covered, start_indices = _covered_positions(starts, ends)
        votes = _simhash_votes(hashes[covered], weights[covered])
        return from_bits(
            _window_sums(votes, start_indices, start_indices + ends - starts) > 0
        )


class _PrefixFilterIndex:
    """Inverted index that finds all candidate items by prefix filtering (Bayardo et al., 2007).

    Each item is indexed by its rarest shingles, until the remaining shingles have too little
    weight to reach `min_similarity` on their own.
    """

    def __init__(self, items: list[_Item], min_similarity: float):
        self._items = items
        self._min_similarity = min_similarity
        unique_hashes, counts = np.unique(
            np.concatenate([item.hashes for item in items]), return_counts=True
        )
        prefixes = []
        for item in items:
            most_frequent_first = np.argsort(
                -counts[np.searchsorted(unique_hashes, item.hashes)]
            )
            cumulative_share = (
                np.cumsum(item.weights[most_frequent_first]) / item.weights.sum()
            )
            prefixes.append(
                item.hashes[most_frequent_first[cumulative_share >= min_similarity]]
            )
        keys = np.concatenate(prefixes)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = np.repeat(np.arange(len(items)), list(map(len, prefixes)))[order]

    def search(
        self,
        hashes: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield `(window_idx, item_idx)` pairs whose similarity upper bound meets the threshold."""
        covered, start_indices = _covered_positions(starts, ends)
        hashes = hashes[covered]
        weights = weights[covered]
        end_indices = start_indices + ends - starts
        total_weights = _window_sums(weights, start_indices, end_indices)
        keys = np.unique(hashes)
        lows, highs = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        posting_slices = map(
            slice, lows[lows < highs].tolist(), highs[lows < highs].tolist()
        )
        for item_idx in sorted(
            {idx for span in posting_slices for idx in self._owners[span].tolist()}
        ):
            item = self._items[item_idx]
            matched_weights = _window_sums(
                weights * np.isin(hashes, item.hashes), start_indices, end_indices
            )
            max_intersection = np.minimum(matched_weights, item.weights.sum())
            upper_bounds = max_intersection / (
                item.weights.sum() + total_weights - max_intersection
            )
            for window_idx in np.flatnonzero(
                upper_bounds >= self._min_similarity
            ).tolist():
                yield window_idx, item_idx


def _covered_positions(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions covered by any window, and each window's start index within them."""
    positions = starts[:, None] + np.arange((ends - starts).max())
    covered = np.unique(positions[positions < ends[:, None]])
    return covered, np.searchsorted(covered, starts)


def _rank(leak: Leak) -> tuple:
    return not leak.is_whole, -leak.similarity, leak.start, leak.end, leak.distance


def _hash_set(items: list[_Item]) -> pd.Index:
    return pd.Index(np.unique(np.concatenate([item.hashes for item in items])))


def _simhash_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each shingle's SimHash votes: +weight for set hash bits and -weight for unset bits."""
    return np.where(bits_of(hashes), weights[:, None], -weights[:, None])


def _window_sums(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    prefix_sums = np.cumsum(values, axis=0)
    return prefix_sums[ends - 1] - prefix_sums[starts] + values[starts]


def _weighted_jaccard(item: _Item, hashes: np.ndarray, weights: np.ndarray) -> float:
    unmatched = Counter(item.hashes.tolist())
    intersection = 0
    for shingle, weight in zip(hashes.tolist(), weights.tolist()):
        if unmatched.get(shingle):
            unmatched[shingle] -= 1
            intersection += weight
    return intersection / int(item.weights.sum() + weights.sum() - intersection)
