"""Bit utilities and Hamming distance search for 64-bit SimHash fingerprints (Charikar, 2002)."""

from itertools import combinations

import numpy as np

N_BITS = 64


def bits_of(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of bits, least significant bit first."""
    hash_bytes = np.ascontiguousarray(hashes, "<u8").view(np.uint8)
    return np.unpackbits(hash_bytes, bitorder="little").reshape(-1, N_BITS)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits into hashes; the inverse of `bits_of`."""
    return np.packbits(bits, bitorder="little").view("<u8")


def block_masks(n_blocks: int) -> list[int]:
    """Return bitmasks that split a fingerprint into blocks of nearly equal width."""
    edges = [N_BITS * block // n_blocks for block in range(n_blocks + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


class MultiIndex:
    """Finds every indexed fingerprint within `radius` bits of a query (Norouzi et al., 2012).

    Fingerprints are split into more than `radius / 3` blocks, each with a lookup table. By the
    pigeonhole principle, a match differs from the query by at most two bits in some block, so only
    those few variants need to be probed.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        masks = block_masks(radius // 3 + 1)
        self._tables = []
        for mask in masks:
            keys = fingerprints & np.uint64(mask)
            order = np.argsort(keys)
            flip_masks = _bit_flip_masks(mask, radius // len(masks))
            self._tables.append((np.uint64(mask), flip_masks, keys[order], order))

    def search(self, queries: np.ndarray) -> list[list[int]]:
        """Return the query index, fingerprint index and Hamming distance of each match."""
        matches = []
        for mask, flip_masks, keys, order in self._tables:
            probes = ((queries & mask)[:, None] ^ flip_masks).ravel()
            starts = np.searchsorted(keys, probes)
            hits = np.flatnonzero(keys.take(starts, mode="clip") == probes)
            counts = np.searchsorted(keys, probes[hits], "right") - starts[hits]
            offsets = np.arange(counts.sum()) - np.repeat(
                np.cumsum(counts) - counts, counts
            )
            query_idx = np.repeat(hits // len(flip_masks), counts)
            candidate_idx = order[np.repeat(starts[hits], counts) + offsets]
            dist = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints[candidate_idx]
            )
            matches.append(
                np.stack([query_idx, candidate_idx, dist], axis=1)[dist <= self._radius]
            )
        return np.unique(np.concatenate(matches), axis=0).tolist()


def _bit_flip_masks(mask: int, max_bits: int) -> np.ndarray:
    bits = [1 << position for position in range(N_BITS) if mask >> position & 1]
    masks = [
        sum(subset)
        for n_bits in range(max_bits + 1)
        for subset in combinations(bits, n_bits)
    ]
    return np.array(masks, np.uint64)
