"""SimHash fingerprinting and Hamming radius search.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012).
"""

from __future__ import annotations

import math
from functools import cache
from itertools import combinations

import numpy as np

from tallyhouse.llm import ragged

BITS = 64
# With a large radius each probe matches much of a table, so search in batches of about this many pairs.
_PAIR_BATCH_SIZE = 2**22


def compute_simhashes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute a SimHash per row of feature hashes, setting each bit by a strict weighted majority vote."""
    bits = np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8), axis=1).reshape(
        *hashes.shape, BITS
    )
    votes = np.matmul(weights[:, None, :].astype(np.float64), bits)[:, 0]
    return np.packbits(2 * votes > weights.sum(axis=1, keepdims=True), axis=1).view(
        np.uint64
    )[:, 0]


def min_hamming_radius(similarity: float, recall: float) -> int:
    """Return the smallest radius that achieves ``recall`` for pairs of feature bags with this Jaccard similarity.

    Each bit differs with probability (angle between the bags) / pi. The angle assumes roughly equal feature weights.
    """
    flip_prob = math.acos(2 * similarity / (1 + similarity)) / math.pi
    distance_probs = [
        math.comb(BITS, k) * flip_prob**k * (1 - flip_prob) ** (BITS - k)
        for k in range(BITS)
    ]
    return int(np.searchsorted(np.cumsum(distance_probs), recall))


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a query.

    The bits are split into ``blocks``, each with a sorted table. Two fingerprints within the radius differ in at most
    ``radius // blocks`` bits of some block, so probing each table up to that distance gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int) -> None:
        self._stored = fingerprints
        self._radius = radius
        self._blocks = blocks
        self._tables = []
        for mask, _ in _build_probe_masks(radius, blocks):
            order = np.argsort(fingerprints & mask).astype(np.int32)
            self._tables.append(((fingerprints & mask)[order], order))

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of every distinct pair within the radius."""
        matches = [np.empty(0, np.int64)]
        for (mask, flip_masks), (keys, order) in zip(
            _build_probe_masks(self._radius, self._blocks), self._tables
        ):
            for chunk in ragged.chunk_slices(
                np.full(len(queries), len(keys) + len(flip_masks)), _PAIR_BATCH_SIZE
            ):
                probe_idx, key_idx = ragged.match_indices(
                    keys, ((queries[chunk] & mask)[:, None] ^ flip_masks).ravel()
                )
                query_idx = chunk.start + probe_idx // len(flip_masks)
                stored_idx = order[key_idx]
                is_match = (
                    np.bitwise_count(queries[query_idx] ^ self._stored[stored_idx])
                    <= self._radius
                )
                matches.append(
                    query_idx[is_match] * len(self._stored) + stored_idx[is_match]
                )
        return np.divmod(np.unique(np.concatenate(matches)), len(self._stored))


@cache
def _build_probe_masks(radius: int, blocks: int) -> list[tuple[np.uint64, np.ndarray]]:
    """Return each block's bit mask and all XOR masks that flip up to ``radius // blocks`` of its bits."""
    probe_masks = []
    for block in np.array_split(np.arange(BITS), blocks):
        bits = [1 << position for position in block.tolist()]
        flip_masks = [
            sum(subset)
            for count in range(radius // blocks + 1)
            for subset in combinations(bits, count)
        ]
        probe_masks.append((np.uint64(sum(bits)), np.array(flip_masks, np.uint64)))
    return probe_masks
