"""Vectorized word shingle hashing for batches of texts. Texts are lowercased and split on whitespace."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm import ragged

SHINGLE_WORDS = 5
NEAR_DUPLICATE_SIMILARITY = 0.8

# Words up to this many bytes are hashed eight bytes at a time in NumPy; the rare longer ones are hashed individually.
_SHORT_WORD = 24
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# SplitMix64 constants.
_STEP, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


@dataclass(frozen=True)
class HashedTokens:
    """Hashes and byte sizes of the words or shingles in a batch of texts, in order, with per-text offsets."""

    hashes: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def size_before(self) -> np.ndarray:
        """The cumulative byte size before each token, followed by the overall total."""
        return ragged.sizes_to_offsets(self.sizes)


def replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace each ASCII punctuation character with a space. Nulls become empty strings."""
    data, offsets = ragged.from_bytes(texts)
    return ragged.to_bytes(
        data.tobytes().translate(_PUNCTUATION_AS_SPACE), offsets
    ).view(pa.large_string())


def hash_words(texts: pa.Array) -> HashedTokens:
    """Split each text into words and hash them. Null texts have no words."""
    # Trim first, because Arrow's split can treat trailing whitespace as a word.
    words = pc.utf8_split_whitespace(
        pc.utf8_rtrim_whitespace(pc.utf8_lower(texts.fill_null("")))
    )
    data, offsets = ragged.from_bytes(words.flatten())
    sizes = np.diff(offsets)
    non_empty = np.flatnonzero(sizes)
    sizes = sizes[non_empty]
    return HashedTokens(
        _hash_byte_ranges(data, offsets[non_empty], sizes),
        sizes,
        np.searchsorted(non_empty, words.offsets),
    )


def hash_shingles(words: HashedTokens, width: int, *, keep_short: bool) -> HashedTokens:
    """Hash each window of ``width`` words. With ``keep_short``, a shorter non-empty text yields a single shingle."""
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - width + 1, np.minimum(word_counts, int(keep_short))
    )
    starts = ragged.concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(starts + width, np.repeat(words.bounds[1:], shingle_counts))
    padded = np.concatenate((words.hashes, np.zeros(width, np.uint64)))
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(width):
        hashes = hashes * _STEP + padded[shift:][starts] * (starts + shift < ends)
    return HashedTokens(
        mix64(hashes),
        words.size_before[ends] - words.size_before[starts],
        ragged.sizes_to_offsets(shingle_counts),
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    shingles = hash_shingles(hash_words(texts), width, keep_short=True)
    hashes, offsets = shingles.hashes, shingles.bounds
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    distinct_idx = np.flatnonzero(is_first[:-1])
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    padded = data.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD, 8):
        remaining_bytes = sizes[pending] - offset
        next_block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] * _STEP + next_block)
        pending = pending[remaining_bytes > 8]
    long_ranges = zip(starts[pending].tolist(), sizes[pending].tolist())
    digests = (
        xxhash.xxh3_64_intdigest(padded[start : start + size])
        for start, size in long_ranges
    )
    hashes[pending] = np.fromiter(digests, np.uint64)
    return hashes
