"""Represent documents as line hashes and lengths, and find duplicate lines between two documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyhouse.llm import ragged
from tallyhouse.llm.patience import aligned_blocks, moved_blocks


@dataclass(frozen=True)
class HashedLines:
    """A document's non-blank lines in order, stored as original line ``numbers``, ``hashes`` and ``lengths``."""

    numbers: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, lengths: np.ndarray) -> HashedLines:
        """Build an instance from the hashes and lengths of all lines in a text, dropping blank lines."""
        non_blank = np.flatnonzero(lengths)
        return cls(non_blank, hashes[non_blank], lengths[non_blank])

    def excerpt(self, other: HashedLines) -> HashedLines:
        """Return the lines shared with ``other``, plus the first line of each run of unmatched lines.

        Unmatched runs only separate blocks, so the excerpt aligns with ``other`` exactly as the full document does.
        The hash index is cached, so only the first call scans the full document.
        """
        sorted_hashes, positions = self._by_hash
        matched = positions[
            ragged.match_indices(sorted_hashes, np.unique(other.hashes))[1]
        ]
        indices = np.unique(np.concatenate(([0], matched, matched + 1)))
        indices = indices[indices < len(positions)]
        return HashedLines(
            self.numbers[indices], self.hashes[indices], self.lengths[indices]
        )

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        positions = np.argsort(self.hashes)
        return self.hashes[positions], positions


def find_repeated_lines(
    earlier: HashedLines, later: HashedLines, min_block_chars: int
) -> list[int]:
    """Return the line numbers of ``later``, including blank lines, in common blocks of at least ``min_block_chars``.

    A block that covers the entire later text is included regardless of its length.
    """
    sequences = earlier.hashes.tolist(), later.hashes.tolist()
    line_numbers = later.numbers.tolist()
    char_offsets = ragged.sizes_to_offsets(later.lengths).tolist()
    aligned = aligned_blocks(*sequences)
    return [
        line
        for _, start, size in (*aligned, *moved_blocks(*sequences, aligned))
        if char_offsets[start + size] - char_offsets[start] >= min_block_chars
        or size == len(line_numbers)
        for line in range(line_numbers[start], line_numbers[start + size - 1] + 1)
    ]
