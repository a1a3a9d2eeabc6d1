"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

Pair = tuple[int, int]


class Block(NamedTuple):
    """A run of ``size`` matching items, starting at index ``earlier`` in one sequence and ``later`` in the other."""

    earlier: int
    later: int
    size: int


def aligned_blocks(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[Block]:
    """Return the matching blocks of a patience diff, ordered by position in both sequences."""
    pairs: list[Pair] = []
    gaps = [(range(len(earlier)), range(len(later)))]
    while gaps:
        left, right = gaps.pop()
        while left and right and earlier[left[0]] == later[right[0]]:
            pairs.append((left[0], right[0]))
            left, right = left[1:], right[1:]
        while left and right and earlier[left[-1]] == later[right[-1]]:
            pairs.append((left[-1], right[-1]))
            left, right = left[:-1], right[:-1]
        if (
            left
            and right
            and (
                anchors := _longest_increasing_subsequence(
                    _match_positions(earlier, later, left, right)
                )
            )
        ):
            pairs += anchors
            boundaries = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
    return _merge_pairs_into_blocks(sorted(pairs))


def moved_blocks(
    earlier: Sequence[Hashable], later: Sequence[Hashable], aligned: Sequence[Block]
) -> Iterator[Block]:
    """Yield moved or repeated blocks from the ranges of ``later`` that the ``aligned`` blocks do not cover.

    Items that are rare in ``earlier`` are tried first, since they identify a block's source most reliably.
    """
    positions = _index_positions(earlier, range(len(earlier)))
    unmatched = set(range(len(later))).difference(
        *(range(block.later, block.later + block.size) for block in aligned)
    )
    for _, seed in sorted(
        (len(positions[later[i]]), i) for i in unmatched if later[i] in positions
    ):
        if seed not in unmatched:
            continue
        offset = positions[later[seed]][0] - seed
        start, stop = seed, seed + 1
        while (
            start - 1 in unmatched
            and start + offset > 0
            and later[start - 1] == earlier[start - 1 + offset]
        ):
            start -= 1
        while (
            stop in unmatched
            and stop + offset < len(earlier)
            and later[stop] == earlier[stop + offset]
        ):
            stop += 1
        unmatched.difference_update(range(start, stop))
        yield Block(start + offset, start, stop - start)


def _index_positions(
    items: Sequence[Hashable], index_range: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in index_range:
        positions[items[position]].append(position)
    return positions


def _match_positions(
    earlier: Sequence[Hashable], later: Sequence[Hashable], left: range, right: range
) -> list[Pair]:
    """Pair the positions of items unique in both ranges, falling back to pairing each item's n-th occurrences."""
    later_positions = _index_positions(later, right)
    common = [
        (positions, later_positions[item])
        for item, positions in _index_positions(earlier, left).items()
        if item in later_positions
    ]
    unique = [
        occurrences
        for occurrences in common
        if len(occurrences[0]) == len(occurrences[1]) == 1
    ]
    return sorted(
        pair for occurrences in unique or common for pair in zip(*occurrences)
    )


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Find the longest subsequence of the sorted pairs with increasing second positions, using patience sorting."""
    pile_tops: list[Pair] = []
    predecessors: dict[Pair, Pair | None] = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and (previous := predecessors[subsequence[-1]]):
        subsequence.append(previous)
    return subsequence[::-1]


def _merge_pairs_into_blocks(pairs: list[Pair]) -> list[Block]:
    blocks: list[Block] = []
    for earlier, later in pairs:
        if (
            blocks
            and earlier - blocks[-1].earlier
            == later - blocks[-1].later
            == blocks[-1].size
        ):
            blocks[-1] = blocks[-1]._replace(size=blocks[-1].size + 1)
        else:
            blocks.append(Block(earlier, later, 1))
    return blocks
