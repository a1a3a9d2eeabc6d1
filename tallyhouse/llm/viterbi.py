"""Viterbi segmentation of words into vocabulary pieces, reusing computation across common prefixes.

Sorting words is equivalent to a depth-first traversal of their trie. The search keeps one forward state per node on
the current path, so it only processes the characters after a word's common prefix with the previous word.

A unigram model scores a path by the sum of its pieces' log-probabilities. BPE scores are only merge ranks, and summing
them would produce id sequences that no trained model has seen. However, a path is the BPE encoding if and only if every
pair of adjacent pieces, encoded in isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The same search therefore handles BPE by scoring such transitions 0 and all others minus infinity.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache
from math import inf

# A forward state: the score of the best path to a node, its last piece, and that piece's ids.
State = tuple[float, str, tuple[int, ...]]

# Penalty for an out-of-vocabulary character, relative to the lowest piece score.
_UNKNOWN_PENALTY = 10.0
_STEP_CACHE_SIZE = 2**18


class UnigramLattice:
    """Segmentation lattice for a unigram model, in which each piece has an id and a log-probability.

    Out-of-vocabulary characters fall back to ``byte_ids`` (the 256 byte tokens), or to ``unknown_id`` if it is empty.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        unknown_id: int,
    ) -> None:
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._unknown_score = min(self._scores.values(), default=0.0) - _UNKNOWN_PENALTY
        # All piece suffixes, with an id for those that are pieces themselves. The backward scan stops on a lookup miss.
        self._endings: dict[str, tuple[int, ...]] = {
            piece[i:]: () for piece in pieces for i in range(len(piece))
        }
        self._endings.update(
            (piece, (token_id,)) for piece, (token_id, _) in pieces.items()
        )

    def segment(self, words: Sequence[str]) -> list[list[int]]:
        """Return the token ids on each word's best path. Any input order works, but sorting maximizes prefix reuse."""
        path: list[State] = [(0.0, "", ())]
        prev_word, segmented = "", []
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                path.append(self._forward(word, end, path))
            segmented.append(self._backtrack(path))
            prev_word = word
        return segmented

    def _forward(self, word: str, end: int, path: list[State]) -> State:
        """Compute the state after ``end`` characters from the earlier states. Ties go to the longer last piece."""
        char = word[end - 1]
        best = (path[-1][0] + self._unknown_score, char, self._spell(char))
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            if (ids := self._endings.get(piece)) is None:
                break
            if ids and (score := path[start][0] + self._scores[piece]) >= best[0]:
                best = (score, piece, ids)
        return best

    def _spell(self, char: str) -> tuple[int, ...]:
        return (
            tuple(self._byte_ids[byte] for byte in char.encode())
            if self._byte_ids
            else (self._unknown_id,)
        )

    @staticmethod
    def _backtrack(path: list[State]) -> list[int]:
        reversed_ids: list[int] = []
        end = len(path) - 1
        while end:
            _, piece, ids = path[end]
            reversed_ids += ids[::-1]
            end -= len(piece)
        return reversed_ids[::-1]


class BpeLattice(UnigramLattice):
    """Segmentation lattice for a BPE model, in which each piece has an id and a score. Higher scores merge first."""

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        unknown_id: int,
    ) -> None:
        super().__init__(pieces, byte_ids, unknown_id)
        self._may_follow = lru_cache(_STEP_CACHE_SIZE)(self._stay_apart)

    def _forward(self, word: str, end: int, path: list[State]) -> State:
        """Return the state for the first valid transition, since only one transition into a node has a finite score."""
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            if (ids := self._endings.get(piece)) is None:
                break
            if ids and self._may_follow(path[start][1], piece):
                return 0.0, piece, ids
        return 0.0, word[end - 1], self._spell(word[end - 1])

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right`` (highest score first, then leftmost) yields the same two pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        scores = [
            get_score(first + second, -inf)
            for first, second in zip(symbols, symbols[1:])
        ]
        while scores and (best := max(scores)) > -inf:
            i = scores.index(best)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -inf)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], -inf)
        return symbols[-1] == right
