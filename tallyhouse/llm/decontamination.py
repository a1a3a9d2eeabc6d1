"""Benchmark decontamination: detect benchmark items in documents to keep test data out of the training set.

For each item length, a window of that many words slides over the full text with a stride of one word; a shorter text
forms a single window. Each window's SimHash is looked up in a multi-index of item fingerprints, and candidates are
verified by the weighted Jaccard similarity of the two shingle multisets. Shingles are weighted by the length of
their words, so sequences of short, common words count for less.

Fingerprinting every window at every length would cost far more than scanning the corpus. A window's similarity is
bounded by the fraction of its weight that occurs in any item of its length, so windows whose bound is below the
threshold are pruned with no loss of recall. The index is broadcast and the corpus is not shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from tallyhouse.llm import ragged
from tallyhouse.llm.corpus import DOC_KEY, join_texts, select_with_key, pack_rows
from tallyhouse.llm.shingles import (
    NEAR_DUPLICATE_SIMILARITY,
    SHINGLE_WORDS,
    HashedTokens,
    hash_shingles,
    replace_punctuation,
    hash_words,
)
from tallyhouse.llm.simhash import HammingIndex, compute_simhashes, min_hamming_radius
from tallyhouse.llm.workers import make_arrow_udf
from tallyhouse.operators.combine import union_by_name
from tallyhouse.session import materialize

LEAKS = "array<struct<item_id: bigint, similarity: double, first_word: bigint>>"
_LEAK = pa.struct(
    [("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]
)
# Cap word weights so that one long token, such as a URL, cannot outweigh a whole passage.
_MAX_WORD_WEIGHT = 16
# Number of window or item shingles fingerprinted per batch.
_SHINGLE_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for a window to match an item: Hamming distance within ``radius``, similarity at least ``threshold``.

    If unset, the radius is the smallest expected to achieve ``recall`` for windows exactly at the threshold (22 bits
    with the defaults); exact matches are always found. ``blocks`` only affects the index layout. A benchmark with
    more than ``index_bytes`` of text is indexed in shards of about that size, each with its own pass over the
    corpus. Sharding limits the broadcast size and does not change the result.
    """

    shingle_words: int = SHINGLE_WORDS
    threshold: float = NEAR_DUPLICATE_SIMILARITY
    radius: int | None = None
    blocks: int | None = None
    index_bytes: int = 2**24
    recall: float = 0.9999

    def index(self, fingerprints: np.ndarray) -> HammingIndex:
        """Build a fingerprint index, by default with enough blocks that a probe flips at most two bits."""
        radius = (
            min_hamming_radius(self.threshold, self.recall)
            if self.radius is None
            else self.radius
        )
        return HammingIndex(fingerprints, radius, self.blocks or radius // 3 + 1)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) found anywhere in each ``text``.

    Each leak holds the ``item_id``, the best ``similarity`` and the ``first_word`` of the earliest window with that
    similarity; leaks are sorted by these fields. Case, ASCII punctuation and whitespace type are ignored.

    Items and texts that are null or shorter than a shingle never match. A text shorter than an item is compared as
    a single window. Duplicate items count once, tied items are all listed, and item ids may be null. All documents
    are kept, including duplicates. An empty benchmark yields no leaks, and empty input yields empty output. An
    existing ``leaks`` column is overwritten; all other columns pass through.
    """
    items_df = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .filter(isnotnull("text"))
        .distinct()
    )
    num_shards = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / config.index_bytes
    )
    if num_shards == 1:
        return docs.withColumn("leaks", array_sort(_leaks_column(items_df, config)))

    def search_shard(shard: int) -> DataFrame:
        leaks = _leaks_column(
            items_df.filter(
                pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
            ),
            config,
        )
        return materialize(
            select_with_key(docs, leaks.alias("leaks")).select(
                *DOC_KEY, explode("leaks").alias("leak")
            ),
            "leaks",
        )

    leaks_df = (
        union_by_name(map(search_shard, range(num_shards)))
        .groupBy(*DOC_KEY)
        .agg(array_sort(collect_set("leak")).alias("leaks"))
    )
    row = col("row").withField("leaks", coalesce("leaks", array().cast(LEAKS)))
    return (
        join_texts(pack_rows(docs), leaks_df, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a benchmark item, and return the rest unchanged."""
    annotated_df = find_leaks(
        docs.select("doc_id", "text", struct("*").alias("own")), benchmark, config
    )
    return annotated_df.filter(size("leaks") == 0).select("own.*")


def _leaks_column(items_df: DataFrame, config: MatchConfig) -> Column:
    spark = items_df.sparkSession
    broadcast_index = spark.sparkContext.broadcast(
        BenchmarkIndex(items_df.toArrow(), config)
    )
    return make_arrow_udf(
        spark, lambda texts: broadcast_index.value.leaks(texts), LEAKS
    )("text")


def weighted_shingles(texts: pa.Array, width: int) -> HashedTokens:
    """Normalize the texts and hash them into shingles, storing each shingle's weight in ``sizes``."""
    words = hash_words(replace_punctuation(texts))
    return hash_shingles(
        replace(words, sizes=np.minimum(words.sizes, _MAX_WORD_WEIGHT)),
        width,
        keep_short=False,
    )


class _ItemLengthBucket:
    """Items with the same shingle count, stored as hash and weight matrices with a fingerprint index."""

    def __init__(
        self,
        ids: list[int | None],
        hashes: np.ndarray,
        weights: np.ndarray,
        config: MatchConfig,
    ) -> None:
        self.ids = ids
        self._hashes = hashes
        self._weights = weights.astype(np.int16)
        self._length = hashes.shape[1]
        self._threshold = config.threshold
        self._lightest = weights.sum(axis=1).min()
        fingerprints = [
            compute_simhashes(hashes[chunk], weights[chunk])
            for chunk in self._portions(len(ids))
        ]
        self._index = config.index(np.concatenate(fingerprints))

    def verified(
        self, shingles: HashedTokens, hit_positions: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (start, item index, similarity) per match. ``hit_positions`` locates shingles that occur in items."""
        starts, stops = self._promising_windows(shingles, hit_positions)
        for chunk in self._portions(len(starts)):
            positions = starts[chunk, None] + np.arange(self._length)
            # Pad short windows with zero-weight shingles.
            weights = shingles.sizes.take(positions, mode="clip") * (
                positions < stops[chunk, None]
            )
            hashes = shingles.hashes.take(positions, mode="clip")
            for window, item in zip(
                *self._index.within_radius(compute_simhashes(hashes, weights))
            ):
                window_multiset = _weighted_multiset(hashes[window], weights[window])
                item_multiset = _weighted_multiset(
                    self._hashes[item], self._weights[item]
                )
                intersection = (window_multiset & item_multiset).total()
                similarity = intersection / (
                    window_multiset.total() + item_multiset.total() - intersection
                )
                if similarity >= self._threshold:
                    yield int(positions[window, 0]), int(item), similarity

    def _promising_windows(
        self, shingles: HashedTokens, hit_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of the windows whose similarity upper bound meets the threshold."""
        hit_prefix_sums = ragged.sizes_to_offsets(shingles.sizes[hit_positions])

        def sum_hit_weights(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            first, last = np.searchsorted(hit_positions, (starts, stops))
            return hit_prefix_sums[last] - hit_prefix_sums[first]

        # Anchor each window at its first hit. Its hit weight is at most that of the window starting at the anchor.
        anchors = np.flatnonzero(
            sum_hit_weights(hit_positions, hit_positions + self._length)
            / self._lightest
            >= self._threshold
        )
        window_counts = np.minimum(
            np.diff(hit_positions, prepend=-1)[anchors], self._length
        )
        starts = ragged.concat_ranges(
            hit_positions[anchors] - window_counts + 1, window_counts
        )
        rows = np.searchsorted(shingles.bounds, starts, "right") - 1
        stops = np.minimum(starts + self._length, shingles.bounds[rows + 1])
        is_complete = (stops - starts == self._length) | (
            starts == shingles.bounds[rows]
        )
        window_weights = shingles.size_before[stops] - shingles.size_before[starts]
        is_candidate = is_complete & (
            sum_hit_weights(starts, stops) / np.maximum(window_weights, self._lightest)
            >= self._threshold
        )
        return starts[is_candidate], stops[is_candidate]

    def _portions(self, num_rows: int) -> Iterator[slice]:
        return ragged.chunk_slices(np.full(num_rows, self._length), _SHINGLE_BATCH_SIZE)


class BenchmarkIndex:
    """Index for finding benchmark items in batches of texts."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self._width = config.shingle_words
        shingles = weighted_shingles(items["text"].combine_chunks(), self._width)
        lengths = np.diff(shingles.bounds)
        self._items: dict[int, _ItemLengthBucket] = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == length)
            positions = shingles.bounds[rows, None] + np.arange(length)
            ids = items["item_id"].take(rows).to_pylist()
            self._items[length] = _ItemLengthBucket(
                ids, shingles.hashes[positions], shingles.sizes[positions], config
            )

        postings = pa.table(
            {
                "hash": shingles.hashes,
                "length": np.repeat(lengths, lengths).astype(np.int32),
            }
        )
        postings = postings.group_by(["hash", "length"]).aggregate([]).sort_by("hash")
        self._hashes = postings["hash"].to_numpy()
        self._lengths = postings["length"].to_numpy()
        # Prefilter with a lookup table of leading hash bits, so that most shingles skip the binary search.
        prefix_bits = len(postings).bit_length() + 4
        self._shift = 64 - prefix_bits
        self._is_taken = np.zeros(2**prefix_bits, bool)
        self._is_taken[self._hashes >> self._shift] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks for each text."""
        matches_by_text: list[dict[tuple[int, int], tuple[int | None, float, int]]] = [
            {} for _ in range(len(texts))
        ]
        for chunk in ragged.text_chunk_slices(texts):
            shingles = weighted_shingles(texts[chunk], self._width)
            candidate_positions = np.flatnonzero(
                self._is_taken[shingles.hashes >> self._shift]
            )
            hit_indices, posting_indices = ragged.match_indices(
                self._hashes, shingles.hashes[candidate_positions]
            )
            hit_positions = candidate_positions[hit_indices]
            lengths = self._lengths[posting_indices]
            for length in np.unique(lengths).tolist():
                bucket = self._items[length]
                for start, item, similarity in bucket.verified(
                    shingles, hit_positions[lengths == length]
                ):
                    row = np.searchsorted(shingles.bounds, start, "right") - 1
                    best_matches = matches_by_text[chunk.start + row]
                    if (length, item) not in best_matches or similarity > best_matches[
                        length, item
                    ][1]:
                        best_matches[length, item] = (
                            bucket.ids[item],
                            similarity,
                            start - shingles.bounds[row],
                        )
        return pa.array(
            [list(best_matches.values()) for best_matches in matches_by_text],
            pa.list_(_LEAK),
        )


def _weighted_multiset(hashes: np.ndarray, weights: np.ndarray) -> Counter[int]:
    multiset: Counter[int] = Counter()
    for shingle, weight in zip(hashes.tolist(), weights.tolist()):
        multiset[shingle] = multiset.get(shingle, 0) + weight
    return multiset
