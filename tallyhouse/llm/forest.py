"""Candidate generation for a Jaccard similarity join, using a MinHash LSH forest.

Follows Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (WWW 2005). In each tree, a
set's label is a sequence of MinHash values. A tree is stored as its sorted labels: every subtree is a contiguous
range, and the common prefix lengths of adjacent labels encode the tree structure. Linking adjacent labels that share
a prefix of ``depth`` values connects all sets under each node at that depth, using one link per set and tree
regardless of how many sets a node contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    substring,
)

from tallyhouse.llm import ragged
from tallyhouse.llm.shingles import mix64
from tallyhouse.llm.workers import ship_library
from tallyhouse.session import materialize

# MinHash values are truncated to 16 bits.
_MINHASH_DTYPE = np.dtype("<u2")
_PREFIX_MATCH_SCHEMA = "node bigint, other bigint, depth int, label binary"


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``trees`` prefix trees over labels of ``height`` MinHash values, with a target link ``recall``."""

    trees: int = 24
    height: int = 8
    recall: float = 0.9999

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute each hash set's MinHash signature: its labels for all trees, packed into one byte string."""
        num_permutations = self.trees * self.height
        # An odd multiplier permutes the 32-bit integers, which suffices because the input hashes are already random.
        multipliers = (
            mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        elements = hashes.astype(np.uint32)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty_rows]
        permuted = np.empty_like(elements)
        minhashes = [
            np.minimum.reduceat(np.multiply(elements, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        values = np.zeros((len(offsets) - 1, num_permutations), _MINHASH_DTYPE)
        values[nonempty_rows] = np.transpose(minhashes)
        return ragged.to_bytes(
            values.tobytes(),
            np.arange(len(offsets)) * num_permutations * _MINHASH_DTYPE.itemsize,
        )

    def chance(self, similarity: np.ndarray | float, depth: int) -> np.ndarray | float:
        """Return the probability that two sets of this similarity share a prefix of ``depth`` values in some tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def safe_depth(self, threshold: float) -> int:
        """Return the maximum prefix length that meets the target recall even if all links are at the threshold."""
        depths = [
            depth
            for depth in range(1, self.height + 1)
            if self.chance(threshold, depth) >= self.recall
        ]
        if not depths:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at similarity {threshold}"
            )
        return max(depths)


def candidate_links(
    signatures_df: DataFrame, forest: LSHForest, threshold: float
) -> DataFrame:
    """Return links (``node``, ``other``) connecting potentially similar input rows (``node``, ``signature``).

    All prefixes are compared at ``safe_depth``, so the probability of finding a pair does not depend on other rows.
    """
    matches_df = _matched_prefixes(signatures_df, forest, forest.safe_depth(threshold))
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return materialize(matches_df.select(*endpoints).distinct(), "prefixes")


def _matched_prefixes(
    signatures_df: DataFrame, forest: LSHForest, min_depth: int
) -> DataFrame:
    """Return pairs of adjacent trie entries whose common prefix length, ``depth``, is at least ``min_depth``.

    Each task scans one range partition of the labels. The node is the last sort key, so that skewed leaves are split
    too. A second scan over each partition's first and last label finds the matches across partition boundaries.
    """
    label_size = forest.height * _MINHASH_DTYPE.itemsize

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_row = last_row = None
        for batch in batches:
            entries = (
                batch if last_row is None else pa.concat_batches([last_row, batch])
            )
            first_row = batch[:1] if first_row is None else first_row
            last_row = batch[-1:]
            labels = _decode_labels(entries["label"])
            nodes = entries["node"].to_numpy()
            # A label's first value is its tree index, which does not count towards the depth.
            depth = (
                np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
                    axis=1, dtype=np.int32
                )
                - 1
            )
            matches = np.flatnonzero(depth >= min_depth)
            yield _prefix_match_batch(
                nodes[matches + 1],
                nodes[matches],
                depth[matches],
                pa.nulls(len(matches), pa.binary()),
            )
        if last_row is not None:
            boundaries = pa.concat_batches([first_row, last_row])
            yield _prefix_match_batch(
                boundaries["node"],
                pa.nulls(2, pa.int64()),
                pa.nulls(2, pa.int32()),
                boundaries["label"],
            )

    labels = [
        concat(
            lit(np.array(tree, _MINHASH_DTYPE).tobytes()),
            substring("signature", tree * label_size + 1, label_size),
        )
        for tree in range(forest.trees)
    ]
    entries_df = signatures_df.select("node", explode(array(*labels)).alias("label"))
    ship_library(signatures_df.sparkSession)
    scanned_df = materialize(
        entries_df.orderBy("label", "node").mapInArrow(
            scan_partition, _PREFIX_MATCH_SCHEMA
        ),
        "tries",
    )
    boundaries_df = scanned_df.filter(isnotnull("label")).select("node", "label")
    boundary_matches_df = (
        boundaries_df.repartition(1)
        .sortWithinPartitions("label", "node")
        .mapInArrow(scan_partition, _PREFIX_MATCH_SCHEMA)
    )
    return (
        scanned_df.unionByName(boundary_matches_df)
        .filter("node <> other")
        .drop("label")
    )


def _decode_labels(labels: pa.Array) -> np.ndarray:
    return ragged.from_bytes(labels)[0].view(_MINHASH_DTYPE).reshape(len(labels), -1)


def _prefix_match_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["node", "other", "depth", "label"])
