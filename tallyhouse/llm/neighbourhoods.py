"""Count exact Jaccard links among the candidates in each neighbourhood without materializing pairs.

Each neighbourhood is split into blocks of bounded size, and a task compares one pair of blocks (a tile) by matrix
multiplication. It emits a link count and one link per set, which is enough to recover the connected components.

A hot neighbourhood usually consists of many near-duplicates of one text. Its centre is the set of shingles found in
most members. Members close enough to the centre (the core) are guaranteed to be linked to each other, so only the
remaining members (the rim) need comparing, with each other and with the core. A hot neighbourhood can also consist
of different texts that share boilerplate. Members with too many unique shingles cannot have a link and are pruned
before comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.llm import ragged
from tallyhouse.llm.workers import ship_library
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import HotKeys
from tallyhouse.session import materialize

# Upper limit on the planned number of sets per block, however small the sets are.
_SETS_PER_BLOCK = 512
# Number of distinct shingles per matrix multiplication.
_COLUMN_BATCH_SIZE = 4096


def verify_links(
    members: DataFrame, threshold: float, shingles_per_block: int
) -> DataFrame:
    """Return rows of ``node``, a partial ``links`` count to sum per node, and a ``root`` in the same component.

    ``members`` is scanned repeatedly and must be cheap to re-read. It has one row per distinct set, with ``node``,
    ``hood``, ``shingles``, ``size`` (the shingle count) and ``copies`` (its multiplicity; each copy counts as a link).
    """
    members = members.withColumn(
        "load", greatest(col("size") / shingles_per_block, lit(1 / _SETS_PER_BLOCK))
    )
    neighbourhoods = members.groupBy("hood").agg(
        count("*").alias("sets"), F.sum("load").alias("load")
    )
    hot_neighbourhoods = materialize(
        neighbourhoods.filter("load > 1").drop("load"), "crowds"
    )
    hot_keys = HotKeys(members, ["hood"])
    single_block_members = lookup_join(
        members, hot_neighbourhoods, ["hood"], "left_anti", skewed_like=hot_keys
    )
    tiles = single_block_members.withColumns(
        dict.fromkeys(("block", "low", "high"), lit(0))
    )
    if hot_neighbourhoods.isEmpty():
        return _compare_tiles(tiles, threshold)

    members = lookup_join(
        members, hot_neighbourhoods, ["hood"], "inner", skewed_like=hot_keys
    )
    candidates = materialize(
        _split_hot_neighbourhoods(members, hot_keys, threshold), "cores"
    )
    in_core = col("in_core")
    layouts = candidates.groupBy("hood").agg(
        ceil(F.sum(when(in_core, 0).otherwise(col("load")))).alias("rim_blocks"),
        ceil(F.sum(when(in_core, col("load")).otherwise(0))).alias("core_blocks"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.min(when(in_core, col("node"))).alias("root"),
    )
    candidates = lookup_join(
        candidates,
        materialize(layouts, "layouts"),
        ["hood"],
        "inner",
        skewed_like=candidates,
    )
    core_links = candidates.filter(in_core).selectExpr(
        "node", "core_copies - copies AS links", "root"
    )
    return _compare_tiles(
        union_by_name([tiles, _assign_tiles(members, candidates)]), threshold
    ).unionByName(core_links)


def _split_hot_neighbourhoods(
    members: DataFrame, hot_keys: HotKeys, threshold: float
) -> DataFrame:
    """Return the members of hot neighbourhoods that may have links, each with an ``in_core`` flag.

    Two sets that lack m1 and m2 of the centre's c shingles and have e1 and e2 extra have a similarity of at least
    (c - m1 - m2) / (c + e1 + e2). That exceeds t if m + t e < (1 - t) c / 2 holds for both. A centre is less than
    twice the mean set size, since each of its shingles occurs in more than half of the sets.
    """
    exploded = members.select(
        "hood", "sets", "node", explode("shingles").alias("shingle")
    )
    shingle_stats = exploded.groupBy("hood", "sets", "shingle").agg(
        count("*").alias("holders"), F.min("node").alias("holder")
    )
    # One row per member with its count of unique shingles, and one row per neighbourhood with its centre.
    summary = shingle_stats.groupBy(
        "hood", expr("if(holders = 1, holder, NULL) AS node")
    ).agg(
        count("*").alias("unshared"),
        expr("collect_list(if(2 * holders > sets, shingle, NULL)) AS centre"),
    )
    summary = materialize(summary, "centres")
    members = members.join(
        summary.select("node", "unshared").hint("shuffle_hash"), "node", "left"
    )
    members = members.filter(expr("(size - nvl(unshared, 0)) / size") >= threshold)
    members = lookup_join(
        members,
        summary.filter("node IS NULL").select("hood", "centre"),
        ["hood"],
        skewed_like=hot_keys,
    )
    intersection_size = array_size(array_intersect("shingles", "centre"))
    centre_size = array_size("centre")
    deviation = (
        centre_size - intersection_size + threshold * (col("size") - intersection_size)
    )
    in_core = coalesce(2 * deviation < (1 - threshold) * centre_size, lit(False))
    return members.select("hood", "node", "copies", "load", in_core.alias("in_core"))


def _assign_tiles(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign each member a ``block`` and replicate it for every block pair (``low``, ``high``) it is compared in."""
    rim_blocks = col("rim_blocks")
    core_blocks = col("core_blocks")
    in_core = col("in_core")
    node_hash = xxhash64("node")
    assignments = candidates.select(
        "node",
        when(in_core, rim_blocks + pmod(node_hash, core_blocks))
        .otherwise(pmod(node_hash, rim_blocks))
        .alias("block"),
        when(in_core, rim_blocks).otherwise(rim_blocks + core_blocks).alias("partners"),
    )
    assigned = members.join(assignments.hint("shuffle_hash"), "node").filter(
        "partners > 0"
    )
    tiles = assigned.withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    )
    return tiles.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        nodes, copies, block = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        adjacency = (
            _pairwise_jaccard(*ragged.from_lists(tile["shingles"].combine_chunks()))
            >= threshold
        )
        group_ids = nodes if tile["low"][0] == tile["high"][0] else block
        adjacency &= group_ids[:, None] != group_ids
        link_counts = adjacency @ copies
        return pa.table(
            {
                "node": nodes,
                "links": link_counts,
                "root": nodes[_component_roots(adjacency)],
            }
        ).filter(link_counts > 0)

    ship_library(tiles.sparkSession)
    grouped = tiles.select(
        "hood", "low", "high", "block", "node", "copies", "shingles"
    ).groupBy("hood", "low", "high")
    return grouped.applyInArrow(compare_tile, "node bigint, links bigint, root bigint")


def _pairwise_jaccard(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the Jaccard similarity of every pair of different sets, skipping shingles unique to one set."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    sizes = np.diff(offsets)
    is_repeat = np.concatenate(
        ([False], sorted_shingles[1:] == sorted_shingles[:-1], [False])
    )
    shared = np.flatnonzero(is_repeat[:-1] | is_repeat[1:])
    rows = ragged.parent_indices(offsets)[order[shared]]
    columns = np.cumsum(~is_repeat[shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, (start, start + _COLUMN_BATCH_SIZE)))
        incidence = np.zeros((len(sizes), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
