"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard of vectors.

Vectors are hash-partitioned by id into shards, and queries into blocks, so popular vectors cause no skew and a task
searches one shard for one block at a time. Each tree is built once. Every block must be joined to every shard, so
shards are bucketed into groups of bounded size (racks) and a block is shuffled once per rack. Each task keeps only
the top results per query before they are merged. No vectors are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from tallyhouse.llm import ragged
from tallyhouse.llm.vantage import VantageTree
from tallyhouse.llm.workers import map_batches, ship_library
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_n_per_key
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.session import materialize

_PACKED_SCHEMA = "dimensions int, part bigint, ids binary, vectors binary"


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table with one row per shard, containing its serialized tree."""

    trees: DataFrame
    leaf_size: int


def build_index(
    vectors: DataFrame, shard_bytes: int = 2**23, leaf_size: int = 256
) -> VectorIndex:
    """Index the ``embedding`` of every ``vec_id``, in shards of about ``shard_bytes``.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null or non-finite
    component. Ids are deduplicated, keeping the vector that sorts highest. Other columns are not read.
    """

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_to_matrix(shard), leaf_size)
        return _pack(shard, tree.ids, tree.vectors).append_column(
            "shells", [[tree.shells.tobytes()]]
        )

    shards = _partition_vectors(vectors, shard_bytes).groupBy("dimensions", "part")
    return VectorIndex(
        materialize(
            shards.applyInArrow(build_tree, f"{_PACKED_SCHEMA}, shells binary"), "trees"
        ),
        leaf_size,
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_bytes: int = 2**21,
    max_shards_per_task: int = 16,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The query's own id is excluded. The score is the cosine similarity in double precision, and ties go to the smaller
    id. With a ``relaxation`` of 1 the search is exact. Larger values prune more, and miss only vectors that are
    nearer than the last result by less than that factor. Queries are filtered and deduplicated as in ``build_index``
    and compared only with vectors of the same dimension. A query gets fewer than ``k`` rows if there are too few
    vectors, and an empty index or query table gives no rows.

    ``max_shards_per_task`` limits how many shards a task holds. Higher values use more memory and shuffle the
    queries fewer times; the result is the same.
    """
    if relaxation < 1:
        raise ValueError("the relaxation must be at least 1")
    leaf_size = index.leaf_size

    def search_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_struct_array():
            ids, vectors = _unpack(row["ids"], row["vectors"])
            shells = np.frombuffer(row["shells"].as_py()).reshape(-1, 2, 2)
            query_ids, query_vectors = _unpack(row["query_ids"], row["query_vectors"])
            tree = VantageTree(ids, vectors, shells, leaf_size)
            query_idx, neighbour_ids, scores = tree.search(
                query_ids, query_vectors, k, relaxation
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": neighbour_ids,
                    "score": scores,
                }
            )

    grouped_queries = _partition_vectors(queries, block_bytes).groupBy(
        "dimensions", "part"
    )
    blocks = grouped_queries.applyInArrow(
        lambda block: _pack(block, *_to_matrix(block)), _PACKED_SCHEMA
    )
    block_shard_pairs = _join_blocks_to_shards(blocks, index.trees, max_shards_per_task)
    candidates = map_batches(
        block_shard_pairs, search_batch, "query_id bigint, vec_id bigint, score double"
    )
    top_k = top_n_per_key(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved`` (1 if there are none), for tuning relaxation."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(join_keys).join(
        retrieved.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
    )
    return hits.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[0]


def _join_blocks_to_shards(
    blocks: DataFrame, trees: DataFrame, max_shards_per_task: int
) -> DataFrame:
    """Join each query block to every tree of the same dimension. Shards share a rack only if they outnumber tasks."""
    num_partitions = get_shuffle_partitions(trees)
    num_shards = F.max("part") + 1
    num_buckets = greatest(
        ceil(num_shards / max_shards_per_task), least(num_shards, lit(num_partitions))
    )
    bucket_counts = materialize(
        trees.groupBy("dimensions").agg(num_buckets.alias("racks")), "racks"
    )
    bucketed_trees = lookup_join(
        trees, bucket_counts, ["dimensions"], "inner"
    ).withColumn("rack", col("part") % col("racks"))
    replicated_blocks = lookup_join(
        blocks, bucket_counts, ["dimensions"], "inner"
    ).selectExpr(
        "dimensions",
        "explode(sequence(0, racks - 1)) AS rack",
        "ids AS query_ids",
        "vectors AS query_vectors",
    )
    # Each row is compute-heavy for its size, so fix the partition count instead of leaving it to AQE.
    return (
        replicated_blocks.repartition(num_partitions, "dimensions", "rack")
        .hint("merge")
        .join(bucketed_trees, ["dimensions", "rack"])
    )


def _partition_vectors(vectors: DataFrame, partition_bytes: int) -> DataFrame:
    """Drop invalid vectors, deduplicate by id, and assign a hash partition ``part`` within each ``dimensions``."""
    rows = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = rows.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    valid = valid.withColumn("dimensions", size("embedding"))
    partition_counts = valid.groupBy("dimensions").agg(
        ceil(F.sum("dimensions") * 8 / partition_bytes).alias("parts")
    )
    deduplicated = top_n_per_key(valid, ["vec_id"], [desc("embedding")], 1, "turn")
    ship_library(vectors.sparkSession)
    return lookup_join(
        deduplicated, materialize(partition_counts, "parts"), ["dimensions"], "inner"
    ).select(
        "dimensions",
        pmod(xxhash64("vec_id"), "parts").alias("part"),
        "vec_id",
        "embedding",
    )


def _to_matrix(partition: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components, _ = ragged.from_lists(partition["embedding"].combine_chunks())
    return partition["vec_id"].to_numpy(), components.reshape(len(partition), -1)


def _pack(partition: pa.Table, ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
    key = partition.select(["dimensions", "part"])[:1]
    return key.append_column("ids", [[ids.tobytes()]]).append_column(
        "vectors", [[vectors.tobytes()]]
    )


def _unpack(
    packed_ids: pa.Scalar, packed_vectors: pa.Scalar
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(packed_ids.as_py(), np.int64)
    return ids, np.frombuffer(packed_vectors.as_py()).reshape(len(ids), -1)
