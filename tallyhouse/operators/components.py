"""Connected components of a large graph.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014), which converges in few iterations even on long chains. Each iteration first contracts the components
within each partition. This speeds up convergence, but only the two star steps guarantee termination.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    row_number,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize

# Target number of edges per contraction task. Bounds task memory regardless of the session configuration.
EDGES_PER_TASK = 2**20


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each iteration is materialized to scratch storage to truncate lineage.
    """
    endpoints = edges.columns
    graph = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).filter("node <> root")
    checkpoint = graph = materialize(graph, "links")
    while True:
        num_partitions = checkpoint.count() // edges_per_task + 1
        checkpoint = materialize(
            _contract_partitions(graph.repartition(num_partitions)), "components"
        )
        if _has_converged(checkpoint):
            return checkpoint
        graph = _large_star(_small_star(checkpoint))


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each node and its other parents to its smallest parent.

    After contraction, a node has at most one parent per partition, which bounds the window size.
    """
    window = Window.partitionBy("node").orderBy("root")
    child = when(row_number().over(window) == 1, col("node")).otherwise(col("root"))
    return edges.select(
        child.alias("node"), first("root").over(window).alias("root")
    ).filter("node <> root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: connect each node's larger neighbours to its smallest neighbour."""
    parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "grandparent")
    with_grandparents = lookup_join(edges, parents, ["root"], skewed_like=edges)
    return with_grandparents.select(
        "node", coalesce("grandparent", "root").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form disjoint stars: no node has two parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (member, parents)")
    degrees = endpoints.groupBy("member").agg(
        F.sum("parents").alias("parents"), count("*").alias("links")
    )
    return degrees.filter("parents > 0 AND links > 1").isEmpty()


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with one star per local connected component."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = list(batches)
        if not chunks:
            return
        endpoints = pa.chunked_array(
            [chunk[col_name] for col_name in ("node", "root") for chunk in chunks]
        )
        nodes = pc.unique(endpoints).sort()
        pairs = pc.index_in(endpoints, value_set=nodes).to_numpy().reshape(2, -1)
        node_indices = np.arange(len(nodes))
        parent = node_indices.copy()
        while pairs.size:
            np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            pairs = parent[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        children = node_indices[parent != node_indices]
        yield pa.record_batch(
            {"node": nodes.take(children), "root": nodes.take(parent[children])}
        )

    node_type = edges.schema["node"].dataType.simpleString()
    return edges.mapInArrow(contract, f"node {node_type}, root {node_type}")
