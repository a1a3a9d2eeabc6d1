"""Row numbers and surrogate keys without a global window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.session import materialize
from tallyhouse.sources.records import from_records

# Number of hash buckets for surrogate key generation, which is also its maximum parallelism.
KEY_BUCKETS = 16_384


def max_key_subquery(df: DataFrame, key: str) -> Column:
    """Return the maximum key, or 0 if ``df`` is empty, as a scalar subquery."""
    return df.agg(coalesce(F.max(key), lit(0))).scalar()


def add_increasing_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str
) -> DataFrame:
    """Add unique positive IDs, with gaps, that increase with ``order_by``. An empty ``order_by`` needs no shuffle.

    The IDs depend on partitioning, so materialize the result before reusing it.
    """
    if order_by:
        # The extra sort key lets the range partitioner split a large group of tied rows.
        df = (
            df.withColumn("_origin", spark_partition_id())
            .orderBy(*order_by, "_origin")
            .drop("_origin")
        )
    return df.withColumn(id_col, monotonically_increasing_id() + 1)


def add_consecutive_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str, after: Column | int = 0
) -> DataFrame:
    """Add consecutive IDs ``after + 1``, ``after + 2``, ... ordered by ``order_by``.

    The sorted rows are materialized first to fix each row's partition and position. Only per-partition
    counts and offsets are collected and broadcast.
    """
    indexed = add_increasing_ids(df, order_by, "_place").withColumn(
        "_range", spark_partition_id()
    )
    indexed = materialize(indexed, "numbering")
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    start_ids = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = from_records(
        df.sparkSession,
        "_range int, _shift bigint",
        [
            {"_range": index, "_shift": start - min_id}
            for (index, min_id, _), start in zip(partition_stats, start_ids)
        ],
    )
    row_id = col("_place") + col("_shift") + after
    return indexed.join(broadcast(offsets), "_range").select(
        *df.columns, row_id.alias(id_col)
    )


def assign_surrogate_keys(
    df: DataFrame, natural_key: Sequence[str], id_col: str, after: Column | int = 0
) -> DataFrame:
    """Add a unique surrogate key greater than ``after`` in the new column ``id_col``.

    ``natural_key`` must be unique. It is hashed into one of ``KEY_BUCKETS`` buckets with interleaved key sequences.
    This takes one balanced shuffle and is deterministic regardless of input partitioning.
    """
    bucketed = df.withColumn("_lane", pmod(xxhash64(*natural_key), lit(KEY_BUCKETS)))
    row_number = F.row_number().over(Window.partitionBy("_lane").orderBy(*natural_key))
    numbered = bucketed.withColumn(
        id_col, (row_number.cast("bigint") - 1) * KEY_BUCKETS + col("_lane") + 1
    )
    return numbered.withColumn(id_col, col(id_col) + after).drop("_lane")
