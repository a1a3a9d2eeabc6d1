"""Hot key detection and salting for skewed joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.operators.ranking import top_n_per_key

SALT_COLUMN = "_salt"
# A key is hot if it has at least 1 / max(this, shuffle partitions) of the rows, which bounds the number of hot keys.
HOT_KEY_DIVISOR = 100
# Fraction of rows sampled to detect hot keys. Affects only how a join is partitioned, never its result.
SAMPLE_FRACTION = 0.01


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def key_hash(
    rows: DataFrame, keys: Sequence[str], key_aliases: Mapping[str, str] | None = None
) -> Column:
    """Hash the keys after casting them to their types in ``rows``, so the hash matches on both sides of a join.

    ``key_aliases`` maps the keys to their column names on the side being hashed, if those differ.
    """
    dtypes = dict(rows.dtypes)
    return xxhash64(
        *(
            col(key_aliases[key] if key_aliases else key).try_cast(dtypes[key])
            for key in keys
        )
    )


class HotKeys:
    """Lazily detects the hot values of one or more join keys in a single scan."""

    def __init__(self, rows: DataFrame, *keys: Sequence[str]) -> None:
        self._rows = rows
        self._keys = [tuple(key) for key in keys]

    def hashes(self, key: Sequence[str]) -> list[int]:
        """Return the hashes of the hot values of ``key``."""
        return self._found[self._keys.index(tuple(key))]

    @cached_property
    def _found(self) -> list[list[int]]:
        divisor = max(HOT_KEY_DIVISOR, get_shuffle_partitions(self._rows))
        hashes = self._rows.select(
            array(*(xxhash64(*key) for key in self._keys)).alias("hashes")
        )
        sampled = hashes.sample(SAMPLE_FRACTION, seed=0).select(
            posexplode("hashes").alias("key", "hash")
        )
        counts = sampled.groupingSets([["key", "hash"], ["key"]], "key", "hash").count()
        top_counts = top_n_per_key(
            counts, ["key"], [desc("count"), "hash"], divisor + 1, "rank"
        ).collect()
        sample_size = max((row["count"] for row in top_counts), default=0)
        hot_values = [
            row
            for row in top_counts
            if row["hash"] is not None and row["count"] * divisor >= sample_size
        ]
        return [
            [row["hash"] for row in hot_values if row["key"] == key_index]
            for key_index in range(len(self._keys))
        ]


def salt_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_hashes: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` as an extra join key, salting hot keys in ``rows`` and replicating them in ``lookup_df``.

    The salt is derived from the input partition ID. Unlike a content hash, it also spreads duplicate rows,
    and unlike a random number, it is stable across task retries.
    """
    num_salts = get_shuffle_partitions(rows)
    is_hot = key_hash(rows, keys).isin(hot_hashes)
    row_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return rows.withColumn(SALT_COLUMN, row_salt), lookup_df.dropna(
        subset=list(keys)
    ).withColumn(SALT_COLUMN, all_salts)
