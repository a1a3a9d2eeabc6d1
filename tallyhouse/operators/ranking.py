"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from tallyhouse.functions import ColumnOrName


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_col``.

    Spark also applies the row number filter before the shuffle, so each task shuffles at most ``n`` rows
    per key regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest(
    rows: DataFrame, keys: Sequence[str], recency: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row per key, sorting by the ``recency`` columns in descending order with nulls last."""
    # Sort on a hash first: Spark's fast path compares an eight-byte prefix, which business IDs often share.
    hashed = rows.withColumn("_key_hash", xxhash64(*keys))
    newest_first = [desc(column) for column in recency]
    return top_n_per_key(hashed, ["_key_hash", *keys], newest_first, 1, "_age").drop(
        "_key_hash", "_age"
    )


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, assuming rows with equal keys are identical. Faster than ``dropDuplicates`` on wide rows."""
    return top_n_per_key(rows, keys, keys[:1], 1, "_copy").drop("_copy")
