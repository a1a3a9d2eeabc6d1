"""Lookup, interval and temporal joins."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lead,
    left,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
)

from tallyhouse.functions.dates import HOUR, SECOND, month_number, time_bucket
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    fits_broadcast,
    key_hash,
    salt_hot_keys,
)

# Maximum Bloom filter size in 64-bit words. With ten million keys it still rejects 90% of non-matching rows.
BLOOM_FILTER_WORDS = 2**20
# Approximate limit on the number of range predicates that ``in_key_ranges`` pushes down to a scan.
MAX_KEY_RANGES = 128


def hint_no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast; Spark underestimates narrow projections of compressed tables."""
    return df.hint("merge")


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if ``df`` is too large to broadcast, which avoids sorting the streamed side.

    Each task holds its partition of ``df`` in memory, so ``df`` should have one narrow row per key to shuffle evenly.
    """
    return df if fits_broadcast(df) else df.hint("shuffle_hash")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    skewed_like: DataFrame | HotKeys | None = None,
    is_large: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` and the optional ``where`` condition.

    A broadcast is never forced: Spark broadcasts ``lookup_df`` only if it is under the session's threshold and
    ``is_large`` is false. Otherwise both sides are shuffled, and hot keys are eagerly detected in ``skewed_like``
    (``df`` itself or an upstream source that is cheap to scan) and salted. Adaptive query execution (AQE) handles
    any remaining skew.
    """
    hot_keys = (
        HotKeys(skewed_like, keys)
        if isinstance(skewed_like, DataFrame)
        else skewed_like
    )
    if (
        hot_keys
        and (is_large or not fits_broadcast(lookup_df))
        and (hot_hashes := hot_keys.hashes(keys))
    ):
        return lookup_join(
            *salt_hot_keys(df, lookup_df, keys, hot_hashes),
            [*keys, SALT_COLUMN],
            how,
            where=where,
            is_large=is_large,
        ).drop(SALT_COLUMN)
    # Hashes sort faster than IDs with a common prefix. Joining on the hash also prevents the join from sharing
    # a shuffle with an adjacent operator, which would disable AQE skew join optimization.
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    hash_matches = key_hash(df, keys) == key_hash(df, keys, key_aliases)
    conditions = [
        hash_matches,
        *(col(key) == col(alias) for key, alias in key_aliases.items()),
    ]
    if where is not None:
        conditions.append(where)
    right_df = lookup_df.withColumnsRenamed(key_aliases)
    return df.join(
        hint_no_broadcast(right_df) if is_large else right_df, conditions, how
    ).drop(*key_aliases.values())


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a "left" or "left_anti" ``lookup_join``, shuffling only rows that may match. Reads both sides twice."""
    candidates, unmatched = split_by_bloom_filter(df, lookup_df, keys)
    return union_by_name(
        [lookup_join(candidates, lookup_df, keys, how, is_large=True), unmatched]
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join a large ``df`` to ``keys_df`` when few rows are expected to match. Reads ``keys_df`` twice."""
    return lookup_join(
        prefilter_by_keys(df, keys_df, keys),
        keys_df.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose ``keys`` occur in ``keys_df``, plus a few false positives, without shuffling ``df``."""
    return split_by_bloom_filter(df, keys_df, keys)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``keys_df`` and definite non-matches.

    The Bloom filter has at most ``BLOOM_FILTER_WORDS`` rows, so it can be broadcast regardless of key cardinality.
    """
    hash_col = key_hash(df, keys)
    one = lit(1).cast("bigint")
    word_index = pmod(hash_col, lit(BLOOM_FILTER_WORDS))
    bit1, bit2 = (
        call_function("shiftleft", one, shiftright(hash_col, shift).cast("int"))
        for shift in (40, 52)
    )
    mask = bit1.bitwiseOR(bit2)
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom), might_contain, "left_semi"), df.join(
        broadcast(bloom), might_contain, "left_anti"
    )


def in_key_ranges(keys_df: DataFrame, key: str) -> Column:
    """Build a data-skipping predicate from a few ranges that cover every ``key`` in ``keys_df``.

    Keys with a common prefix share a range. Uses the longest prefixes that stay within ``MAX_KEY_RANGES``.
    """
    key_str = col(key).cast("string")
    exploded = keys_df.dropna(subset=key).withColumn(
        "_ignored", explode(lit([0, 2, 4, 6, 2**30]))
    )
    prefix_groups = exploded.groupBy(
        "_ignored", left(key_str, length(key_str) - col("_ignored"))
    )
    ranges = (
        prefix_groups.agg(F.min(key), F.max(key))
        .orderBy(desc("_ignored"))
        .take(MAX_KEY_RANGES)
    )
    # If the limit was reached, the finest-grained level may be incomplete, so skip it.
    levels = sorted({row[0] for row in ranges})[len(ranges) == MAX_KEY_RANGES :]
    conditions = [
        col(key).between(min_key, max_key)
        for level, _, min_key, max_key in ranges
        if level == levels[0]
    ]
    return reduce(operator.or_, conditions, lit(False))


def interval_join(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    start: str,
    end: str,
    period: Callable[[str], Column],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``intervals`` on ``keys`` and ``start <= at < end``.

    ``period`` maps a time column to a bucket number, such as a day or month. Intervals are exploded into every bucket
    they overlap, so rows are compared only within their own bucket and hot keys are spread across buckets.
    """
    exploded = intervals.withColumn(
        "_period", explode(sequence(period(start), period(end)))
    )
    in_interval = (col(start) <= col(at)) & (col(at) < col(end))
    df = df.withColumn("_period", period(at))
    if skewed_like is not None:
        skewed_like = skewed_like.withColumn("_period", period(at))
    return lookup_join(
        df,
        exploded,
        [*keys, "_period"],
        how,
        where=in_interval,
        skewed_like=skewed_like,
    ).drop("_period")


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    *,
    at: str,
    since: str,
    value: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add each key's value as of the date ``at`` (``<value>_then``) and its latest value (``<value>_now``).

    ``history`` has one row per key and ``since`` date, so each key's window is bounded by the number of days.
    """
    valid_to = lead(since).over(Window.partitionBy(key).orderBy(since))
    versions = history.select(
        key,
        col(value).alias("_value"),
        col(since).alias("_since"),
        valid_to.alias("_until"),
    )
    current = versions.filter("_until IS NULL").selectExpr(
        key, f"_value AS {value}_now", "_since AS _now_since"
    )
    expired = versions.filter("_until IS NOT NULL")
    joined = lookup_join(df, current, [key], skewed_like=skewed_like)
    joined = interval_join(
        joined,
        expired,
        [key],
        at=at,
        start="_since",
        end="_until",
        period=month_number,
        skewed_like=skewed_like,
    )
    as_of_value = when(col(at) >= col("_now_since"), col(f"{value}_now")).otherwise(
        col("_value")
    )
    return joined.withColumn(f"{value}_then", as_of_value).drop(
        "_value", "_since", "_until", "_now_since"
    )


def next_event_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    event_time: str,
    slots: Sequence[int] = (SECOND, HOUR),
) -> DataFrame:
    """Left-join each row to the first event with the same ``keys`` strictly after ``at``.

    Ties are broken by the remaining event columns. To avoid sorting a key's whole timeline in one task, even during
    a burst, the search runs within the smallest time buckets and then across buckets using one aggregate row each.
    ``slots`` lists the bucket sizes, each a multiple of the previous one.
    """
    payload_cols = [name for name in events.columns if name not in (*keys, event_time)]
    candidates = events.dropna(subset=[*keys, event_time]).select(
        *keys,
        col(event_time).alias(at),
        struct(event_time, *payload_cols).alias("_event"),
    )
    bucket_cols = {f"_slot_{size}": time_bucket(at, size) for size in slots}

    def add_next_event(
        points: DataFrame, time_col: str, *parent_buckets: str
    ) -> DataFrame:
        """Return one row per key and ``time_col``, with the first strictly later event as ``_next``."""
        partition_cols = [*keys, *parent_buckets]
        points = points.groupBy(*partition_cols, time_col).agg(
            F.min("_event").alias("_event")
        )
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(desc(time_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        result = points.withColumn("_next", F.min("_event").over(window))
        if not parent_buckets:
            return result
        fallback = add_next_event(points, *parent_buckets).select(
            *partition_cols, col("_next").alias("_beyond")
        )
        return lookup_join(result, fallback, partition_cols).withColumn(
            "_next", coalesce("_next", "_beyond")
        )

    timeline = (
        df.select(*keys, at)
        .unionByName(candidates, allowMissingColumns=True)
        .withColumns(bucket_cols)
    )
    return lookup_join(
        df,
        add_next_event(timeline, at, *bucket_cols).select(*keys, at, "_next.*"),
        [*keys, at],
    )
