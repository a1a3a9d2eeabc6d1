"""Keyed upserts that compute a table's next state from target and source DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from tallyhouse.operators.numbering import assign_surrogate_keys, max_key_subquery

INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"
KEPT = "KEPT"


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: Sequence[str] | None = None,
    when_differs: Sequence[str] | None = None,
    surrogate: str | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target``, which is None for a new table. Both must be unique on ``keys``.

    Matched rows take the ``update`` columns (default: all non-key source columns) from the source. If
    ``when_differs`` is set, a row is updated only when one of those columns differs; a null on either side does not
    count as a difference. New rows get a surrogate key in the ``surrogate`` column, and existing rows keep theirs.

    ``merge_action`` records each row's outcome: INSERTED, UPDATED, UNCHANGED, or KEPT if absent from the source.
    """
    if target is None:
        inserted = source.withColumn("merge_action", lit(INSERTED))
        return (
            assign_surrogate_keys(inserted, keys, surrogate) if surrogate else inserted
        )

    update = (
        [name for name in source.columns if name not in keys]
        if update is None
        else update
    )
    if surrogate:
        # Assign keys on the source to avoid an extra shuffle of the target. Rows that are not inserted leave gaps.
        source = assign_surrogate_keys(
            source, keys, surrogate, max_key_subquery(target, surrogate)
        )
    value_cols = [name for name in source.columns if name not in keys]
    change_conditions = [
        col(name) != col(f"_offer.{name}") for name in when_differs or ()
    ]
    action = (
        when(isnull("_stored"), INSERTED)
        .when(isnull("_offer"), KEPT)
        .when(
            reduce(operator.or_, change_conditions) if change_conditions else lit(True),
            UPDATED,
        )
        .otherwise(UNCHANGED)
    )
    is_new = isnull("_stored")
    is_upserted = is_written()
    merged_cols = {
        name: when(
            is_upserted if name in update else is_new, col(f"_offer.{name}")
        ).otherwise(col(name))
        for name in value_cols
    }
    return (
        target.withColumn("_stored", lit(True))
        .join(
            source.select(*keys, struct(*value_cols).alias("_offer")),
            list(keys),
            "full",
        )
        .withColumn("merge_action", action)
        .withColumns(merged_cols)
        .drop("_stored", "_offer")
    )


def is_written() -> Column:
    """Return a predicate matching the rows that a merge inserted or updated."""
    return col("merge_action").isin(INSERTED, UPDATED)


def update_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], marker: str
) -> DataFrame:
    """Update matching ``target`` rows with the columns of ``updates``, without inserting rows.

    ``updates`` must be unique on ``keys``. The new boolean column ``marker`` flags the matched rows.
    """
    value_cols = [name for name in updates.columns if name not in keys]
    is_matched = isnotnull("_change")
    merged_cols = {
        name: when(is_matched, col(f"_change.{name}")).otherwise(col(name))
        for name in value_cols
    }
    return (
        target.join(
            updates.select(*keys, struct(*value_cols).alias("_change")),
            list(keys),
            "left",
        )
        .withColumns({**merged_cols, marker: is_matched})
        .drop("_change")
    )
