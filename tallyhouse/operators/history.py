"""Type 2 slowly changing dimension (SCD2) versioning and sessionization."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from tallyhouse.functions.dates import seconds_between
from tallyhouse.functions.text import flag

OPEN_END_DATE = date(9999, 12, 31)


def build_scd2_versions(
    snapshots: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build contiguous, non-overlapping SCD2 versions from one snapshot per key and day.

    A new version starts whenever ``tracked_cols`` differ from the previous snapshot, using null-safe comparison.
    With one snapshot per day, each key's window is bounded by the number of days.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    values = struct(*tracked_cols)
    changes = snapshots.withColumn(
        "_starts", ~values.eqNullSafe(lag(values).over(window))
    ).filter("_starts")
    next_effective_date = lead(date_col).over(window)
    return changes.select(
        key,
        row_number().over(window).alias("version_number"),
        *tracked_cols,
        col(date_col).alias("effective_date"),
        coalesce(date_sub(next_effective_date, 1), lit(OPEN_END_DATE)).alias(
            "end_date"
        ),
        flag(isnull(next_effective_date)).alias("is_current"),
    )


def sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    start: str,
    end: str,
    gap: int,
    name: str,
) -> DataFrame:
    """Assign the same session number to a key's intervals that overlap or are at most ``gap`` seconds apart.

    Pre-aggregate individual events into time buckets so that each key's window is bounded by the length of history.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn("_opens", seconds_between(prev_max_end, start) > gap)
    return flagged.withColumn(name, count_if("_opens").over(window)).drop("_opens")
