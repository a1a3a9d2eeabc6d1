"""Table definitions: schema, key, defaults, partitioning and quarantine."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    month,
    when,
)

# Range partitions of date-partitioned tables, each mapped to its exclusive upper bound.
# The open range holds all later dates and nulls. Changing the ranges requires rewriting those tables.
CLOSED_RANGES = {"part_2023": date(2024, 1, 1), "part_2024": date(2025, 1, 1)}
OPEN_RANGE = "part_future"
DATE_RANGES = (*CLOSED_RANGES, OPEN_RANGE)
# Years with monthly subpartitions. Null and out-of-range dates share one, so typos cannot create thousands of them.
MONTHLY_YEARS = (2020, 2040)

# Top-level partitions other than date ranges: unpartitioned data, data stored by batch, and the quarantine.
# A partition name is a top-level name with an optional subpartition, such as "part_2024.202406" or "batch.7".
UNPARTITIONED = "whole"
BATCH = "batch"
REJECTED = "rejected"


def date_range(date_col: str) -> Column:
    """Return an expression that maps the date in ``date_col`` to its range partition name."""
    range_cases = [
        when(col(date_col) < upper_bound, name)
        for name, upper_bound in CLOSED_RANGES.items()
    ]
    return coalesce(*range_cases, lit(OPEN_RANGE))


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition with an explicit schema, which is never inferred from files.

    ``key`` identifies a row. ``defaults`` maps columns that a load may omit to SQL expressions. ``ranged_by`` is
    the date column used for range partitioning. ``quarantine`` defines the schema for rejected rows, those with a
    non-null ``reason``. ``sections`` subpartitions both accepted and rejected rows, so a load can overwrite or drop
    a single month or batch. Rows matching ``final_when`` are immutable and are stored in a separate subpartition
    for their month. ``identity`` is a surrogate key column whose nulls are filled with generated keys.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    ranged_by: str | None = None
    quarantine: Table | None = None
    sections: Literal["month", "batch"] | None = None
    final_when: str | None = None
    identity: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column names to data types, in schema order."""
        return dict(re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", self.ddl))

    @property
    def columns(self) -> list[str]:
        """Column names, in schema order."""
        return list(self.types)

    @property
    def text_columns(self) -> list[str]:
        """String column names, in schema order."""
        return [name for name, dtype in self.types.items() if dtype == "string"]

    @property
    def label(self) -> str:
        """Display name used in logs and reports."""
        return self.name.upper()

    def variant(self, name: str, **overrides: object) -> Table:
        """Return a copy of this definition with a new name and optional field overrides."""
        return replace(self, name=name, **overrides)

    def partition(self, df: DataFrame) -> Column | None:
        """Return an expression for each row's partition name, or None if no partitioning is needed."""
        has_rejects = self.quarantine is not None and "reason" in df.columns
        if not (has_rejects or self.ranged_by or self.sections):
            return None
        top_level = (
            date_range(self.ranged_by)
            if self.ranged_by
            else lit(BATCH if self.sections else UNPARTITIONED)
        )
        if has_rejects:
            top_level = when(isnull("reason"), top_level).otherwise(REJECTED)
        if self.sections is None:
            return top_level
        if self.sections == "month":
            year = F.year(self.ranged_by)
            subpartition = when(
                year.between(*MONTHLY_YEARS), year * 100 + month(self.ranged_by)
            )
        else:
            subpartition = col("batch_id")
        final_suffix = when(expr(self.final_when or "false"), "final")
        return concat_ws(
            ".",
            top_level,
            coalesce(subpartition.cast("string"), lit("other")),
            final_suffix,
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names for the rows in ``df``."""
        return {name for (name,) in df.select(self.partition(df)).distinct().collect()}

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast and reorder ``df`` to the declared schema, using defaults for missing columns. Extra columns go last."""
        input_cols = df.columns
        types = self.types
        defaults = {self.identity: "NULL", **self.defaults}
        source_exprs = {
            name: name if name in input_cols else defaults.get(name, name)
            for name in types
        }
        cast_exprs = [
            f"CAST({source_exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in types.items()
        ]
        return df.selectExpr(
            *cast_exprs, *(name for name in input_cols if name not in types)
        )
