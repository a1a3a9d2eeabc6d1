"""The date dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    upper,
    weekday,
    when,
    year,
)

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.dates import date_key
from tallyhouse.functions.text import flag
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import DIM_DATE

# Days added to a calendar date to get its fiscal date.
FISCAL_OFFSET_DAYS = 90
UNKNOWN_DATE_KEY = -1


def fiscal_quarter(date_col: ColumnOrName) -> Column:
    """Return the fiscal quarter label for a date, such as FY2024Q1."""
    fiscal_date = date_add(date_col, FISCAL_OFFSET_DAYS)
    return concat(
        lit("FY"),
        year(fiscal_date).cast("string"),
        lit("Q"),
        quarter(fiscal_date).cast("string"),
    )


def generate_dates(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate one ``date_value`` row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date_value")
    )


@dataclass(frozen=True)
class Calendar:
    """A daily calendar for a range of years. Date keys are derived from the date, so lookups need no join."""

    first_year: int = 2020
    last_year: int = 2030

    def __post_init__(self) -> None:
        if not date.min.year <= self.first_year <= self.last_year <= date.max.year:
            raise ValueError(
                f"{self.first_year} to {self.last_year} is no span of years"
            )

    @classmethod
    def stored(cls, warehouse: Warehouse) -> Calendar | None:
        """Return the calendar of the warehouse's date dimension, or None if there is none."""
        mark = warehouse.mark(DIM_DATE)
        return None if mark is None else cls(*divmod(mark, 10_000))

    @property
    def mark(self) -> int:
        """The year range encoded as one integer, recorded when the date dimension is published."""
        return self.first_year * 10_000 + self.last_year

    def including(self, other: Calendar) -> Calendar:
        """Return the smallest calendar that covers both this one and ``other``."""
        return Calendar(
            min(self.first_year, other.first_year), max(self.last_year, other.last_year)
        )

    @property
    def first_day(self) -> date:
        """The first day of the calendar."""
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        """The last day of the calendar."""
        return date(self.last_year, 12, 31)

    def key(self, date_col: ColumnOrName) -> Column:
        """Return the ``date_id`` for a date, or ``UNKNOWN_DATE_KEY`` if it is null or outside the calendar."""
        in_range = as_column(date_col).between(self.first_day, self.last_day)
        return when(in_range, date_key(date_col)).otherwise(UNKNOWN_DATE_KEY)

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension. ``fiscal_year`` is the calendar year; only ``fiscal_quarter`` is offset."""
        date_col = col("date_value")
        return generate_dates(spark, self.first_day, self.last_day).select(
            date_key(date_col).alias("date_id"),
            date_col,
            upper(date_format(date_col, "EEEE")).alias("day_of_week"),
            dayofmonth(date_col).alias("day_of_month"),
            month(date_col).alias("month_num"),
            upper(date_format(date_col, "MMMM")).alias("month_name"),
            quarter(date_col).alias("quarter_num"),
            year(date_col).alias("year_num"),
            fiscal_quarter(date_col).alias("fiscal_quarter"),
            year(date_col).alias("fiscal_year"),
            flag(weekday(date_col) >= 5).alias("is_weekend"),
        )


CALENDAR = Calendar()
