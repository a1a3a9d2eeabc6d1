"""Read and filter the customer, product and order staging tables as a group."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import timestamp
from tallyhouse.operators.combine import union_by_name
from tallyhouse.sources.folder import TableSource
from tallyhouse.sources.table import Table
from tallyhouse.tables import STAGING


def filter_after_batch(df: DataFrame, batch_id: int | None) -> DataFrame:
    """Return rows from batches after ``batch_id``, or all rows if it is None."""
    return df if batch_id is None else df.filter(col("batch_id") > batch_id)


class StagedData(NamedTuple):
    """Staged customers, products and orders."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    @classmethod
    def read(cls, source: TableSource) -> StagedData:
        """Read the staging tables from a Parquet folder or a warehouse."""
        return cls(*map(source.read, STAGING))

    def after(self, batch_id: int | None) -> StagedData:
        """Filter each table to batches after ``batch_id``, or keep all rows if it is None."""
        return StagedData(*(filter_after_batch(df, batch_id) for df in self))

    def deliveries(self) -> DataFrame:
        """Return each staged row's table name, row number within its batch, batch ID, source system and load time."""
        return union_by_name(
            df.select(
                lit(table.label).alias("table_name"),
                col(table.columns[0]).alias("row_number"),
                "batch_id",
                "source_system",
                "load_timestamp",
            )
            for table, df in zip(STAGING, self)
        )

    def last_batch(self, exclude_batch_id: int | None = None) -> int | None:
        """Return the highest staged batch ID other than ``exclude_batch_id``, or None if there is none."""
        metadata_df = self.deliveries().filter(
            ~col("batch_id").eqNullSafe(exclude_batch_id)
        )
        return metadata_df.agg(F.max("batch_id")).first()[0]


class StagingAsOf(NamedTuple):
    """A point-in-time view of the staging tables just before ``moment``."""

    tables: TableSource
    moment: datetime

    def read(self, table: Table) -> DataFrame:
        """Read the rows of a staging table that were loaded before ``moment``."""
        return self.tables.read(table).filter(
            col("load_timestamp") < timestamp(self.moment)
        )
