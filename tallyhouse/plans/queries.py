"""End-to-end runs that load the tables in a folder into a scratch warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.control.run import (
    AS_OF,
    BACKFILL,
    FULL,
    INCREMENTAL,
    Run,
    make_batch_id,
)
from tallyhouse.functions.dates import timestamp
from tallyhouse.functions.money import money_sum, nulls_to_zero
from tallyhouse.operators.combine import union_by_name
from tallyhouse.plans.publishing import publish_lines, summarize_published_months
from tallyhouse.reporting.calendar import generate_dates
from tallyhouse.sources.folder import ParquetFolder, TableSource
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.layer import StagedData
from tallyhouse.tables import (
    AGG_DAILY_SALES,
    CLEAN_CUSTOMERS,
    CLEAN_ORDERS,
    CLEAN_PRODUCTS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    INT_CUSTOMERS,
    INT_ORDERS,
    INT_PRODUCTS,
    ORDER_HEADERS,
    RUN_STATISTICS,
    STAGING,
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PRODUCTS,
)

# Maps each table that a run loads to the amount column used for its control total, if any.
_CONTROL_AMOUNTS = {
    **dict.fromkeys((STG_CUSTOMERS, INT_CUSTOMERS, CLEAN_CUSTOMERS, DIM_CUSTOMER)),
    **dict.fromkeys(
        (STG_PRODUCTS, INT_PRODUCTS, CLEAN_PRODUCTS, DIM_PRODUCT), "unit_cost"
    ),
    STG_ORDERS: "total_amount",
    INT_ORDERS: None,
    CLEAN_ORDERS: "final_amount",
    FACT_SALES: "total_amount",
    AGG_DAILY_SALES: "total_revenue",
}


class _ExtractsAsOf(NamedTuple):
    """A view of the extracts that excludes orders dated after ``moment``."""

    tables: TableSource
    moment: datetime

    def read(self, table: Table) -> DataFrame:
        df = self.tables.read(table)
        return (
            df.filter(col("order_date") <= timestamp(self.moment))
            if table is ORDER_HEADERS
            else df
        )


def resume_stopped_load(
    spark: SparkSession, folder: str, stop_at: date = date(2024, 7, 1)
) -> DataFrame:
    """Publish staged lines by month, stop at ``stop_at``, then resume. Return one summary row per month."""
    warehouse = Warehouse.scratch(spark)
    orders = ParquetFolder(spark, folder).read(STG_ORDERS)
    publish_lines(Run(warehouse), orders, hold_from=stop_at)
    reopened = Warehouse(spark, warehouse.root)
    publish_lines(Run(reopened), orders)
    return summarize_published_months(reopened)
