"""Archive of staged orders, partitioned by date range so each partition can be read and overwritten independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.control.run import Run, StepResult
from tallyhouse.functions.money import money_sum
from tallyhouse.operators.combine import union_by_name
from tallyhouse.sources.table import DATE_RANGES
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import ORDER_ARCHIVE


def archive_orders(run: Run, staged_orders: DataFrame) -> StepResult:
    """Overwrite the archive with the staged orders."""
    with run.step("archive_orders", ORDER_ARCHIVE) as step:
        step.count(run.warehouse.replace(ORDER_ARCHIVE, staged_orders))
    return step


def deduplicate_date_range(run: Run, date_range: str) -> StepResult:
    """Remove exact duplicates from one archive partition without reading or writing the others."""
    warehouse = run.warehouse
    with run.step("remove_archived_copies", ORDER_ARCHIVE, "DELETE") as step:
        if date_range not in DATE_RANGES:
            raise ValueError(f"unknown date range: {date_range}")
        count_before = warehouse.count(ORDER_ARCHIVE)
        distinct_rows = warehouse.read(ORDER_ARCHIVE, [date_range]).distinct()
        warehouse.replace(ORDER_ARCHIVE, distinct_rows, partitions=[date_range])
        step.rows = count_before - warehouse.count(ORDER_ARCHIVE)
    return step


def summarize_date_ranges(warehouse: Warehouse) -> DataFrame:
    """Return the row count, first and last order dates, and total amount for each archive partition."""
    return union_by_name(
        warehouse.read(ORDER_ARCHIVE, [date_range]).select(
            lit(date_range).alias("partition_name"),
            count("*").alias("row_count"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            money_sum("total_amount").alias("total_amount"),
        )
        for date_range in DATE_RANGES
    )
