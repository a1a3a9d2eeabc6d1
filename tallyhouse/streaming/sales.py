"""Daily sales totals, updated incrementally from order lines, amendments and cancellations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning.orders import current_lines
from tallyhouse.functions.codes import is_void
from tallyhouse.functions.money import money_sum, null_to_zero, safe_divide, unit_sum
from tallyhouse.operators.joins import filter_by_keys, in_key_ranges
from tallyhouse.operators.ranking import latest
from tallyhouse.sources.folder import ParquetFolder
from tallyhouse.sources.warehouse import Load, Warehouse
from tallyhouse.streaming.sinks import UpsertTable, follow
from tallyhouse.streaming.tables import LIVE_DAILY_SALES, LIVE_LINES
from tallyhouse.tables import LINE_KEY, STG_ORDERS


def _aggregate_daily_totals(entries: DataFrame) -> DataFrame:
    """Sum totals and deltas by date, dropping dates whose measures all net to zero."""
    daily_totals = entries.groupBy("agg_date").agg(
        F.sum("total_orders").alias("total_orders"),
        unit_sum("total_quantity").alias("total_quantity"),
        money_sum("total_revenue").alias("total_revenue"),
    )
    average = safe_divide("total_revenue", "total_orders").try_cast(
        LIVE_DAILY_SALES.types["average_order_value"]
    )
    nonzero_totals = daily_totals.filter(
        "total_orders <> 0 OR total_quantity <> 0 OR total_revenue <> 0"
    )
    return nonzero_totals.withColumn("average_order_value", average)


CURRENT_ORDER_LINES = UpsertTable(LIVE_LINES, is_sorted=True)
DAILY_TOTALS = UpsertTable(LIVE_DAILY_SALES, _aggregate_daily_totals, fold_share=0)


def follow_daily_sales(
    warehouse: Warehouse, feeds: ParquetFolder, every: str | None = None
) -> StreamingQuery:
    """Add each newer order line version to its date's totals and retract the previous version.

    Each micro-batch reads only the stored lines in the key ranges that cover its order IDs.
    """

    def upsert_batch(batch_df: DataFrame, micro_batch_id: int) -> Load:
        existing_lines = warehouse.read(LIVE_LINES)
        if warehouse.exists(LIVE_LINES):
            existing_lines = existing_lines.filter(in_key_ranges(batch_df, "order_id"))
        lines_load = CURRENT_ORDER_LINES.write(
            warehouse, _get_newer_versions(existing_lines, batch_df), micro_batch_id
        )
        delta_array = array(
            _build_sales_delta("", 1), _build_sales_delta("previous.", -1)
        )
        deltas = (
            lines_load.read().select(inline(delta_array)).filter(isnotnull("agg_date"))
        )
        DAILY_TOTALS.upsert(warehouse, _aggregate_daily_totals(deltas), micro_batch_id)
        CURRENT_ORDER_LINES.publish(warehouse, lines_load, micro_batch_id)
        return lines_load

    sales_lines = feeds.stream(STG_ORDERS).select(
        *LINE_KEY,
        *STG_ORDERS.key,
        when(~is_void("status"), col("order_date")).alias("sale_date"),
        null_to_zero("order_quantity").alias("quantity"),
        (null_to_zero("total_amount") + null_to_zero("tax_amount")).alias("revenue"),
    )
    return follow(warehouse, sales_lines, LIVE_LINES, upsert_batch, every)


def _get_newer_versions(
    existing_lines: DataFrame, incoming_lines: DataFrame
) -> DataFrame:
    """Return incoming lines that are new or supersede the stored version, which is attached as ``previous``."""
    latest_incoming = current_lines(incoming_lines)
    latest_existing = latest(
        filter_by_keys(existing_lines, incoming_lines, LINE_KEY),
        LINE_KEY,
        STG_ORDERS.key,
    )
    version = struct(*STG_ORDERS.key)
    previous_record = struct(
        version.alias("version"), "sale_date", "quantity", "revenue"
    )
    joined = latest_incoming.join(
        latest_existing.select(*LINE_KEY, previous_record.alias("previous")),
        list(LINE_KEY),
        "left",
    )
    return joined.filter(isnull("previous") | (version > col("previous.version")))


def _build_sales_delta(prefix: str, sign: int) -> Column:
    return struct(
        col(f"{prefix}sale_date").alias("agg_date"),
        lit(sign).alias("total_orders"),
        (col(f"{prefix}quantity") * sign).alias("total_quantity"),
        (col(f"{prefix}revenue") * sign).alias("total_revenue"),
    )
