"""Order feed streams: staging, deduplication, completeness and batch quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.control.run import now
from tallyhouse.functions.money import money_sum
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.joins import in_key_ranges
from tallyhouse.quality.checks import COMPLETENESS_RULES, add_pass_status, pass_counts
from tallyhouse.sources.folder import ParquetFolder
from tallyhouse.sources.warehouse import Load, Warehouse
from tallyhouse.staging.mapping import as_batch, order_lines, placed_orders
from tallyhouse.streaming.sinks import UpsertTable, follow
from tallyhouse.streaming.tables import (
    BATCH_QUALITY,
    LIVE_ORDERS,
    ORDER_COMPLETENESS,
    ORDER_DELIVERIES,
)
from tallyhouse.tables import ORDER_HEADERS, ORDER_ITEMS, STG_ORDERS

ORDER_STATES = UpsertTable(ORDER_COMPLETENESS)
BATCH_QUALITY_SCORES = UpsertTable(BATCH_QUALITY, fold_share=0)


def follow_order_lines(
    warehouse: Warehouse, feeds: ParquetFolder, every: str | None = None
) -> StreamingQuery:
    """Join incoming order items to the available headers and stage each micro-batch with its own batch ID.

    Each micro-batch reads only the headers in the key ranges that cover its order IDs.
    """

    def stage_batch(batch_df: DataFrame, micro_batch_id: int) -> Load:
        headers = feeds.read(ORDER_HEADERS).filter(in_key_ranges(batch_df, "order_id"))
        lines = order_lines(placed_orders(headers), batch_df)
        return warehouse.append(
            LIVE_ORDERS,
            as_batch(lines, LIVE_ORDERS, micro_batch_id + 1, now()),
            mark=micro_batch_id,
        )

    return follow(warehouse, feeds.stream(ORDER_ITEMS), LIVE_ORDERS, stage_batch, every)


def follow_deliveries(
    warehouse: Warehouse, feeds: ParquetFolder, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and append order header records, no matter how late a duplicate arrives.

    ``dropDuplicates`` would shuffle every duplicate to the task that holds its state. An aggregation combines
    duplicates before the shuffle: a record is new if it was first and last seen in the same micro-batch.
    """
    # In a stream, current_timestamp() is the micro-batch timestamp, restored from the checkpoint on replay.
    headers = feeds.stream(ORDER_HEADERS).withColumn("seen", current_timestamp())
    distinct_headers = headers.groupBy(*ORDER_DELIVERIES.columns).agg(
        (F.min("seen") == F.max("seen")).alias("is_new")
    )

    def append_new_records(batch_df: DataFrame, micro_batch_id: int) -> Load:
        return warehouse.append(
            ORDER_DELIVERIES,
            batch_df.filter("is_new").drop("is_new"),
            mark=micro_batch_id,
        )

    return follow(
        warehouse, distinct_headers, ORDER_DELIVERIES, append_new_records, every
    )


def follow_completeness(
    warehouse: Warehouse, feeds: ParquetFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain header and line counts per order, and flag orders with no header or no lines.

    The two streams are unioned and aggregated rather than joined, so the state is one row per order.
    """
    headers_and_items = union_by_name(
        [
            feeds.stream(ORDER_HEADERS).selectExpr(
                "order_id", "true AS is_header", "order_date"
            ),
            feeds.stream(ORDER_ITEMS).selectExpr(
                "order_id", "false AS is_header", "quantity * unit_price AS gross"
            ),
        ]
    )
    orders = (
        headers_and_items.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            count_if("is_header").alias("header_rows"),
            count_if(~col("is_header")).alias("line_rows"),
            F.max("order_date").alias("order_date"),
            money_sum("gross").alias("gross_amount"),
        )
    )
    order_state = when(col("header_rows") == 0, "NO_HEADER").when(
        col("line_rows") == 0, "NO_LINES"
    )
    return ORDER_STATES.follow(
        warehouse,
        orders.withColumn("order_state", order_state.otherwise("COMPLETE")),
        every,
    )


def follow_batch_quality(
    warehouse: Warehouse, feeds: ParquetFolder, every: str | None = None
) -> StreamingQuery:
    """Update the completeness score of each order batch as its rows arrive."""
    counts = (
        feeds.stream(STG_ORDERS)
        .groupBy("batch_id")
        .agg(*pass_counts(COMPLETENESS_RULES[STG_ORDERS]()))
    )
    scores = add_pass_status(counts).withColumn(
        "records_failed", col("records_checked") - col("records_passed")
    )
    return BATCH_QUALITY_SCORES.follow(warehouse, scores, every)
