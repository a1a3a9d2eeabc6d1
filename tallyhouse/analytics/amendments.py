"""Reports on order amendments: revenue restatements and status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    struct,
    when,
)

from tallyhouse.cleaning.normalize import (
    filter_identified_lines,
    latest_orders_per_batch,
)
from tallyhouse.functions.codes import ORDER_STATUSES, is_void
from tallyhouse.functions.dates import HOUR, seconds_between
from tallyhouse.functions.money import money_sum, null_to_zero
from tallyhouse.tables import LINE_KEY, STG_ORDERS


def restatements(staged_orders: DataFrame) -> DataFrame:
    """Compare originally staged revenue with current revenue and count restated lines per order date."""
    revenue = null_to_zero(when(~is_void("status"), col("total_amount"))).alias(
        "revenue"
    )
    versions = filter_identified_lines(staged_orders).select(
        *LINE_KEY,
        struct(*STG_ORDERS.key, struct("order_date", revenue).alias("booking")).alias(
            "version"
        ),
    )
    lines = versions.groupBy(*LINE_KEY).agg(
        F.min("version")["booking"].alias("first"),
        F.max("version")["booking"].alias("last"),
    )
    bookings = lines.selectExpr(
        """stack(2, first.order_date, first.revenue, NULL, false,
                    last.order_date, NULL, last.revenue, first <> last)
           AS (order_date, first_revenue, current_revenue, restated)"""
    )
    first_revenue = money_sum("first_revenue")
    current_revenue = money_sum("current_revenue")
    return (
        bookings.filter(isnotnull("order_date"))
        .groupBy("order_date")
        .agg(
            first_revenue.alias("first_revenue"),
            current_revenue.alias("current_revenue"),
            (current_revenue - first_revenue).alias("difference"),
            count_if("restated").alias("restated_lines"),
        )
    )


def status_transitions(staged_orders: DataFrame) -> DataFrame:
    """Compute the count and mean duration of transitions between standardized order statuses across batches.

    Orders are first deduplicated to one row per batch, so window partition size is bounded by the number of batches.
    """
    order_window = Window.partitionBy("order_id").orderBy("batch_id")
    snapshots = latest_orders_per_batch(staged_orders).withColumn(
        "to_status", ORDER_STATUSES.standardize("status")
    )
    transitions = snapshots.select(
        "order_id",
        lag("to_status").over(order_window).alias("from_status"),
        "to_status",
        seconds_between(
            lag("load_timestamp").over(order_window), "load_timestamp"
        ).alias("seconds"),
    )
    return (
        transitions.filter("from_status <> to_status")
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("order_count"),
            (F.sum("seconds").cast("double") / count("*") / HOUR).alias("mean_hours"),
        )
    )
