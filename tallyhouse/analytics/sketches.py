"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import MONEY, to_cents
from tallyhouse.functions.text import is_not_blank

# 2^14 HyperLogLog registers give a 0.8% standard error on distinct counts and use at most 16 KB.
REGISTER_BITS = 14
PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
HOT_KEY_MIN_SHARE = 0.01


def monthly_buyers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per month, and cumulative distinct customers, using HyperLogLog."""

    def build_sketch(column: str) -> Column:
        return hll_sketch_agg(when(is_not_blank(column), col(column)), REGISTER_BITS)

    monthly_sketches = (
        orders.filter(isnotnull("order_date"))
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            count("*").alias("row_count"),
            build_sketch("customer_id").alias("buyers"),
            build_sketch("order_id").alias("orders"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_buyers = hll_union_agg("buyers").over(Window.orderBy("order_month"))
    return monthly_sketches.select(
        "order_month",
        "row_count",
        hll_sketch_estimate("buyers").alias("approx_customers"),
        hll_sketch_estimate("orders").alias("approx_orders"),
        hll_sketch_estimate(cumulative_buyers).alias("approx_customers_to_date"),
    )


def monthly_amount_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly percentiles of line totals. Each estimate is an amount observed in that month."""
    # The sketch stores floats, so convert to integer cents to avoid precision loss.
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        to_cents("total_amount"), probabilities, QUANTILE_ACCURACY
    )
    return (
        orders.filter("order_date IS NOT NULL AND total_amount IS NOT NULL")
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            count("*").alias("value_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("cents"),
        )
        .select(
            "order_month", "value_count", explode("cents").alias("percentile", "cents")
        )
        .select(
            "order_month",
            "percentile",
            "value_count",
            (col("cents").cast("decimal(12,0)") / 100).cast(MONEY).alias("amount"),
        )
    )


def find_hot_keys(
    df: DataFrame, column: str, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find values that account for at least ``min_share`` of the rows where ``column`` is not null.

    A frequent-items sketch (Karp, Shenker and Papadimitriou, 2003) yields at most 2 / ``min_share`` candidates
    with no false negatives. A second pass counts only those candidates, so the long tail is never shuffled.
    """
    values = df.select(col(column).alias("value")).filter(isnotnull("value"))
    candidates = values.freqItems(["value"], min_share / 2).select(
        explode("value_freqItems").alias("key_value")
    )
    joined = values.join(
        broadcast(candidates), col("value") == col("key_value"), "left"
    )
    counts = joined.groupBy("key_value").agg(count("*").alias("estimated_rows"))
    summary = counts.agg(
        F.sum("estimated_rows").alias("total_rows"),
        collect_list(struct("*")).alias("candidates"),
    )
    return (
        summary.select("total_rows", inline("candidates"))
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") / col("total_rows") >= min_share)
        )
        .select(
            lit(column).alias("column_name"),
            "key_value",
            "total_rows",
            "estimated_rows",
        )
    )
