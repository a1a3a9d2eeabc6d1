"""Analytical reports on the staging tables of a source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import amendments, customers, sales, sketches
from tallyhouse.cleaning.orders import sold_lines
from tallyhouse.control.run import AS_OF
from tallyhouse.operators.combine import union_by_name
from tallyhouse.reporting import histories
from tallyhouse.reporting.facts import preview_facts
from tallyhouse.sources.folder import Source, resolve_source
from tallyhouse.tables import STG_CUSTOMERS, STG_ORDERS, STG_PRODUCTS


def fiscal_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue and profit by fiscal quarter, category and customer type, with subtotals and a grand total."""
    return sales.fiscal_rollup(preview_facts(resolve_source(spark, source)))


def top_products_by_category(
    spark: SparkSession, source: Source, count: int = sales.TOP_PRODUCT_COUNT
) -> DataFrame:
    """Return the top products by revenue per standardized category and month, with their revenue share."""
    staging = resolve_source(spark, source)
    return sales.best_sellers(
        sold_lines(staging.read(STG_ORDERS)), staging.read(STG_PRODUCTS), count
    )


def point_in_time_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each sale's profit using the product cost as of its order date and the current cost."""
    staging = resolve_source(spark, source)
    return sales.compare_historical_margins(
        staging.read(STG_ORDERS), staging.read(STG_PRODUCTS)
    )


def customer_cohort_retention(
    spark: SparkSession, source: Source, run_time: datetime = AS_OF
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(
        customers.get_customer_purchases(
            resolve_source(spark, source).read(STG_ORDERS), run_time.date()
        )
    )


def customer_type_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Report revenue by customer type as of the order date and current customer type."""
    staging = resolve_source(spark, source)
    return customers.type_migration(
        preview_facts(staging),
        histories.CUSTOMERS.daily_states(staging.read(STG_CUSTOMERS)),
    )


def revenue_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Report changes in daily revenue caused by amendments, cancellations and order date changes."""
    return amendments.restatements(resolve_source(spark, source).read(STG_ORDERS))


def order_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count and mean duration of transitions between standardized order statuses across batches."""
    return amendments.status_transitions(resolve_source(spark, source).read(STG_ORDERS))


def approx_distinct_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers and orders per month, and cumulative distinct customers."""
    return sketches.monthly_buyers(resolve_source(spark, source).read(STG_ORDERS))


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly quantiles of line totals to help set range check thresholds."""
    return sketches.monthly_amount_quantiles(
        resolve_source(spark, source).read(STG_ORDERS)
    )


def approx_hot_keys(
    spark: SparkSession, source: Source, share: float = sketches.HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find customer and product IDs that account for at least ``share`` of the staged order rows."""
    orders = resolve_source(spark, source).read(STG_ORDERS)
    return union_by_name(
        sketches.find_hot_keys(orders, column, share)
        for column in ("customer_id", "product_id")
    )
