"""Run each stream over a folder's available files, writing to a scratch warehouse, and return its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folder import ParquetFolder
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import customers, errors, orders, sales
from tallyhouse.streaming.tables import LIVE_ORDERS, ORDER_DELIVERIES


def stream_stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stage order lines as their files arrive, each with its header, total and tax."""
    warehouse = Warehouse.scratch(spark)
    orders.follow_order_lines(
        warehouse, ParquetFolder(spark, folder)
    ).awaitTermination()
    return warehouse.read(LIVE_ORDERS).select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "order_quantity",
        "unit_price",
        "total_amount",
        "tax_amount",
    )


def stream_dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate source orders that the feed delivers more than once."""
    warehouse = Warehouse.scratch(spark)
    orders.follow_deliveries(warehouse, ParquetFolder(spark, folder)).awaitTermination()
    return warehouse.read(ORDER_DELIVERIES)


def stream_order_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Match order headers and lines that arrive separately, and flag orders still missing either."""
    warehouse = Warehouse.scratch(spark)
    orders.follow_completeness(
        warehouse, ParquetFolder(spark, folder)
    ).awaitTermination()
    return orders.ORDER_STATES.read(warehouse)


def stream_batch_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Track the completeness of each order batch as its rows arrive, and flag those below 95 percent."""
    warehouse = Warehouse.scratch(spark)
    orders.follow_batch_quality(
        warehouse, ParquetFolder(spark, folder)
    ).awaitTermination()
    return orders.BATCH_QUALITY_SCORES.read(warehouse)


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily sales totals as order lines, amendments and cancellations arrive."""
    warehouse = Warehouse.scratch(spark)
    sales.follow_daily_sales(warehouse, ParquetFolder(spark, folder)).awaitTermination()
    return sales.DAILY_TOTALS.read(warehouse)


def stream_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain one current row per customer from staged records that may arrive out of order."""
    warehouse = Warehouse.scratch(spark)
    customers.follow_customers(
        warehouse, ParquetFolder(spark, folder)
    ).awaitTermination()
    return customers.CURRENT_CUSTOMERS.read(warehouse).drop("stg_customer_id")


def stream_pending_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Count pending errors per job over a 24-hour window that slides hourly."""
    warehouse = Warehouse.scratch(spark)
    errors.follow_pending_errors(
        warehouse, ParquetFolder(spark, folder)
    ).awaitTermination()
    return errors.PENDING_COUNTS.read(warehouse)


def stream_error_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize bursts of errors into incidents, so that each failure raises only one alert."""
    warehouse = Warehouse.scratch(spark)
    errors.follow_incidents(warehouse, ParquetFolder(spark, folder)).awaitTermination()
    return errors.INCIDENTS.read(warehouse)
