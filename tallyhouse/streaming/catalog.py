"""Registry of streams by name, and temporary view registration for their tables."""

from __future__ import annotations

from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import customers, errors, orders, sales
from tallyhouse.streaming.tables import (
    LIVE_CUSTOMER_REJECTS,
    LIVE_ORDERS,
    ORDER_DELIVERIES,
)

STREAMS = {
    "order-lines": orders.follow_order_lines,
    "deliveries": orders.follow_deliveries,
    "completeness": orders.follow_completeness,
    "batch-quality": orders.follow_batch_quality,
    "daily-sales": sales.follow_daily_sales,
    "customers": customers.follow_customers,
    "pending-errors": errors.follow_pending_errors,
    "incidents": errors.follow_incidents,
}

_APPEND_TABLES = (LIVE_ORDERS, ORDER_DELIVERIES, LIVE_CUSTOMER_REJECTS)
_UPSERT_TABLES = (
    orders.ORDER_STATES,
    orders.BATCH_QUALITY_SCORES,
    sales.DAILY_TOTALS,
    customers.CURRENT_CUSTOMERS,
    errors.PENDING_COUNTS,
    errors.INCIDENTS,
)


def register_live_tables(warehouse: Warehouse) -> None:
    """Register the current rows of each stream's table as a temporary view."""
    warehouse.rejects(LIVE_ORDERS).createOrReplaceTempView(LIVE_ORDERS.quarantine.name)
    for table in _APPEND_TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
    for upsert_table in _UPSERT_TABLES:
        upsert_table.read(warehouse).createOrReplaceTempView(upsert_table.table.name)
