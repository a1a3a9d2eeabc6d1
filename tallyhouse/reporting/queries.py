"""Build parts of the star schema from source tables in a scratch warehouse.

Merge queries run two loads: one at ``first_load`` using the rows staged by then, and one at
``run_time`` using all staged rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.cleaning.entities import clean_customers, clean_products
from tallyhouse.cleaning.normalize import filter_identified_customers
from tallyhouse.cleaning.orders import (
    current_lines,
    current_lines_by_order,
    normalize_order_lines,
)
from tallyhouse.control.run import AS_OF, FIRST_LOAD, Run, make_batch_id
from tallyhouse.functions.dates import to_date, timestamp
from tallyhouse.reporting import dimensions, histories
from tallyhouse.reporting.calendar import CALENDAR
from tallyhouse.reporting.facts import preview_facts
from tallyhouse.sources.folder import Source, TableSource, resolve_source
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.layer import StagedData, StagingAsOf
from tallyhouse.tables import (
    FACT_SALES,
    LINE_KEY,
    ORDER_HEADERS,
    SALES_KEYS,
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PRODUCTS,
)

T = TypeVar("T")


def _run_two_loads(
    spark: SparkSession,
    source: Source,
    first_load: datetime,
    run_time: datetime,
    load_fn: Callable[[Run, TableSource], T],
) -> T:
    warehouse = Warehouse.scratch(spark)
    staging = resolve_source(spark, source)
    load_fn(Run(warehouse, first_load), StagingAsOf(staging, first_load))
    return load_fn(Run(warehouse, run_time), staging)


def customer_order_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return first and last order date, lifetime value and order count per customer, including those with no orders."""
    staging = resolve_source(spark, source)
    customers = (
        filter_identified_customers(staging.read(STG_CUSTOMERS))
        .selectExpr("source_id AS customer_id")
        .distinct()
    )
    return dimensions.with_order_profile(
        customers, normalize_order_lines(current_lines(staging.read(STG_ORDERS)))
    )


def merge_dim_customer(
    spark: SparkSession,
    source: Source,
    first_load: datetime = FIRST_LOAD,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Return the customer dimension after two loads, with each row's merge action from the second."""

    def load_customers(run: Run, staging: TableSource) -> DataFrame:
        customers = clean_customers(staging.read(STG_CUSTOMERS))
        order_lines = normalize_order_lines(current_lines(staging.read(STG_ORDERS)))
        return dimensions.CUSTOMERS.load(
            run, dimensions.build_customer_members(customers, order_lines)
        )

    return _run_two_loads(spark, source, first_load, run_time, load_customers).drop(
        "source_system"
    )


def merge_dim_product(
    spark: SparkSession,
    source: Source,
    first_load: datetime = FIRST_LOAD,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Return the product dimension after two loads, with each row's merge action from the second."""

    def load_products(run: Run, staging: TableSource) -> DataFrame:
        return dimensions.PRODUCTS.load(
            run,
            dimensions.build_product_members(
                clean_products(staging.read(STG_PRODUCTS))
            ),
        )

    return _run_two_loads(spark, source, first_load, run_time, load_products)


def _build_history(
    spark: SparkSession,
    source: Source,
    history: histories.Scd2History,
    first_load: datetime,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    staged = resolve_source(spark, source).read(history.source)
    in_first_load = col("load_timestamp") < timestamp(first_load)
    history.load(Run(warehouse, first_load), staged.filter(in_first_load))
    history.load(Run(warehouse, AS_OF), staged.filter(~in_first_load))
    return warehouse.read(history.table)


def scd2_customer_history(
    spark: SparkSession, source: Source, first_load: datetime = FIRST_LOAD
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's email, phone, city and type."""
    return _build_history(spark, source, histories.CUSTOMERS, first_load)


def scd2_product_history(
    spark: SparkSession, source: Source, first_load: datetime = FIRST_LOAD
) -> DataFrame:
    """Build the SCD Type 2 history of each product's cost, price and discontinued flag."""
    return _build_history(spark, source, histories.PRODUCTS, first_load)


def lookup_date_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date key for each source order, or -1 if its date is null or outside the calendar."""
    headers = resolve_source(spark, source).read(ORDER_HEADERS)
    return headers.select(
        "order_id",
        "order_number",
        "order_date",
        CALENDAR.key(to_date("order_date")).alias("date_sk"),
    )
