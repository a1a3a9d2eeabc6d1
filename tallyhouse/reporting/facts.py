"""Validate order lines and build sales facts with their dimension keys, cost and profit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tallyhouse.cleaning.entities import current_customers, current_products
from tallyhouse.cleaning.orders import current_lines, normalize_order_lines
from tallyhouse.functions.codes import CATEGORIES, CUSTOMER_TYPES, VOID_STATUSES
from tallyhouse.functions.money import null_to_zero, profit_percent, to_money
from tallyhouse.operators.joins import lookup_join, hint_hash_join
from tallyhouse.operators.skew import HotKeys
from tallyhouse.reporting.calendar import CALENDAR, UNKNOWN_DATE_KEY, Calendar
from tallyhouse.sources.folder import TableSource
from tallyhouse.sources.warehouse import cluster_by_partition
from tallyhouse.staging.layer import StagedData
from tallyhouse.tables import (
    CLEAN_ORDERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    LINE_KEY,
)

# Placeholder surrogate key, used when there is no stored dimension to look one up in.
PLACEHOLDER_KEY = 0
MEMBER_KEYS = ("product_id", "product_sk", "customer_id", "customer_sk")


def cost_measures() -> dict[str, Column]:
    """Return a line's cost, profit and profit percentage based on ``unit_cost``. Profit is null on overflow."""
    gross, cost = (
        to_money(col("order_quantity") * col(name))
        for name in ("unit_price", "unit_cost")
    )
    return {
        "cost_amount": cost,
        "profit_amount": to_money(gross - cost),
        "profit_percent": profit_percent("unit_cost", "unit_price"),
    }


def line_rejection_reason(calendar: Calendar) -> Column:
    """Return a priced line's rejection reason from the checks that need no dimension lookup, or null if they pass."""
    has_invalid_date = calendar.key("order_date") == UNKNOWN_DATE_KEY
    return when(col("status_code").isin(*VOID_STATUSES), "EXCLUDED_STATUS").when(
        has_invalid_date, "BAD_DATE"
    )


def join_dimensions(
    order_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    skewed_like: DataFrame,
) -> DataFrame:
    """Join order lines to customers and products, salting the hot keys found in ``skewed_like``.

    ``customers`` and ``products`` must have one row per ID with its surrogate key; products also need ``unit_cost``.
    """
    hot_keys = HotKeys(skewed_like, ["customer_id"], ["product_id"])
    joined_df = lookup_join(
        order_lines, customers, ["customer_id"], skewed_like=hot_keys
    )
    return lookup_join(joined_df, products, ["product_id"], skewed_like=hot_keys)


def assess_lines(
    joined_df: DataFrame,
    calendar: Calendar = CALENDAR,
    members: Sequence[str] = MEMBER_KEYS,
) -> DataFrame:
    """Convert priced lines from ``join_dimensions`` to fact rows, with the first failed check, if any, in ``reason``.

    The product and customer columns listed in ``members`` are passed through, as is ``sales_id`` if present.
    """
    derived_columns = {"date_sk": calendar.key("order_date"), **cost_measures()}
    reason = (
        when(isnull("customer_sk"), "UNKNOWN_CUSTOMER")
        .when(isnull("product_sk"), "UNKNOWN_PRODUCT")
        .when(isnull("final_amount") | isnull("profit_amount"), "OVERFLOW")
    )
    assessed_df = joined_df.withColumns(derived_columns).withColumn(
        "reason", coalesce(line_rejection_reason(calendar), reason)
    )
    return assessed_df.selectExpr(
        "order_id",
        *members,
        *derived_columns,
        "order_quantity",
        "unit_price",
        "discount_percent",
        "discount_amount",
        "net_amount AS subtotal_amount",
        "tax_amount",
        "final_amount AS total_amount",
        "status_code AS order_status",
        "payment_method",
        "order_date AS load_date",
        "batch_id",
        "stg_order_id",
        "reason",
        *({"sales_id"} & set(joined_df.columns)),
    ).drop("unit_cost")


def join_stored_dimensions(
    order_lines: DataFrame, star_schema: TableSource, skewed_like: DataFrame
) -> DataFrame:
    """Apply ``join_dimensions`` using the current rows of the stored dimensions.

    The result is clustered by the fact table's monthly partitions. Doing so before adding measures shuffles less data.
    """
    customers = (
        star_schema.read(DIM_CUSTOMER)
        .filter("is_current = 'Y'")
        .select("customer_id", "customer_sk")
    )
    products = (
        star_schema.read(DIM_PRODUCT)
        .filter("is_current = 'Y'")
        .select("product_id", "product_sk", "unit_cost")
    )
    joined_df = join_dimensions(
        order_lines, hint_hash_join(customers), hint_hash_join(products), skewed_like
    )
    return cluster_by_partition(
        joined_df, replace(FACT_SALES, ranged_by="order_date").partition(joined_df)
    )


def assess_staged(staged: StagedData, *, sales_only: bool = False) -> DataFrame:
    """Dry-run ``assess_lines`` on staged data with placeholder surrogate keys, adding category and customer type.

    With ``sales_only``, lines that are cancelled or lack a valid date are filtered out before the joins.
    """
    customers = current_customers(staged.customers).select(
        col("source_id").alias("customer_id"),
        lit(PLACEHOLDER_KEY).alias("customer_sk"),
        CUSTOMER_TYPES.standardize("customer_type").alias("customer_type"),
    )
    products = current_products(staged.products).select(
        "product_id",
        lit(PLACEHOLDER_KEY).alias("product_sk"),
        null_to_zero("unit_cost").alias("unit_cost"),
        CATEGORIES.standardize("category").alias("category"),
    )
    order_lines = normalize_order_lines(current_lines(staged.orders))
    if sales_only:
        order_lines = order_lines.filter(isnull(line_rejection_reason(CALENDAR)))
    joined_df = join_dimensions(
        order_lines, customers, products, skewed_like=staged.orders
    )
    return assess_lines(joined_df, members=[*products.columns, *customers.columns])


def accepted(assessed_df: DataFrame) -> DataFrame:
    """Return the assessed lines that have no rejection reason."""
    return assessed_df.filter("reason IS NULL").drop("reason")


def preview_facts(staging: TableSource) -> DataFrame:
    """Return the facts that an initial load from ``staging`` would write, with category and customer type."""
    return accepted(assess_staged(StagedData.read(staging), sales_only=True))


def read_enriched_facts(star_schema: TableSource) -> DataFrame:
    """Read the stored facts, enriched with category and customer type from the dimensions."""
    return _with_dimension_attributes(
        star_schema, customer="customer_type", product="category"
    )


def build_fact_lineage(warehouse: TableSource) -> DataFrame:
    """Link each stored fact to its clean row, its latest staged row, and its customer and product creation dates."""
    facts = _with_dimension_attributes(
        warehouse, "created_date AS customer_created", "created_date AS product_created"
    )
    current_orders = warehouse.read(CLEAN_ORDERS).filter("is_duplicate = 'N'")
    lineage_df = current_orders.select(*LINE_KEY, "clean_order_id", *CLEAN_ORDERS.key)
    return lookup_join(
        facts.drop(*CLEAN_ORDERS.key), lineage_df, LINE_KEY, is_large=True
    )


def _with_dimension_attributes(
    star_schema: TableSource, customer: str, product: str
) -> DataFrame:
    """Read the stored facts and add the ``customer`` and ``product`` SQL expressions from their dimensions."""
    facts = star_schema.read(FACT_SALES)
    hot_keys = HotKeys(facts, ["product_sk"], ["customer_sk"])
    for dimension, join_key, attribute_expr in (
        (DIM_PRODUCT, "product_sk", product),
        (DIM_CUSTOMER, "customer_sk", customer),
    ):
        facts = lookup_join(
            facts,
            star_schema.read(dimension).selectExpr(join_key, attribute_expr),
            [join_key],
            skewed_like=hot_keys,
        )
    return facts
