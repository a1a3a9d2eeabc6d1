"""Intermediate layer: normalize text and fill null amounts in each staged batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tallyhouse.functions.codes import coarse_status
from tallyhouse.functions.money import nulls_to_zero
from tallyhouse.functions.text import is_not_blank, trim_columns, title_case
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.operators.ranking import latest

CONTACT_FIELDS = (
    "customer_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
    "country",
)


def filter_identified_customers(staged: DataFrame) -> DataFrame:
    """Return staged customers with a non-blank name and ID."""
    return staged.filter(is_not_blank("customer_name") & is_not_blank("source_id"))


def filter_identified_products(staged: DataFrame) -> DataFrame:
    """Return staged products with a non-blank ID."""
    return staged.filter(is_not_blank("product_id"))


def filter_identified_lines(staged: DataFrame) -> DataFrame:
    """Return staged order rows with non-blank order and product IDs."""
    return staged.filter(is_not_blank("order_id") & is_not_blank("product_id"))


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Trim customer text columns, title-case names and lowercase emails."""
    trimmed = customers.withColumns(trim_columns(*CONTACT_FIELDS, "customer_type"))
    return trimmed.withColumns(
        {"customer_name": title_case("customer_name"), "email": lower("email")}
    )


def normalize_products(products: DataFrame) -> DataFrame:
    """Trim product text columns and fill null costs and prices with 0."""
    trimmed_cols = trim_columns(
        "product_name", "category", "subcategory", "supplier_id"
    )
    return products.withColumns(
        {**trimmed_cols, **nulls_to_zero("unit_cost", "unit_price")}
    )


def intermediate_customers(staged: DataFrame) -> DataFrame:
    """Normalize all staged customer rows that have a name and an ID."""
    customers = normalize_customers(filter_identified_customers(staged))
    return customers.withColumnRenamed("stg_customer_id", "int_customer_id")


def intermediate_products(staged: DataFrame) -> DataFrame:
    """Normalize all staged product rows that have an ID."""
    return normalize_products(filter_identified_products(staged)).withColumnRenamed(
        "stg_product_id", "int_product_id"
    )


def latest_orders_per_batch(staged: DataFrame) -> DataFrame:
    """Return the latest staged row per order and batch."""
    return latest(
        staged.filter(is_not_blank("order_id")),
        ["batch_id", "order_id"],
        ["stg_order_id"],
    )


def intermediate_orders(staged: DataFrame) -> DataFrame:
    """Return the latest row per order and batch, with null amounts filled with 0 and a coarse-grained status."""
    amount_cols = nulls_to_zero(
        "order_quantity", "unit_price", "total_amount", "discount_percent", "tax_amount"
    )
    # Prefilter using only the key columns so tasks do not have to buffer and sort superseded rows.
    latest_keys = staged.groupBy("batch_id", "order_id").agg(
        F.max("stg_order_id").alias("stg_order_id")
    )
    return (
        latest_orders_per_batch(
            prefilter_by_keys(staged, latest_keys, latest_keys.columns)
        )
        .withColumns(
            {
                **amount_cols,
                **trim_columns("payment_method"),
                "status": coarse_status("status"),
            }
        )
        .withColumnRenamed("stg_order_id", "int_order_id")
    )
