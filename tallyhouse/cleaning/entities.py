"""Clean customers and products by validating and standardizing the latest staged row for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.cleaning.normalize import (
    CONTACT_FIELDS,
    filter_identified_customers,
    filter_identified_products,
    normalize_customers,
    normalize_products,
)
from tallyhouse.functions.codes import CATEGORIES, CUSTOMER_TYPES
from tallyhouse.functions.money import margin_percent
from tallyhouse.functions.text import flag, is_not_blank, strict_flag
from tallyhouse.functions.validators import (
    blank_count,
    is_valid_email,
    is_valid_phone,
    quality_score,
)
from tallyhouse.operators.ranking import latest
from tallyhouse.tables import (
    CLEAN_CUSTOMERS,
    CLEAN_PRODUCTS,
    STG_CUSTOMERS,
    STG_PRODUCTS,
)


def contact_flags() -> dict[str, Column]:
    """Return column expressions for the email and phone validity flags."""
    return {
        "email_valid": flag(is_valid_email("email")),
        "phone_valid": flag(is_valid_phone("phone")),
    }


def with_quality_metrics(customers: DataFrame) -> DataFrame:
    """Add contact validity flags, the blank contact field count and the data quality score to customer rows."""
    score = quality_score(
        col("email_valid") == "Y",
        col("phone_valid") == "Y",
        is_not_blank("address"),
        col("null_count"),
        len(CONTACT_FIELDS),
    )
    flagged = customers.withColumns(
        {**contact_flags(), "null_count": blank_count(CONTACT_FIELDS)}
    )
    return flagged.withColumn("data_quality_score", score)


def current_customers(
    staged: DataFrame, ranked_batch_id: int | None = None
) -> DataFrame:
    """Return the latest staged row for each customer, ignoring rows with a blank name or ID.

    Row numbers are assigned per source system. Batch ``ranked_batch_id`` is known to be numbered by content
    across systems, so in that batch the row number alone breaks ties between systems that share a customer ID.
    """
    batch_col, system_col, row_number_col = STG_CUSTOMERS.key
    if ranked_batch_id is not None:
        system_col = when(col(batch_col) != ranked_batch_id, col(system_col))
    return latest(
        filter_identified_customers(staged),
        ["source_id"],
        [batch_col, system_col, row_number_col],
    )


def clean_customers(staged: DataFrame, ranked_batch_id: int | None = None) -> DataFrame:
    """Return one row per customer ID with contact flags, standardized type and quality score, but no surrogate key."""
    return (
        normalize_customers(
            with_quality_metrics(current_customers(staged, ranked_batch_id))
        )
        .withColumn(
            "customer_type_standardized", CUSTOMER_TYPES.standardize("customer_type")
        )
        .withColumnRenamed("source_id", "source_customer_id")
        .selectExpr(*CLEAN_CUSTOMERS.columns[1:])
    )


def current_products(staged: DataFrame) -> DataFrame:
    """Return the latest staged row for each product."""
    return latest(filter_identified_products(staged), ["product_id"], STG_PRODUCTS.key)


def clean_products(staged: DataFrame) -> DataFrame:
    """Return one row per product ID with standardized category, price flags and margin, but no surrogate key."""
    derived_cols = {
        "category_standardized": CATEGORIES.standardize("category"),
        "cost_valid": flag(col("unit_cost") > 0),
        "price_valid": flag(col("unit_price") > col("unit_cost")),
        "margin_percent": margin_percent("unit_cost", "unit_price"),
        "is_discontinued": strict_flag("is_discontinued"),
    }
    return (
        normalize_products(current_products(staged))
        .withColumns(derived_cols)
        .withColumnRenamed("product_id", "source_product_id")
        .selectExpr(*CLEAN_PRODUCTS.columns[1:])
    )
