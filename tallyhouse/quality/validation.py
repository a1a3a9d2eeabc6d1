"""Row-level validation of staged data. Exact duplicates produce a single result.

Checks are evaluated before deduplication, so only the row's key and its flags are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    equal_null,
    expr,
    isnotnull,
    when,
)

from tallyhouse.cleaning.entities import contact_flags, with_quality_metrics
from tallyhouse.functions.money import MONEY_SUM, line_tax, line_total, markup_percent
from tallyhouse.functions.text import flag, is_not_blank, trim_to_null
from tallyhouse.functions.validators import (
    MINIMUM_MARKUP,
    DateRange,
    NumberRange,
    is_valid_postal_code,
    validate_pricing,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.reporting.calendar import CALENDAR
from tallyhouse.tables import STG_CUSTOMERS, STG_ORDERS, STG_PRODUCTS


@dataclass(frozen=True)
class OrderLimits:
    """Valid value ranges for an order line."""

    dates: DateRange = DateRange(earliest=CALENDAR.first_day)
    quantity: NumberRange = NumberRange(0, 10_000, allow_zero=False)
    price: NumberRange = NumberRange(0, allow_zero=False)
    discount: NumberRange = NumberRange(0, 100)


ORDER_LIMITS = OrderLimits()


def validate_contacts(customers: DataFrame) -> DataFrame:
    """Flag whether each staged customer's email and phone are valid."""
    flags = contact_flags()
    return (
        customers.withColumns(flags)
        .select(*STG_CUSTOMERS.key, "source_id", *flags)
        .distinct()
    )


def validate_postal_code_formats(customers: DataFrame) -> DataFrame:
    """Flag whether each staged customer's postal code matches the format for its country."""
    return customers.select(
        *STG_CUSTOMERS.key,
        trim_to_null("country").alias("country"),
        trim_to_null("zip_code").alias("zip_code"),
        flag(is_valid_postal_code("zip_code", "country")).alias("zip_valid"),
    ).distinct()


def compute_customer_scores(customers: DataFrame) -> DataFrame:
    """Compute the blank contact field count and data quality score for each staged customer."""
    return (
        with_quality_metrics(customers)
        .select(*STG_CUSTOMERS.key, "null_count", "data_quality_score")
        .distinct()
    )


def validate_ranges(
    orders: DataFrame, today: date, limits: OrderLimits = ORDER_LIMITS
) -> DataFrame:
    """Flag whether the date, quantity, price and discount of each staged order row are non-null and in range."""
    flags = {
        "date_valid": flag(limits.dates.accepts("order_date", today)),
        "quantity_valid": flag(limits.quantity.accepts("order_quantity")),
        "price_valid": flag(limits.price.accepts("unit_price")),
        "discount_valid": flag(limits.discount.accepts("discount_percent")),
    }
    flagged_df = orders.withColumns(flags).select(*STG_ORDERS.key, *flags).distinct()
    return flagged_df.withColumn("all_valid", flag(~array_contains(array(*flags), "N")))


def pricing_verdicts(
    products: DataFrame, minimum_markup: Decimal | int = MINIMUM_MARKUP
) -> DataFrame:
    """Flag whether each staged product has a markup of at least ``minimum_markup`` percent, with a reason code."""
    both_positive = (col("unit_cost") > 0) & (col("unit_price") > 0)
    reason = validate_pricing("unit_cost", "unit_price", minimum_markup)
    return products.select(
        *STG_PRODUCTS.key,
        "product_id",
        when(both_positive, markup_percent("unit_cost", "unit_price"))
        .cast("decimal(18,2)")
        .alias("markup_percent"),
        flag(reason == "OK").alias("pricing_valid"),
        reason.alias("reason"),
    ).distinct()


def find_amount_mismatches(orders: DataFrame) -> DataFrame:
    """Return staged order rows whose total or tax differs when recomputed from quantity, price and discount."""
    comparison_df = orders.select(
        *STG_ORDERS.key,
        "order_id",
        "total_amount",
        line_total("order_quantity", "unit_price", "discount_percent")
        .cast(MONEY_SUM)
        .alias("expected_total"),
        "tax_amount",
        line_tax("order_quantity", "unit_price").cast(MONEY_SUM).alias("expected_tax"),
    )
    total_differs = ~equal_null("total_amount", "expected_total")
    tax_differs = ~equal_null("tax_amount", "expected_tax")
    mismatch = (
        when(total_differs & tax_differs, "BOTH")
        .when(total_differs, "TOTAL")
        .otherwise("TAX")
    )
    return (
        comparison_df.filter(total_differs | tax_differs)
        .distinct()
        .withColumn("mismatch", mismatch)
    )


def flag_duplicates(orders: DataFrame) -> DataFrame:
    """Flag rows whose customer, order, date and amount appear in an earlier batch, and add the first batch ID."""
    match_keys = ["customer_id", "order_id", "order_date", "final_amount"]
    amounts_df = orders.withColumn(
        "final_amount", col("total_amount") + col("tax_amount")
    )
    duplicates_df = (
        amounts_df.filter(is_not_blank("customer_id") & is_not_blank("order_id"))
        .groupBy(*match_keys)
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .filter("first_batch_id < last_batch_id")
    )
    distinct_df = amounts_df.select(*STG_ORDERS.key, *match_keys).distinct()
    return lookup_join(
        distinct_df,
        duplicates_df,
        match_keys,
        where=expr("first_batch_id < batch_id"),
        skewed_like=amounts_df,
    ).select(
        *STG_ORDERS.key,
        "order_id",
        "final_amount",
        flag(isnotnull("first_batch_id")).alias("is_duplicate"),
        "first_batch_id",
    )
