"""Mappings from source system values to the warehouse's standard codes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    str_to_map,
    trim,
    try_element_at,
    upper,
    when,
)

from tallyhouse.functions import ColumnOrName


def normalize_code(text: ColumnOrName) -> Column:
    """Normalize a code for lookup: trim, uppercase and replace null with an empty string."""
    return coalesce(upper(trim(text)), lit(""))


@dataclass(frozen=True)
class CodeMapping:
    """Standard codes with their accepted aliases, plus a fallback code for unmapped values."""

    spellings: Mapping[str, tuple[str, ...]]
    fallback: str

    def standardize(self, text: ColumnOrName) -> Column:
        """Map a source value to its standard code; never null."""
        pairs = ",".join(
            f"{alias}:{code}"
            for code, aliases in self.spellings.items()
            for alias in aliases
        )
        return coalesce(
            try_element_at(str_to_map(lit(pairs)), normalize_code(text)),
            lit(self.fallback),
        )


# Code mappings for customer types, product categories, payment methods and order statuses.
CUSTOMER_TYPES = CodeMapping(
    {
        "RETAIL": ("RETAIL", "B2C", "CONSUMER"),
        "WHOLESALE": ("WHOLESALE", "BUSINESS", "B2B"),
        "ENTERPRISE": ("ENTERPRISE", "CORP", "CORPORATE"),
        "GOVERNMENT": ("GOVT", "GOVERNMENT"),
    },
    fallback="UNKNOWN",
)
CATEGORIES = CodeMapping(
    {
        "ELECTRONICS": ("ELECTRONICS", "ELEC", "PHONES", "COMPUTERS"),
        "APPAREL": ("APPAREL", "CLOTHING", "CLOTHES", "FASHION"),
        "FURNITURE": ("FURNITURE", "HOME"),
        "FOOD & BEVERAGE": ("FOOD", "BEVERAGE", "FOOD & BEVERAGE", "GROCERIES"),
        "SPORTS & OUTDOORS": ("SPORTS", "OUTDOOR", "OUTDOORS"),
    },
    fallback="OTHER",
)
PAYMENT_METHODS = CodeMapping(
    {
        "CREDIT_CARD": ("CC", "CREDIT", "CREDIT CARD", "VISA", "MASTERCARD", "AMEX"),
        "BANK_TRANSFER": ("ACH", "BANK", "WIRE", "BANK TRANSFER"),
        "CASH": ("CASH",),
        "CHECK": ("CHECK",),
        "DIGITAL_WALLET": ("PAYPAL", "DIGITAL"),
    },
    fallback="OTHER",
)
ORDER_STATUSES = CodeMapping(
    {
        "PENDING": ("PENDING", "NEW", "SUBMITTED", "HELD"),
        "PROCESSING": ("PROCESSING", "IN PROGRESS"),
        "SHIPPED": ("SHIPPED", "IN TRANSIT"),
        "COMPLETED": ("DELIVERED", "COMPLETED", "DONE"),
        "CANCELLED": ("CANCELLED", "CANCEL", "REFUNDED"),
        "FAILED": ("FAILED", "ERROR"),
    },
    fallback="UNKNOWN",
)

# Standard statuses of order lines that do not count as sales.
VOID_STATUSES = ("CANCELLED", "FAILED")


def is_void(status: ColumnOrName) -> Column:
    """Return whether a source status excludes the order line from sales; never null."""
    return normalize_code(status).isin(
        [alias for code in VOID_STATUSES for alias in ORDER_STATUSES.spellings[code]]
    )


def coarse_status(status: ColumnOrName) -> Column:
    """Standardize the two terminal statuses for the intermediate layer; map blanks to UNKNOWN and trim the rest."""
    normalized = normalize_code(status)
    return (
        when(normalized.isin("COMPLETE", "COMPLETED", "SHIPPED"), "COMPLETED")
        .when(normalized.isin("CANCELLED", "CANCELED"), "CANCELLED")
        .when(normalized == "", "UNKNOWN")
        .otherwise(trim(status))
    )
