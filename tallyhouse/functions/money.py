"""Exact decimal arithmetic. All rounding is half away from zero, and overflow never raises."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    nullifzero,
    try_divide,
    try_mod,
)

from tallyhouse.functions import ColumnOrName, as_column

MONEY = "decimal(12,2)"
MONEY_LIMIT = Decimal("9999999999.99")
PERCENT = "decimal(5,2)"
PERCENT_LIMIT = Decimal("999.99")
MONEY_SUM = "decimal(38,2)"
UNIT_SUM = "decimal(38,0)"

TAX_RATE = Decimal("0.08")
_ONE_PERCENT = Decimal("0.01")


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with a decimal 0. An integer literal would widen low-precision decimals."""
    return coalesce(value, lit(Decimal(0)))


def nulls_to_zero(*columns: str) -> dict[str, Column]:
    """Build a ``DataFrame.withColumns`` mapping that applies ``null_to_zero`` to each column."""
    return {name: null_to_zero(name) for name in columns}


def to_money(amount: Column) -> Column:
    """Cast an amount to ``MONEY``, rounding to cents; null on overflow."""
    return amount.try_cast(MONEY)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum monetary amounts, returning 0 if there are none."""
    return null_to_zero(F.sum(amount)).cast(MONEY_SUM)


def unit_sum(quantity: ColumnOrName) -> Column:
    """Sum whole-number decimal quantities, returning 0 if there are none."""
    return null_to_zero(F.sum(quantity)).cast(UNIT_SUM)


def percent_of(amount: ColumnOrName, percent: ColumnOrName) -> Column:
    """Return the given percentage of the amount, unrounded."""
    return as_column(amount) * as_column(percent) * _ONE_PERCENT


def line_total(
    quantity: ColumnOrName, price: ColumnOrName, discount_percent: ColumnOrName
) -> Column:
    """Compute the unrounded line total after discount, treating a null discount as 0."""
    return percent_of(
        as_column(quantity) * as_column(price), 100 - null_to_zero(discount_percent)
    )


def line_tax(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Compute the unrounded line tax, which is charged on the pre-discount amount."""
    return as_column(quantity) * as_column(price) * TAX_RATE


def profit(quantity: ColumnOrName, price: ColumnOrName, cost: ColumnOrName) -> Column:
    """Compute the line profit before discount; 0 if any input is null."""
    return null_to_zero((as_column(price) - as_column(cost)) * as_column(quantity))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a monetary amount to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def markup_percent(cost: ColumnOrName, price: ColumnOrName) -> Column:
    """Compute the markup as a percentage of cost, to two decimal places; null if the cost is 0 or null."""
    # Integer division is several times faster than decimal division; the third decimal place is kept for rounding.
    cost, price = to_cents(cost), to_cents(price)
    thousandths = call_function("div", (price - cost) * 100_000, nullifzero(cost))
    return F.round(thousandths.cast("decimal(18,0)") * Decimal("0.001"), 2)


def margin_percent(cost: ColumnOrName, price: ColumnOrName) -> Column:
    """Return the markup cast to ``PERCENT``, or 0 if it is undefined or overflows."""
    return null_to_zero(markup_percent(cost, price).try_cast(PERCENT))


def profit_percent(cost: ColumnOrName, price: ColumnOrName) -> Column:
    """Return ``margin_percent`` with negative values clamped to 0."""
    return greatest(margin_percent(cost, price), lit(Decimal(0)))


def safe_divide(
    dividend: ColumnOrName, divisor: ColumnOrName, places: int = 2
) -> Column:
    """Divide counts or monetary sums without double rounding; null if the divisor is 0.

    Spark rounds a quotient of high-precision decimals to six places, so rounding again would turn 0.0049996 into
    0.01. Truncating the quotient to ``places + 1`` decimals first avoids that intermediate rounding.
    """
    scale = 10 ** (places + 1)
    scaled = as_column(dividend).cast("decimal(30,2)") * scale
    divisor = as_column(divisor).cast("decimal(30,2)")
    return F.round(
        try_divide(scaled - try_mod(scaled, divisor), divisor) / scale, places
    )


def percentage(part: ColumnOrName, total: ColumnOrName, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``; null if the total is 0."""
    return safe_divide(as_column(part) * 100, total, places)
