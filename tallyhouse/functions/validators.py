"""Validation rules. Predicates return true or false, never null: a missing value is invalid."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    trim,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.money import PERCENT_LIMIT, markup_percent
from tallyhouse.functions.text import extract_digits, trim_to_null

# Accepted formats for emails, phone numbers and postal codes.
EMAIL_FORMAT = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z|]{2,}"
PHONE_DIGITS = 10
POSTAL_FORMATS = {
    "US": r"[0-9]{5}(-[0-9]{4})?",
    "CA": r"[A-Z][0-9][A-Z] ?[0-9][A-Z][0-9]",
    "UK": r"(?s).{6,8}",
}

# Customer quality score penalties, out of 100. EMPTY_RECORD_PENALTY applies in full when every field is blank.
EMAIL_PENALTY = 15
PHONE_PENALTY = 10
ADDRESS_PENALTY = 10
EMPTY_RECORD_PENALTY = 50

MINIMUM_MARKUP = 10


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def _matches(text: Column, pattern: str) -> Column:
    # Unlike $, \z does not accept a trailing line break.
    return text.rlike(rf"\A(?:{pattern})\z")


def is_valid_email(email: ColumnOrName) -> Column:
    """Check that the trimmed email fully matches ``EMAIL_FORMAT``."""
    return _null_to_false(_matches(trim(email), EMAIL_FORMAT))


def is_valid_phone(phone: ColumnOrName) -> Column:
    """Check that the phone number contains exactly ten ASCII digits, ignoring formatting."""
    return _null_to_false(length(extract_digits(phone)) == PHONE_DIGITS)


def is_valid_postal_code(code: ColumnOrName, country: ColumnOrName) -> Column:
    """Check a postal code against its country's format; any non-blank code passes if no format is known."""
    code = trim_to_null(code)
    country = trim_to_null(country)
    is_valid = when(isnull(code), False)
    for country_code, pattern in POSTAL_FORMATS.items():
        is_valid = is_valid.when(country == country_code, _matches(code, pattern))
    return is_valid.otherwise(True)


def _in_range(value: Column, lower_bound: object, upper_bound: object) -> Column:
    is_valid = isnotnull(value)
    if lower_bound is not None:
        is_valid &= value >= lower_bound
    if upper_bound is not None:
        is_valid &= value <= upper_bound
    return is_valid


@dataclass(frozen=True)
class NumberRange:
    """An inclusive numeric range; a bound of None means unbounded."""

    least: Decimal | int | None = None
    greatest: Decimal | int | None = None
    allow_zero: bool = True

    def accepts(self, value: ColumnOrName) -> Column:
        """Check that the value is non-null, in range and, unless ``allow_zero`` is set, nonzero."""
        value = as_column(value)
        in_range = _in_range(value, self.least, self.greatest)
        return in_range if self.allow_zero else in_range & (value != 0)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range; a bound of None means unbounded."""

    earliest: date | None = None
    latest: date | None = None
    allow_future: bool = False

    def accepts(self, value: ColumnOrName, today: date) -> Column:
        """Check that the date is non-null, in range and, unless ``allow_future`` is set, not after ``today``."""
        upper_bound = (
            self.latest if self.allow_future else min(self.latest or today, today)
        )
        return _in_range(as_column(value), self.earliest, upper_bound)


def validate_pricing(
    cost: ColumnOrName,
    price: ColumnOrName,
    minimum_markup: Decimal | int = MINIMUM_MARKUP,
) -> Column:
    """Return the reason code of the first failed pricing check, or OK if all pass."""
    cost, price = as_column(cost), as_column(price)
    markup = markup_percent(cost, price)
    return (
        when(isnull(cost) | isnull(price), "MISSING")
        .when(F.least(cost, price) <= 0, "NOT_POSITIVE")
        .when(price <= cost, "NOT_ABOVE_COST")
        .when(markup > PERCENT_LIMIT, "OVERFLOW")
        .when(markup < minimum_markup, "LOW_MARKUP")
        .otherwise("OK")
    )


def blank_count(fields: Sequence[ColumnOrName]) -> Column:
    """Count the blank text fields in each row."""
    return len(fields) - sum(
        isnotnull(trim_to_null(field)).cast("int") for field in fields
    )


def quality_score(
    email_valid: Column,
    phone_valid: Column,
    has_address: Column,
    blank_fields: Column,
    total_fields: int,
) -> Column:
    """Compute a data quality score: 100 minus penalties for failed checks and blank fields."""
    checks = (
        (email_valid, EMAIL_PENALTY),
        (phone_valid, PHONE_PENALTY),
        (has_address, ADDRESS_PENALTY),
    )
    validation_penalty = sum(
        when(~passed, penalty).otherwise(0) for passed, penalty in checks
    )
    blank_penalty = floor(blank_fields * EMPTY_RECORD_PENALTY / total_fields + 0.5)
    return (100 - validation_penalty - blank_penalty).cast("int")
