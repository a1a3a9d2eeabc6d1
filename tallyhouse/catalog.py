"""Expose warehouse tables as Spark SQL views and business rules as SQL functions.

Spark inlines the functions into the query plan, so they add no overhead over the equivalent column expressions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.functions import validators
from tallyhouse.functions.codes import (
    CATEGORIES,
    CUSTOMER_TYPES,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    CodeMapping,
)
from tallyhouse.functions.money import MONEY, MONEY_SUM, PERCENT
from tallyhouse.reporting.calendar import CALENDAR, UNKNOWN_DATE_KEY
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import WAREHOUSE_TABLES


def _flag(condition: str) -> str:
    return f"if({condition}, 'Y', 'N')"


def _matches(text: str, pattern: str) -> str:
    return rf"trim({text}) RLIKE r'\A(?:{pattern})\z'"


def _standardize_code(mapping: CodeMapping) -> str:
    cases = " ".join(
        f"WHEN '{alias}' THEN '{code}'"
        for code, aliases in mapping.spellings.items()
        for alias in aliases
    )
    return f"CASE upper(trim(spelling)) {cases} ELSE '{mapping.fallback}' END"


_MARKUP = f"try_cast(try_divide((price - cost) * 100, cost) AS {PERCENT})"
_POSTAL_CASES = " ".join(
    f"WHEN '{country}' THEN {_matches('code', pattern)}"
    for country, pattern in validators.POSTAL_FORMATS.items()
)

# Maps each SQL function signature to its body. Validation functions return Y or N.
FUNCTIONS = {
    "validate_email(email STRING)": _flag(_matches("email", validators.EMAIL_FORMAT)),
    "validate_phone(phone STRING)": _flag(
        f"regexp_count(phone, '[0-9]') = {validators.PHONE_DIGITS}"
    ),
    "validate_postal_code(code STRING, country STRING DEFAULT 'US')": _flag(
        f"CASE trim(country) {_POSTAL_CASES} ELSE trim(code) <> '' END"
    ),
    """validate_date_range(day DATE, earliest DATE DEFAULT NULL, latest DATE DEFAULT NULL,
        allow_future BOOLEAN DEFAULT false)""": _flag(
        "day BETWEEN nvl(earliest, day) AND nvl(latest, day) AND (allow_future OR day <= current_date())"
    ),
    """validate_number_range(number DECIMAL(38,10), least DECIMAL(38,10) DEFAULT NULL,
        greatest DECIMAL(38,10) DEFAULT NULL, allow_zero BOOLEAN DEFAULT false)""": _flag(
        "number BETWEEN nvl(least, number) AND nvl(greatest, number) AND (allow_zero OR number <> 0)"
    ),
    f"validate_pricing(cost {MONEY}, price {MONEY}, minimum {PERCENT} DEFAULT {validators.MINIMUM_MARKUP})": _flag(
        f"0 < cost AND cost < price AND {_MARKUP} >= minimum"
    ),
    "standardize_customer_type(spelling STRING)": _standardize_code(CUSTOMER_TYPES),
    "standardize_category(spelling STRING)": _standardize_code(CATEGORIES),
    "standardize_payment_method(spelling STRING)": _standardize_code(PAYMENT_METHODS),
    "standardize_order_status(spelling STRING)": _standardize_code(ORDER_STATUSES),
    """quality_score(email_valid STRING, phone_valid STRING, has_address STRING, blank_fields INT,
        total_fields INT)""": f"""int(100 - if(email_valid = 'N', {validators.EMAIL_PENALTY}, 0)
        - if(phone_valid = 'N', {validators.PHONE_PENALTY}, 0) - if(has_address = 'N', {validators.ADDRESS_PENALTY}, 0)
        - round(try_divide(blank_fields * {validators.EMPTY_RECORD_PENALTY}, total_fields)))""",
    f"line_profit(quantity DECIMAL(10,0), price {MONEY}, cost {MONEY})": (
        f"CAST(nvl((price - cost) * quantity, 0) AS {MONEY_SUM})"
    ),
    f"profit_percent(cost {MONEY}, price {MONEY})": f"greatest({_MARKUP}, 0.00)",
    "date_key(day DATE)": f"""if(day BETWEEN '{CALENDAR.first_day}' AND '{CALENDAR.last_day}',
        year(day) * 10000L + month(day) * 100 + dayofmonth(day), {UNKNOWN_DATE_KEY})""",
}

# SQL functions that query the warehouse views.
TABLE_FUNCTIONS = {
    f"is_loaded_order(customer STRING, order_number STRING, amount {MONEY}, day DATE)": _flag(
        """EXISTS (SELECT 1 FROM clean_orders WHERE is_duplicate = 'N' AND customer_id = customer
        AND order_id = order_number AND final_amount = amount AND order_date = day)"""
    ),
}


def register_functions(
    spark: SparkSession, functions: dict[str, str] = FUNCTIONS
) -> None:
    """Register the validation, standardization and calculation rules as temporary SQL functions."""
    for signature, body in functions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_warehouse(warehouse: Warehouse) -> None:
    """Register the current snapshot of each table and quarantine table as a temporary view, plus all SQL functions."""
    for table in WAREHOUSE_TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
        if table.quarantine:
            warehouse.rejects(table).createOrReplaceTempView(table.quarantine.name)
    register_functions(warehouse.spark, FUNCTIONS | TABLE_FUNCTIONS)
