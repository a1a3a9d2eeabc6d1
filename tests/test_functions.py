"""Test column expression edge cases and parity with the equivalent SQL functions. All contacts are fictional."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.catalog import register_functions
from tallyhouse.functions import codes, dates, money, text, validators
from tallyhouse.reporting.calendar import CALENDAR, fiscal_quarter
from tests import made_up
from tests.support import evaluate

TEXT_SCHEMA = "a string"
PRICES_SCHEMA = "a decimal(12,2), b decimal(12,2)"


def assert_expression_results(spark, schema, expression, cases):
    inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
    assert dict(zip(cases, evaluate(spark, schema, expression, inputs))) == cases


def test_only_spaces_are_trimmed(spark):
    assert_expression_results(
        spark,
        TEXT_SCHEMA,
        text.trim_to_null("a"),
        {
            " a  b ": "a  b",
            "\ta\n": "\ta\n",
            "\u00a0": "\u00a0",
            "  ": None,
            None: None,
        },
    )


def test_title_case(spark):
    cases = {
        "o'dal-MEK": "O'Dal-Mek",
        "4U": "4u",
        "élodie\tØST_x": "Élodie\tØst_X",
        "ßa": "ßa",
        "": "",
        None: None,
    }
    assert_expression_results(spark, TEXT_SCHEMA, text.title_case("a"), cases)
    assert_expression_results(
        spark, TEXT_SCHEMA, text.title_case(text.title_case("a")), cases
    )


def test_email_validation(spark):
    valid = ["ana@example.com", " A.b+c@Mail.Example.ORG ", "a@example.c|m"]
    invalid = [
        "no.at.sign",
        "a@example.c",
        "a@example.com\n",
        "\ta@example.com",
        "é@example.com",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        TEXT_SCHEMA,
        validators.is_valid_email("a"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_phone_validation(spark):
    valid = ["5550100001", "tel (555) 010-0001"]
    invalid = ["123", "+1 555 010 0001", "٥٥٥٠١٠٠٠٠١", "", None]
    assert_expression_results(
        spark,
        TEXT_SCHEMA,
        validators.is_valid_phone("a"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_postal_code_validation(spark):
    valid = [
        ("12345", "US"),
        (" 12345-6789", "US "),
        ("K1A 0B1", "CA"),
        ("K1A0B1", "CA"),
        ("ab\ncde", "UK"),
    ]
    valid += [("?", "us"), ("?", None)]
    invalid = [
        ("12345\n", "US"),
        ("1234", "US"),
        ("k1a0b1", "CA"),
        ("\U0001f600" * 5, "UK"),
        (" ", "FR"),
        (None, None),
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_expression_results(
        spark, "a string, b string", validators.is_valid_postal_code("a", "b"), cases
    )


def test_range_bounds_are_inclusive(spark):
    number_range = validators.NumberRange(-1, 5, allow_zero=False)
    assert_expression_results(
        spark,
        "a int",
        number_range.accepts("a"),
        {-2: False, -1: True, 0: False, 5: True, 6: False, None: False},
    )
    today = date(2025, 3, 1)
    date_cases = {
        "2024-12-31": False,
        "2025-01-01": True,
        "2025-03-01": True,
        None: False,
    }
    for allow_future in (False, True):
        date_range = validators.DateRange(
            date(2025, 1, 1), date(2025, 3, 2), allow_future
        )
        assert_expression_results(
            spark,
            "a date",
            date_range.accepts("a", today),
            {**date_cases, "2025-03-02": allow_future, "2025-03-03": False},
        )


def test_pricing_limits_apply_to_rounded_markup(spark):
    cases = {
        (None, 1): "MISSING",
        (0, 1): "NOT_POSITIVE",
        (2, 2): "NOT_ABOVE_COST",
        (200, "219.98"): "LOW_MARKUP",
        (200, "219.99"): "OK",
        (200, "2199.98"): "OK",
        (200, "2199.99"): "OVERFLOW",
    }
    assert_expression_results(
        spark, PRICES_SCHEMA, validators.validate_pricing("a", "b"), cases
    )


def test_markup_is_exact_across_money_type_range(spark):
    rng = random.Random(1)
    amounts = [
        Decimal(rng.randrange(1 - 10**digits, 10**digits)) / 100
        for digits in range(1, 13)
        for _ in range(3)
    ]
    amounts += [
        Decimal(200),
        Decimal("219.99"),
        Decimal("180.01"),
        Decimal(0),
        money.MONEY_LIMIT,
        -money.MONEY_LIMIT,
    ]
    cases = {
        (cost, price): (
            ((price - cost) * 100 / cost).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if cost
            else None
        )
        for cost, price in product(amounts, repeat=2)
    }
    assert_expression_results(
        spark, PRICES_SCHEMA, money.markup_percent("a", "b"), cases
    )


def test_stored_percentages_fall_back_to_zero(spark):
    assert_expression_results(
        spark,
        PRICES_SCHEMA,
        money.margin_percent("a", "b"),
        {(4, 3): -25, (0, 3): 0, (1, 11): 0, (None, 1): 0},
    )
    assert_expression_results(
        spark, PRICES_SCHEMA, money.profit_percent("a", "b"), {(4, 3): 0, (4, 5): 25}
    )


def test_safe_divide_avoids_double_rounding(spark):
    cases = {
        (49_996, 10**7): Decimal(0),
        (1, 200): Decimal("0.01"),
        (-1, 200): Decimal("-0.01"),
        (1, 0): None,
    }
    assert_expression_results(
        spark, "a decimal(38,2), b bigint", money.safe_divide("a", "b"), cases
    )


def test_to_money_returns_null_when_rounding_overflows(spark):
    cases = {
        "9999999999.994": money.MONEY_LIMIT,
        "9999999999.995": None,
        "-0.005": Decimal("-0.01"),
    }
    assert_expression_results(spark, "a decimal(20,3)", money.to_money(col("a")), cases)


def test_standard_and_coarse_status_mappings_differ(spark):
    standard_cases = {
        " shipped ": "SHIPPED",
        "Canceled": "UNKNOWN",
        "refunded": "CANCELLED",
        None: "UNKNOWN",
    }
    coarse_cases = {
        " shipped ": "COMPLETED",
        "Canceled": "CANCELLED",
        "refunded ": "refunded",
        None: "UNKNOWN",
    }
    assert_expression_results(
        spark, TEXT_SCHEMA, codes.ORDER_STATUSES.standardize("a"), standard_cases
    )
    assert_expression_results(
        spark, TEXT_SCHEMA, codes.coarse_status("a"), coarse_cases
    )


def test_code_standardization_is_not_always_idempotent(spark):
    assert_expression_results(
        spark,
        TEXT_SCHEMA,
        codes.PAYMENT_METHODS.standardize("a"),
        {"credit card": "CREDIT_CARD", "CREDIT_CARD": "OTHER"},
    )
    sports = "SPORTS & OUTDOORS"
    assert_expression_results(
        spark,
        TEXT_SCHEMA,
        codes.CATEGORIES.standardize("a"),
        {"outdoor": sports, sports: "OTHER"},
    )
    assert_expression_results(
        spark,
        TEXT_SCHEMA,
        codes.CUSTOMER_TYPES.standardize("a"),
        {"retail": "RETAIL", "B2B": "WHOLESALE", "": "UNKNOWN"},
    )


def test_fiscal_year_starts_in_early_october(spark):
    assert_expression_results(
        spark,
        "a date",
        fiscal_quarter("a"),
        {"2023-10-02": "FY2023Q4", "2023-10-03": "FY2024Q1"},
    )


def test_timestamps_ignore_session_daylight_saving_time(spark):
    dst_gap_time = "2024-03-10 02:30:09.9"
    assert_expression_results(
        spark,
        "a timestamp_ntz",
        dates.format_log_time("a"),
        {dst_gap_time: "10-MAR-2024 02:30:09"},
    )
    seconds_since_midnight = dates.seconds_between(
        dates.timestamp(datetime(2024, 3, 10)), "a"
    )
    assert_expression_results(
        spark,
        "a timestamp_ntz",
        seconds_since_midnight,
        {dst_gap_time: Decimal("9009.9"), "2024-03-11": 86_400},
    )


SQL_PARITY_CASES = {
    "validate_email(a)": (
        TEXT_SCHEMA,
        [made_up.EMAILS],
        lambda: text.flag(validators.is_valid_email("a")),
    ),
    "validate_phone(a)": (
        TEXT_SCHEMA,
        [made_up.PHONES],
        lambda: text.flag(validators.is_valid_phone("a")),
    ),
    "validate_postal_code(a, b)": (
        "a string, b string",
        [made_up.POSTAL_CODES, made_up.COUNTRIES],
        lambda: text.flag(validators.is_valid_postal_code("a", "b")),
    ),
    "validate_postal_code(a)": (
        TEXT_SCHEMA,
        [made_up.POSTAL_CODES],
        lambda: text.flag(validators.is_valid_postal_code("a", lit("US"))),
    ),
    "validate_date_range(a, DATE '2024-01-01')": (
        "a date",
        [["2023-12-31", "2024-01-01", "2999-01-01", None]],
        lambda: text.flag(
            validators.DateRange(date(2024, 1, 1)).accepts("a", date.today())
        ),
    ),
    "validate_number_range(a, NULL, 200)": (
        "a decimal(12,2)",
        [made_up.PRICES],
        lambda: text.flag(
            validators.NumberRange(None, 200, allow_zero=False).accepts("a")
        ),
    ),
    "validate_pricing(a, b)": (
        PRICES_SCHEMA,
        [made_up.PRICES] * 2,
        lambda: text.flag(validators.validate_pricing("a", "b") == "OK"),
    ),
    "standardize_customer_type(a)": (
        TEXT_SCHEMA,
        [made_up.CUSTOMER_TYPES],
        lambda: codes.CUSTOMER_TYPES.standardize("a"),
    ),
    "standardize_category(a)": (
        TEXT_SCHEMA,
        [made_up.CATEGORIES],
        lambda: codes.CATEGORIES.standardize("a"),
    ),
    "standardize_payment_method(a)": (
        TEXT_SCHEMA,
        [made_up.PAYMENTS],
        lambda: codes.PAYMENT_METHODS.standardize("a"),
    ),
    "standardize_order_status(a)": (
        TEXT_SCHEMA,
        [made_up.STATUSES],
        lambda: codes.ORDER_STATUSES.standardize("a"),
    ),
    "quality_score(a, b, c, d, 8)": (
        "a string, b string, c string, d int",
        [*[["Y", "N", None]] * 3, [*range(9), None]],
        lambda: validators.quality_score(
            *(col(name) == "Y" for name in "abc"), col("d"), 8
        ),
    ),
    "line_profit(c, a, b)": (
        f"{PRICES_SCHEMA}, c decimal(10,0)",
        [made_up.PRICES[10:], made_up.PRICES[10:], made_up.QUANTITIES[9:]],
        lambda: money.profit("c", "a", "b"),
    ),
    "profit_percent(a, b)": (
        PRICES_SCHEMA,
        [made_up.PRICES] * 2,
        lambda: money.profit_percent("a", "b"),
    ),
    "date_key(a)": ("a date", [made_up.DAYS], lambda: CALENDAR.key("a")),
}


@pytest.fixture(scope="module")
def sql_functions(spark):
    register_functions(spark)


@pytest.mark.parametrize("call", SQL_PARITY_CASES)
def test_sql_function_matches_column_expression(spark, sql_functions, call):
    schema, column_values, build_expression = SQL_PARITY_CASES[call]
    inputs = list(product(*column_values))
    assert evaluate(spark, schema, expr(call), inputs) == evaluate(
        spark, schema, build_expression(), inputs
    )
