"""DuckDB SQL fragments for the reference queries that tests compare the Spark jobs against."""

from __future__ import annotations

from collections.abc import Mapping

from tallyhouse.functions.codes import CodeMapping


def trim_to_null(expr: str) -> str:
    """Trim spaces and convert an empty string to null."""
    return f"nullif(trim({expr}, ' '), '')"


def trim_columns(*columns: str) -> str:
    """Build a select list that applies ``trim_to_null`` to each column, preserving column names."""
    return ", ".join(f"{trim_to_null(name)} AS {name}" for name in columns)


def nulls_to_zero(*columns: str) -> str:
    """Build a select list that replaces nulls with 0, preserving column names and types."""
    return ", ".join(f"coalesce({name}, '0') AS {name}" for name in columns)


def not_blank(*exprs: str) -> str:
    """Build a predicate that is true if none of the expressions is blank."""
    return (
        "(" + " AND ".join(f"{trim_to_null(expr)} IS NOT NULL" for expr in exprs) + ")"
    )


def flag(condition: str) -> str:
    """Convert a condition to a flag: Y if true, otherwise N."""
    return f"CASE WHEN {condition} THEN 'Y' ELSE 'N' END"


def count_if(condition: str) -> str:
    """Count the rows that match the condition."""
    return f"count(*) FILTER (WHERE {condition})"


def money_sum(amount: str) -> str:
    """Sum monetary amounts, returning 0 if there are none."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(38,2)"


def normalize_code(expr: str) -> str:
    """Normalize a code for lookup: trim, uppercase and replace null with an empty string."""
    return f"coalesce(upper(trim({expr}, ' ')), '')"


def standardize_code(mapping: CodeMapping, expr: str) -> str:
    """Map a source value to its standard code."""
    cases = " ".join(
        f"WHEN '{value}' THEN '{code}'"
        for code, values in mapping.spellings.items()
        for value in values
    )
    return f"CASE {normalize_code(expr)} {cases} ELSE '{mapping.fallback}' END"


def safe_divide(dividend: str, divisor: str, places: int = 2) -> str:
    """Divide and round half away from zero using integer arithmetic, since DuckDB divides decimals as floats."""
    numerator, denominator = (
        f"(({operand})::DECIMAL(34,2) * 100)::HUGEINT"
        for operand in (dividend, divisor)
    )
    scaled = f"(2 * abs({numerator}) * {10**places} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"((sign({numerator}) * sign({denominator}) * ({scaled}))::DECIMAL(34,0) * {10**-places:.{places}f})"


def markup(cost: str, price: str) -> str:
    """Compute the markup as a percentage of cost; null if the cost is 0 or null."""
    return safe_divide(f"({price} - {cost}) * 100", cost)


def fits_money(*amounts: str) -> str:
    """Build a predicate that is true if every amount is null or fits a money column."""
    return (
        "("
        + " AND ".join(
            f"coalesce(abs({amount}) < 10000000000, true)" for amount in amounts
        )
        + ")"
    )


def line_total(quantity: str, price: str, discount_percent: str) -> str:
    """Compute the line total after discount, rounded to cents."""
    return f"round({quantity}::DECIMAL(20,0) * {price} * (100 - coalesce({discount_percent}, 0)) * 0.01, 2)"


def line_tax(quantity: str, price: str) -> str:
    """Compute the line tax, rounded to cents."""
    return f"round({quantity}::DECIMAL(20,0) * {price} * 0.08, 2)"


def valid_email(email: str) -> str:
    """Build a predicate that is true if the trimmed email matches the accepted format."""
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z|]{2,}"
    return f"coalesce(regexp_full_match(trim({email}, ' '), '{pattern}'), false)"


def valid_phone(phone: str) -> str:
    """Build a predicate that is true if the phone number contains exactly ten digits."""
    return f"coalesce(len(regexp_extract_all({phone}, '[0-9]')) = 10, false)"


def title_case(expr: str) -> str:
    """Capitalize each alphanumeric token."""
    tokens = rf"regexp_extract_all({expr}, '[\pL\pN]+|[^\pL\pN]+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def over(query: str, subqueries: Mapping[str, str]) -> str:
    """Replace table references in the query's FROM clauses with the given subqueries."""
    for table, subquery in subqueries.items():
        query = query.replace(f"FROM {table}", f"FROM ({subquery})")
    return query
