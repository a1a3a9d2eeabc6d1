"""Table-level data quality checks against a pass-rate threshold."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    when,
)

from tallyhouse.control.alerts import CheckResult, log_alerts
from tallyhouse.control.logs import append_rows
from tallyhouse.control.run import Run
from tallyhouse.functions.money import PERCENT, null_to_zero, percentage
from tallyhouse.functions.text import is_not_blank
from tallyhouse.functions.validators import is_valid_email, is_valid_phone
from tallyhouse.operators.combine import combine_summaries, union_by_name
from tallyhouse.sources.folder import TableSource
from tallyhouse.sources.table import Table
from tallyhouse.staging.layer import StagedData
from tallyhouse.tables import (
    CLEAN_CUSTOMERS,
    FACT_SALES,
    QUALITY_METRICS,
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PRODUCTS,
)

PASS_THRESHOLD = 95
GOOD_QUALITY_SCORE = 70
ALL_TABLES = "ALL"

# Row-level completeness predicate for each table.
COMPLETENESS_RULES: dict[Table, Callable[[], Column]] = {
    STG_CUSTOMERS: lambda: is_not_blank("customer_name") & is_not_blank("source_id"),
    STG_ORDERS: lambda: (
        is_not_blank("order_id")
        & is_not_blank("customer_id")
        & (col("order_quantity") > 0)
        & (col("unit_price") > 0)
    ),
    STG_PRODUCTS: lambda: is_not_blank("product_name") & (col("unit_price") > 0),
    CLEAN_CUSTOMERS: lambda: col("data_quality_score") >= GOOD_QUALITY_SCORE,
    FACT_SALES: lambda: isnotnull("customer_sk")
    & isnotnull("product_sk")
    & (col("total_amount") > 0),
}


def pass_counts(rule: Column) -> list[Column]:
    """Return aggregate expressions that count all rows and the rows that satisfy the rule."""
    return [count("*").alias("records_checked"), count_if(rule).alias("records_passed")]


def add_pass_status(
    counts: DataFrame, threshold: Decimal | int = PASS_THRESHOLD
) -> DataFrame:
    """Add the rounded pass percentage (0 if no rows were checked) and a PASS/FAIL status based on it."""
    pass_percentage = null_to_zero(
        percentage("records_passed", "records_checked")
    ).cast(PERCENT)
    return counts.withColumns(
        {
            "pass_percentage": pass_percentage,
            "status": _status(pass_percentage >= threshold),
        }
    )


def check_completeness(
    run: Run,
    tables: TableSource,
    table_name: str = ALL_TABLES,
    threshold: Decimal | int = PASS_THRESHOLD,
) -> CheckResult:
    """Check completeness for one table or all five, record the metrics, and log a HIGH alert for each failure."""
    with run.logging_errors("check_data_quality", f"table {table_name}"):
        selected_tables = [
            table
            for table in COMPLETENESS_RULES
            if table_name.upper() in (ALL_TABLES, table.label)
        ]
        if not selected_tables:
            raise ValueError(f"no completeness rule for table {table_name}")
        counts = union_by_name(
            _count_passing_rows(
                tables, table, "COMPLETENESS_CHECK", COMPLETENESS_RULES[table]()
            )
            for table in selected_tables
        )
        result = _record_metrics(run, add_pass_status(counts, threshold))
        alerts = log_alerts(
            run,
            result.filter("status = 'FAIL'"),
            "check_data_quality",
            "HIGH",
            subject=col("table_name"),
            observed="pass_percentage",
            message=format_string(
                f"%s is %s%% complete; {threshold}%% is required",
                "table_name",
                "pass_percentage",
            ),
        )
    return CheckResult(result, alerts)


def check_reachability(
    run: Run, tables: TableSource, threshold: Decimal | int = PASS_THRESHOLD
) -> DataFrame:
    """Record whether enough staged customers have a name and a valid email or phone, using the unrounded pass rate."""
    with run.logging_errors("validate_staged_customers"):
        is_reachable = is_not_blank("customer_name") & (
            is_valid_email("email") | is_valid_phone("phone")
        )
        checked = col("records_checked")
        passed = col("records_passed")
        metrics = {
            "records_failed": checked - passed,
            "pass_percentage": percentage(passed, checked).cast(PERCENT),
            "status": _status((checked > 0) & (passed * 100 >= checked * threshold)),
        }
        return _record_metrics(
            run,
            _count_passing_rows(
                tables, STG_CUSTOMERS, "CUSTOMER_VALIDATION", is_reachable
            ).withColumns(metrics),
        )


def staging_summary(
    staged: StagedData, threshold: Decimal | int = PASS_THRESHOLD
) -> DataFrame:
    """Return one row with staging row counts and a warning flag for customer completeness below the threshold."""
    totals = combine_summaries(
        staged.customers.agg(*pass_counts(COMPLETENESS_RULES[STG_CUSTOMERS]())).toDF(
            "total_customers", "valid_customers"
        ),
        staged.orders.agg(count("*").alias("total_orders")),
        staged.products.agg(count("*").alias("total_products")),
    )
    return totals.select(
        "total_customers",
        "valid_customers",
        percentage("valid_customers", "total_customers", places=1)
        .cast("decimal(4,1)")
        .alias("valid_percent"),
        "total_orders",
        "total_products",
        (col("valid_customers") * 100 < col("total_customers") * threshold).alias(
            "warning"
        ),
    )


def _status(condition: Column) -> Column:
    return when(condition, "PASS").otherwise("FAIL")


def _count_passing_rows(
    tables: TableSource, table: Table, check_name: str, rule: Column
) -> DataFrame:
    label_columns = [
        lit(table.label).alias("table_name"),
        lit(check_name).alias("check_name"),
    ]
    return tables.read(table).select(*label_columns, *pass_counts(rule))


def _record_metrics(run: Run, results: DataFrame) -> DataFrame:
    metrics = results.withColumn("check_date", lit(run.day))
    return (
        append_rows(run.warehouse, QUALITY_METRICS, metrics, ["table_name"])
        .read()
        .select(results.columns)
    )
