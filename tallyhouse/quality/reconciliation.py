"""Reconciliation of row counts and revenue between adjacent layers to detect data loss."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    format_string,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.control.alerts import CheckResult, log_alerts
from tallyhouse.control.run import Run
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import PERCENT, money_sum, percentage
from tallyhouse.functions.text import is_not_blank
from tallyhouse.operators.combine import combine_summaries, union_by_name
from tallyhouse.session import materialize
from tallyhouse.sources.folder import TableSource
from tallyhouse.staging.layer import StagedData
from tallyhouse.tables import CLEAN_ORDERS, FACT_SALES, LINE_KEY

# Maximum variance allowed without an alert, as a fraction of staged customers and of clean revenue respectively.
CUSTOMER_TOLERANCE = Decimal("0.05")
REVENUE_TOLERANCE = Decimal("0.01")


def compute_count_variances(
    staged: StagedData, tolerance: Decimal = CUSTOMER_TOLERANCE
) -> DataFrame:
    """Compute staging and clean row counts and their variance per entity and batch, treating each batch in isolation."""

    def count_by_batch(
        entity: str, df: DataFrame, key: Column, is_valid: Column
    ) -> DataFrame:
        return df.groupBy(lit(entity).alias("entity"), "batch_id").agg(
            count("*").alias("staging_count"),
            count_distinct(when(is_valid, key)).alias("clean_count"),
        )

    customers, products, orders = staged
    batch_counts = union_by_name(
        [
            count_by_batch(
                "CUSTOMERS",
                customers,
                col("source_id"),
                is_not_blank("source_id") & is_not_blank("customer_name"),
            ),
            count_by_batch(
                "ORDERS",
                orders,
                struct(*LINE_KEY),
                is_not_blank("order_id") & is_not_blank("product_id"),
            ),
            count_by_batch(
                "PRODUCTS", products, col("product_id"), is_not_blank("product_id")
            ),
        ]
    )
    variance = F.abs(col("staging_count") - col("clean_count"))
    is_customer_entity = col("entity") == "CUSTOMERS"
    return batch_counts.withColumns(
        {
            "count_variance": variance,
            "variance_percent": when(
                is_customer_entity, percentage(variance, "staging_count")
            ).cast(PERCENT),
            "alert": is_customer_entity & (variance > col("staging_count") * tolerance),
        }
    )


def compute_revenue_variance(
    clean_orders: DataFrame, facts: DataFrame, tolerance: Decimal = REVENUE_TOLERANCE
) -> DataFrame:
    """Return one row comparing the count and revenue of deduplicated clean lines, of any status, with the facts."""
    deduplicated_orders = clean_orders.filter("is_duplicate = 'N'")
    totals = combine_summaries(
        deduplicated_orders.agg(
            count("*").alias("clean_orders"),
            money_sum("final_amount").alias("clean_revenue"),
        ),
        facts.agg(
            count("*").alias("fact_orders"),
            money_sum("total_amount").alias("fact_revenue"),
        ),
    )
    variance = F.abs(col("clean_revenue") - col("fact_revenue"))
    return totals.select(
        "clean_orders",
        "fact_orders",
        F.abs(col("clean_orders") - col("fact_orders")).alias("count_variance"),
        "clean_revenue",
        "fact_revenue",
        variance.alias("revenue_variance"),
        (variance > col("clean_revenue") * tolerance).alias("alert"),
    )


def summarize_revenue_by_outcome(assessed_lines: DataFrame) -> DataFrame:
    """Aggregate clean line counts and revenue by order month and outcome (FACT or the rejection reason)."""
    outcome = coalesce("reason", lit("FACT")).alias("outcome")
    outcome_totals = (
        assessed_lines.filter(isnotnull("total_amount"))
        .groupBy(month_start("load_date").alias("order_month"), outcome)
        .agg(count("*").alias("line_count"), money_sum("total_amount").alias("revenue"))
    )
    monthly_line_count = F.sum("line_count").over(Window.partitionBy("order_month"))
    return outcome_totals.withColumn(
        "line_percent", percentage("line_count", monthly_line_count).cast(PERCENT)
    )


def reconcile_counts(
    run: Run, tables: TableSource, tolerance: Decimal = CUSTOMER_TOLERANCE
) -> CheckResult:
    """Compare staging and clean counts; log a MEDIUM alert per batch whose customer variance exceeds the tolerance."""
    with run.logging_errors("reconcile_staging_clean"):
        result = materialize(
            compute_count_variances(StagedData.read(tables), tolerance),
            "count-variances",
        )
        alerts = log_alerts(
            run,
            result.filter("alert"),
            "reconcile_staging_clean",
            "MEDIUM",
            subject=col("batch_id"),
            observed="variance_percent",
            message=format_string(
                "%s staged customers gave %s clean ones", "staging_count", "clean_count"
            ),
        )
    return CheckResult(result, alerts)


def reconcile_revenue(
    run: Run, tables: TableSource, tolerance: Decimal = REVENUE_TOLERANCE
) -> CheckResult:
    """Compare clean and reported revenue; log a CRITICAL alert if the variance exceeds the tolerance."""
    with run.logging_errors("reconcile_clean_reporting"):
        variance = compute_revenue_variance(
            tables.read(CLEAN_ORDERS), tables.read(FACT_SALES), tolerance
        )
        result = materialize(variance, "revenue-variance")
        alerts = log_alerts(
            run,
            result.filter("alert"),
            "reconcile_clean_reporting",
            "CRITICAL",
            subject=lit("REVENUE"),
            observed="revenue_variance",
            message=format_string(
                "clean revenue is %s, but the facts hold %s",
                "clean_revenue",
                "fact_revenue",
            ),
        )
    return CheckResult(result, alerts)
