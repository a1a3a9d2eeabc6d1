"""Customer analytics: cohort retention, type migration and RFM metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, first, lit

from tallyhouse.cleaning.orders import sold_lines
from tallyhouse.functions.dates import month_number, month_start
from tallyhouse.functions.money import money_sum
from tallyhouse.functions.text import is_not_blank
from tallyhouse.operators.joins import as_of_join
from tallyhouse.reporting.calendar import CALENDAR


def get_customer_purchases(staged_orders: DataFrame, as_of_date: date) -> DataFrame:
    """Return sold lines with a non-blank customer ID, known or not, dated from the calendar start to ``as_of_date``."""
    is_in_date_range = col("order_date").between(CALENDAR.first_day, as_of_date)
    return sold_lines(staged_orders).filter(
        is_not_blank("customer_id") & is_in_date_range
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    Lines are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    monthly_revenue = lines.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(F.sum("total_amount").alias("revenue"))
    cohorts = (
        monthly_revenue.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(
            count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
        )
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def type_migration(facts: DataFrame, customer_states: DataFrame) -> DataFrame:
    """Aggregate customers, lines and revenue by customer type as of the order date and current customer type.

    The dimension overwrites the type (SCD Type 1), which reattributes historical revenue; this report measures
    the effect. The historical type is null for sales that predate the customer's first record.
    """
    daily_sales = facts.groupBy("customer_id", "load_date").agg(
        count("*").alias("lines"), F.sum("total_amount").alias("revenue")
    )
    enriched = as_of_join(
        daily_sales,
        customer_states,
        "customer_id",
        at="load_date",
        since="load_day",
        value="customer_type",
    )
    return enriched.groupBy("customer_type_then", "customer_type_now").agg(
        count_distinct("customer_id").alias("customers"),
        F.sum("lines").alias("line_count"),
        money_sum("revenue").alias("revenue"),
    )


def customer_rfm(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer."""
    return lines.groupBy("customer_id").agg(
        datediff(lit(as_of_date), F.max("order_date")).alias("recency_days"),
        count_distinct("order_id").alias("order_count"),
        money_sum("total_amount").alias("revenue"),
    )
