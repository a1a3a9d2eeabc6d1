"""Volume and timeliness monitoring for staging loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    datediff,
    expr,
    get,
    isnull,
    lead,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from tallyhouse.functions.dates import to_date
from tallyhouse.functions.money import money_sum
from tallyhouse.functions.text import is_not_blank
from tallyhouse.operators.joins import lookup_join
from tallyhouse.staging.layer import StagedData
from tallyhouse.tables import STG_ORDERS

BASELINE_DAYS = 28
# A daily row count is anomalous if it is above or below the baseline by more than this factor.
VOLUME_FACTOR = 2


def count_batch_rows(staged: StagedData) -> DataFrame:
    """Count total and duplicate rows per staging table, batch and source system."""
    return (
        staged.deliveries()
        .groupBy("table_name", "batch_id", "source_system")
        .agg(
            count("*").alias("row_count"),
            (count("*") - count_distinct("row_number")).alias("repeated_rows"),
            F.min("load_timestamp").alias("first_loaded"),
            F.max("load_timestamp").alias("last_loaded"),
        )
    )


def detect_volume_anomalies(
    staged: StagedData, baseline_days: int = BASELINE_DAYS, factor: int = VOLUME_FACTOR
) -> DataFrame:
    """Compare each table's daily row count with its trailing median, counting days without a load as zero.

    The windows run over daily aggregates, so partition size is bounded by the number of days.
    """
    table_window = Window.partitionBy("table_name").orderBy("load_day")
    loads = (
        staged.deliveries()
        .groupBy("table_name", to_date("load_timestamp").alias("load_day"))
        .count()
    )
    gap_end = coalesce(
        date_sub(lead("load_day").over(table_window), 1), col("load_day")
    )
    daily_counts = (
        loads.withColumn("until", gap_end)
        .select(
            "table_name",
            "count",
            posexplode(sequence("load_day", "until")).alias("days_idle", "load_day"),
        )
        .select(
            "table_name",
            "load_day",
            expr("if(days_idle = 0, count, 0)").alias("row_count"),
        )
    )
    trailing_counts = sort_array(
        collect_list("row_count").over(table_window.rowsBetween(-baseline_days, -1))
    )
    middle_sum = get("earlier", (baseline_days - 1) // 2) + get(
        "earlier", baseline_days // 2
    )
    baseline = when(
        size("earlier") == baseline_days, middle_sum.cast("decimal(20,0)") / 2
    ).cast("decimal(20,1)")
    anomaly_flag = (
        when(isnull(baseline), "NO_BASELINE")
        .when(col("row_count") * factor < baseline, "LOW")
        .when(col("row_count") > baseline * factor, "HIGH")
        .otherwise("NORMAL")
    )
    return (
        daily_counts.withColumn("earlier", trailing_counts)
        .withColumns({"baseline": baseline, "flag": anomaly_flag})
        .drop("earlier")
    )


def find_late_arriving_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Find customers that are missing or were staged after their orders, with the affected row count and amount.

    Orders are pre-aggregated by customer and load time to reduce join skew from high-volume customers.
    """
    first_customer_loads = customers.groupBy(col("source_id").alias("customer_id")).agg(
        F.min("load_timestamp").alias("customer_loaded")
    )
    order_loads = (
        orders.filter(is_not_blank("customer_id"))
        .select(*STG_ORDERS.key, "customer_id", "load_timestamp", "total_amount")
        .distinct()
        .groupBy("customer_id", "load_timestamp")
        .agg(count("*").alias("rows"), F.sum("total_amount").alias("amount"))
    )
    totals = (
        lookup_join(order_loads, first_customer_loads, ["customer_id"])
        .filter("customer_loaded IS NULL OR load_timestamp < customer_loaded")
        .groupBy("customer_id", "customer_loaded")
        .agg(
            F.min("load_timestamp").alias("first_order_loaded"),
            F.sum("rows").alias("waiting_rows"),
            money_sum("amount").alias("waiting_amount"),
        )
    )
    return totals.select(
        "customer_id",
        when(isnull("customer_loaded"), "MISSING").otherwise("LATE").alias("arrival"),
        "first_order_loaded",
        "customer_loaded",
        datediff(to_date("customer_loaded"), to_date("first_order_loaded")).alias(
            "days_late"
        ),
        "waiting_rows",
        "waiting_amount",
    )
