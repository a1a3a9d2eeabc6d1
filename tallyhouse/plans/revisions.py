"""Predefined queries that load a scratch warehouse, apply a change, and report the effect on its tables.

Queries that take ``first_load`` run two loads: one of the rows staged before that cutoff, then one of all rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when, year

from tallyhouse.control.run import AS_OF, FIRST_LOAD, NIGHTLY_START, Run
from tallyhouse.functions.dates import timestamp
from tallyhouse.functions.money import money_sum
from tallyhouse.maintenance.backup import (
    CONTROL_TOTALS,
    back_up_reporting,
    restore_reporting,
)
from tallyhouse.operators.combine import combine_summaries, union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.loads import apply_staged
from tallyhouse.reporting.calendar import Calendar
from tallyhouse.reporting.facts import build_fact_lineage
from tallyhouse.reporting.star import load_calendar, recost_star
from tallyhouse.reporting.summaries import size_and_total
from tallyhouse.sources.folder import ParquetFolder, TableSource
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.layer import StagedData, StagingAsOf
from tallyhouse.tables import AGG_DAILY_SALES, DIM_DATE, FACT_SALES, LINE_KEY


def _prepare_second_load(
    spark: SparkSession, staging: TableSource, first_load: datetime, run_time: datetime
) -> Run:
    """Run the initial nightly load with ``first_load`` as its cutoff, and return the ``Run`` for the second load."""
    past_cutoff = col("load_timestamp") >= timestamp(first_load)
    max_batch = coalesce(F.max("batch_id"), lit(0))
    first_pending = F.min(when(past_cutoff, col("batch_id")))
    last_batch, last_complete = (
        StagedData.read(staging)
        .deliveries()
        .agg(max_batch, coalesce(first_pending - 1, max_batch))
        .first()
    )
    warehouse = Warehouse.scratch(spark)
    first_run_time = datetime.combine(first_load.date(), NIGHTLY_START)
    apply_staged(
        Run(warehouse, first_run_time, last_complete), StagingAsOf(staging, first_load)
    )
    return Run(warehouse, run_time, last_batch)


def extend_calendar(
    spark: SparkSession,
    folder: str,
    initial: Calendar = Calendar(2020, 2024),
    extended: Calendar = Calendar(2015, 2035),
) -> DataFrame:
    """Load, extend the date dimension and reload. Report the facts added and the lines still rejected per year."""
    staging = ParquetFolder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    run = Run(warehouse, AS_OF, StagedData.read(staging).last_batch())
    apply_staged(run, staging, initial)
    facts_before = warehouse.read(FACT_SALES)
    load_calendar(run, extended)
    apply_staged(run, staging)
    metric_sources = {
        "calendar_days": warehouse.read(DIM_DATE).selectExpr("date_value AS load_date"),
        "facts_before": facts_before.select("load_date"),
        "facts_after": warehouse.read(FACT_SALES).select("load_date", "total_amount"),
        "bad_date_lines": warehouse.rejects(FACT_SALES)
        .filter("reason = 'BAD_DATE'")
        .select("load_date")
        .dropna(),
    }
    combined = union_by_name(
        df.withColumn("kind", lit(metric)) for metric, df in metric_sources.items()
    )
    *counts, rejected_count = (
        count_if(col("kind") == metric).alias(metric) for metric in metric_sources
    )
    revenue = money_sum("total_amount").alias("revenue")
    return combined.groupBy(year("load_date").alias("year_num")).agg(
        *counts, revenue, rejected_count
    )


def recost_facts(
    spark: SparkSession,
    folder: str,
    first_load: datetime = FIRST_LOAD,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Return each fact's cost and profit as booked after two loads and as restated at the current product cost."""
    staging = ParquetFolder(spark, folder)
    run = _prepare_second_load(spark, staging, first_load, run_time)
    apply_staged(run, staging)
    measure_cols = ("cost_amount", "profit_amount", "profit_percent")
    booked = run.warehouse.read(FACT_SALES).select(
        "sales_id", struct(*measure_cols).alias("booked")
    )
    recost_star(run)
    return lookup_join(
        run.warehouse.read(FACT_SALES), booked, ["sales_id"], is_large=True
    ).select(
        *LINE_KEY,
        "load_date",
        "total_amount",
        col("booked.cost_amount").alias("booked_cost"),
        col("booked.profit_amount").alias("booked_profit"),
        *measure_cols,
        (col("booked") != struct(*measure_cols)).alias("recosted"),
    )


def restore_reporting_tables(
    spark: SparkSession,
    folder: str,
    first_load: datetime = FIRST_LOAD,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Roll back the second load from a backup and rerun it. Return each table's row count and total at each stage."""
    staging = ParquetFolder(spark, folder)
    amount_cols = {**CONTROL_TOTALS, AGG_DAILY_SALES: "total_revenue"}
    run = _prepare_second_load(spark, staging, first_load, run_time)

    def summarize_tables(stage: str) -> list[DataFrame]:
        names = f"rows_{stage}", f"total_{stage}"
        return [
            size_and_total(run.warehouse.read(table), column).toDF(*names)
            for table, column in amount_cols.items()
        ]

    back_up_reporting(run)
    apply_staged(run, staging)
    before = summarize_tables("before")
    restore_reporting(run, run.time)
    restored = summarize_tables("restored")
    apply_staged(run, staging)
    columns = [
        f"{metric}_{stage}"
        for metric in ("rows", "total")
        for stage in ("before", "restored", "reloaded")
    ]
    return union_by_name(
        combine_summaries(*summaries).select(
            lit(table.name).alias("table_name"), *columns
        )
        for table, *summaries in zip(
            amount_cols, before, restored, summarize_tables("reloaded")
        )
    )


def trace_fact_lineage(
    spark: SparkSession,
    folder: str,
    first_load: datetime = FIRST_LOAD,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Return each fact's lineage after two loads, along with its surrogate key from the first load."""
    staging = ParquetFolder(spark, folder)
    run = _prepare_second_load(spark, staging, first_load, run_time)
    first_load_keys = run.warehouse.read(FACT_SALES).selectExpr(
        *LINE_KEY, "sales_id AS first_sales_id"
    )
    apply_staged(run, staging)
    return lookup_join(
        build_fact_lineage(run.warehouse), first_load_keys, LINE_KEY, is_large=True
    ).select(
        *LINE_KEY,
        "customer_id",
        "sales_id",
        "first_sales_id",
        "clean_order_id",
        "batch_id",
        "stg_order_id",
        "customer_created",
        "product_created",
    )
