"""A resumable load that publishes staged order lines month by month."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.cleaning.normalize import filter_identified_lines
from tallyhouse.control.logs import append_record
from tallyhouse.control.run import PARTIAL, Run, StepResult, now
from tallyhouse.functions.dates import date_key, month_start
from tallyhouse.functions.money import money_sum
from tallyhouse.operators.ranking import latest
from tallyhouse.session import iter_job_results
from tallyhouse.sources.warehouse import Load, Warehouse
from tallyhouse.tables import PUBLISH_ATTEMPTS, PUBLISHED_LINES

# Months written per pass over staging. Higher values mean fewer scans but more rework after an interruption.
MONTHS_PER_PASS = 3
# Run passes concurrently so the cluster does not sit idle waiting for straggler tasks.
MAX_CONCURRENT_PASSES = 3


def publish_lines(
    run: Run,
    staged_orders: DataFrame,
    *,
    before: date | None = None,
    hold_from: date | None = None,
    months_per_pass: int = MONTHS_PER_PASS,
) -> StepResult:
    """Publish the latest row per order line and batch, committing one load month at a time.

    The table's watermark is the last committed month and is published atomically with that month's rows, so each
    attempt resumes right after it and readers never see a partial month. Committed months are final: while staging
    is still receiving data, set ``before`` to the start of the current month. If ``hold_from`` is set, the attempt
    writes the first month starting on or after that date and stops without committing it.
    """
    warehouse = run.warehouse
    lines = filter_identified_lines(staged_orders).withColumn(
        "month", date_key(month_start("load_timestamp"))
    )
    eligible_lines = (
        lines.filter(month_start("load_timestamp") < before) if before else lines
    )
    pending = _pending_months(eligible_lines, warehouse.mark(PUBLISHED_LINES))
    if not pending:
        return StepResult(PUBLISHED_LINES)
    stop_month = next(
        (
            row
            for row in pending
            if hold_from and row.month >= int(f"{hold_from:%Y%m%d}")
        ),
        None,
    )
    if stop_month:
        pending = pending[: pending.index(stop_month) + 1]

    with run.step("publish_order_lines", PUBLISHED_LINES) as step:
        attempt_id = append_record(warehouse, PUBLISH_ATTEMPTS, {"started": now()})
        lines, passes = lines.withColumn("attempt", lit(attempt_id)), list(
            batched(pending, months_per_pass)
        )
        write_jobs = [
            partial(_write_months, warehouse, lines, months) for months in passes
        ]
        for months, load in zip(
            passes,
            iter_job_results(run.spark, write_jobs, MAX_CONCURRENT_PASSES),
            strict=True,
        ):
            for row in months:
                if row is stop_month:
                    step.status = PARTIAL
                    break
                parts = [
                    part for part in load.parts if part.partition == str(row.month)
                ]
                warehouse.publish(PUBLISHED_LINES, parts, replacing=(), mark=row.month)
                step.rows += sum(part.rows for part in parts)
    return step


def _pending_months(lines: DataFrame, watermark: int | None) -> list[Row]:
    """Return the load months after ``watermark``, oldest first, each with its batch ID range."""
    remaining = lines if watermark is None else lines.filter(col("month") > watermark)
    batch_bounds = (
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )
    return sorted(remaining.groupBy("month").agg(*batch_bounds).collect())


def _write_months(
    warehouse: Warehouse, lines: DataFrame, months: tuple[Row, ...]
) -> Load:
    # A batch can span a month boundary, so deduplicate whole batches before filtering by month.
    batch_filter = col("batch_id").between(
        min(row.first_batch for row in months), max(row.last_batch for row in months)
    )
    month_keys = [row.month for row in months]
    df = latest(
        lines.filter(batch_filter), PUBLISHED_LINES.key, ["stg_order_id"]
    ).filter(col("month").isin(month_keys))
    return warehouse.write(PUBLISHED_LINES, df, partition=col("month").cast("string"))


def summarize_published_months(warehouse: Warehouse) -> DataFrame:
    """Return each committed month's row count and total amount, and the attempt that committed it."""
    return (
        warehouse.read(PUBLISHED_LINES)
        .groupBy(month_start("load_timestamp").alias("load_month"))
        .agg(
            count("*").alias("row_count"),
            money_sum("total_amount").alias("total_amount"),
            F.max("attempt").alias("attempt"),
        )
    )
