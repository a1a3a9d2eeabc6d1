"""Backfill run statistics and audit log durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    isnotnull,
    lit,
    when,
)

from tallyhouse.control.run import (
    FAILURE,
    MAIN_RUN_TYPES,
    NIGHTLY_START,
    PARTIAL,
    RUNNING,
    Run,
)
from tallyhouse.functions.dates import (
    DAY,
    MINUTE,
    day_number,
    to_date,
    seconds_between,
    time_between,
)
from tallyhouse.functions.money import UNIT_SUM, unit_sum
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.joins import lookup_join, interval_join, next_event_join
from tallyhouse.operators.merge import update_by_key
from tallyhouse.session import materialize
from tallyhouse.tables import AUDIT_LOG, ERROR_LOG, RUN_STATISTICS


def compute_dead_run_stats(
    runs: DataFrame, errors: DataFrame, audits: DataFrame
) -> DataFrame:
    """Compute final statistics for main runs still marked RUNNING after a later main run has started.

    Errors and audited steps between a dead run's start and the next run's start are attributed to the dead run.
    Its duration is measured to the end of the last such step.
    """
    main_runs = runs.filter(col("run_type").isin(*MAIN_RUN_TYPES))
    open_runs = main_runs.filter(col("run_status") == RUNNING).select(
        "run_id", "run_time"
    )
    start_times = main_runs.select(col("run_time").alias("next_start"))
    dead_runs = next_event_join(
        open_runs, start_times, [], at="run_time", event_time="next_start", slots=[DAY]
    )
    dead_runs = materialize(dead_runs.filter(isnotnull("next_start")), "dead-runs")

    log_events = union_by_name(
        [
            errors.selectExpr("error_timestamp AS moment", "error_id"),
            audits.selectExpr("execution_end AS moment", "execution_end"),
        ]
    )
    run_intervals = dead_runs.select("run_time", "next_start").distinct()
    run_events = interval_join(
        log_events,
        run_intervals,
        [],
        at="moment",
        start="run_time",
        end="next_start",
        period=day_number,
        how="inner",
    )
    run_activity = run_events.groupBy("run_time").agg(
        count("error_id").alias("errors"), F.max("execution_end").alias("last_step")
    )
    next_day = date_add(to_date("run_time"), 1)
    return lookup_join(dead_runs, run_activity, ["run_time"]).select(
        "run_id",
        lit(FAILURE).alias("run_status"),
        coalesce("errors", lit(0)).alias("total_errors"),
        time_between("run_time", "last_step", MINUTE, places=2).alias(
            "total_duration_minutes"
        ),
        concat(next_day.cast("string"), lit(f" {NIGHTLY_START}"))
        .cast("timestamp_ntz")
        .alias("next_run_date"),
    )


def close_dead_runs(run: Run) -> DataFrame:
    """Mark dead runs as failed and return the run table, with ``closed`` set to true for the updated rows."""
    warehouse = run.warehouse
    with run.step(
        "close_run_records", RUN_STATISTICS, "UPDATE"
    ) as step, warehouse.lock(RUN_STATISTICS):
        runs = warehouse.read(RUN_STATISTICS)
        updates = compute_dead_run_stats(
            runs, warehouse.read(ERROR_LOG), warehouse.read(AUDIT_LOG)
        )
        updated_runs = update_by_key(runs, updates, RUN_STATISTICS.key, marker="closed")
        load = warehouse.replace(
            RUN_STATISTICS, updated_runs, measures={"closed": count_if("closed")}
        )
        step.rows = load.measures["closed"]
    return load.read()


def step_duration() -> Column:
    """Return an audited step's duration in whole seconds, or null if it has no end time or ends before it starts."""
    seconds = seconds_between("execution_start", "execution_end")
    return when(seconds >= 0, seconds.cast("bigint"))


def fill_audit_durations(run: Run) -> DataFrame:
    """Recompute ``duration_seconds`` from each step's timestamps, then overwrite and return the audit log."""
    warehouse = run.warehouse
    with run.logging_errors("audit_durations"), warehouse.lock(AUDIT_LOG):
        updated_log = warehouse.read(AUDIT_LOG).withColumn(
            "duration_seconds", step_duration()
        )
        return warehouse.replace(AUDIT_LOG, updated_log).read()


def summarize_daily_workload(audits: DataFrame) -> DataFrame:
    """Aggregate executions, failures, rows and duration per job and day."""
    return (
        audits.dropna(subset=["procedure_name", "execution_start"])
        .groupBy("procedure_name", to_date("execution_start").alias("run_day"))
        .agg(
            count("*").alias("executions"),
            count_if(col("status").isin(FAILURE, PARTIAL)).alias("failures"),
            count("duration_seconds").alias("timed_executions"),
            unit_sum(col("records_affected").cast(UNIT_SUM)).alias("records_affected"),
            F.sum("duration_seconds").alias("total_seconds"),
            F.max("duration_seconds").alias("max_seconds"),
        )
    )
