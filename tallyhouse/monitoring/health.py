"""Warehouse health checks and alerting."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    struct,
    when,
)

from tallyhouse.control.alerts import CheckResult, log_alerts
from tallyhouse.control.run import Run
from tallyhouse.functions.dates import HOUR, time_between, timestamp
from tallyhouse.operators.combine import combine_summaries, union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import latest
from tallyhouse.quality.checks import check_completeness
from tallyhouse.quality.reconciliation import reconcile_counts, reconcile_revenue
from tallyhouse.session import run_in_parallel, materialize
from tallyhouse.sources.folder import TableSource
from tallyhouse.tables import ERROR_LOG, QUALITY_METRICS, RUN_STATISTICS

# Staleness threshold for the nightly run, and lookback window for pending errors.
STALE_AFTER_HOURS = 25
ERROR_LOOKBACK = timedelta(hours=24)


def build_health_report(logs: TableSource, as_of: datetime) -> DataFrame:
    """Return a one-row summary of the last run, recent pending errors and tables whose latest quality check failed."""
    last_run = F.max(struct("run_time", "run_id", "run_status"))
    is_recent = col("error_timestamp") >= timestamp(as_of - ERROR_LOOKBACK)
    pending_errors = logs.read(ERROR_LOG).filter(
        (col("status") == "PENDING") & is_recent
    )
    failed_checks = latest(
        logs.read(QUALITY_METRICS), ["table_name"], ["quality_id"]
    ).filter("status = 'FAIL'")
    metrics = combine_summaries(
        logs.read(RUN_STATISTICS).agg(
            last_run["run_time"].alias("last_run_time"),
            last_run["run_status"].alias("last_status"),
        ),
        pending_errors.agg(count("*").alias("pending_errors")),
        failed_checks.agg(count("*").alias("quality_warnings")),
    )
    hours_since_run = time_between(
        "last_run_time", timestamp(as_of), HOUR, places=1
    ).cast("decimal(12,1)")
    return metrics.select(
        "last_run_time",
        "last_status",
        hours_since_run.alias("hours_since_run"),
        coalesce(hours_since_run > STALE_AFTER_HOURS, lit(False)).alias("stale"),
        "pending_errors",
        "quality_warnings",
        expr("pending_errors = 0 AND quality_warnings = 0").alias("healthy"),
    )


def check_health(run: Run, logs: TableSource) -> CheckResult:
    """Report warehouse health as of the run time, and log a MEDIUM alert if the last run is stale."""
    with run.logging_errors("health_check"):
        result = materialize(build_health_report(logs, run.time), "health")
        alerts = log_alerts(
            run,
            result.filter("stale"),
            "health_check",
            "MEDIUM",
            subject=lit("LAST_RUN"),
            observed="hours_since_run",
            message=format_string(
                "the last run started %s hours ago", "hours_since_run"
            ),
        )
    return CheckResult(result, alerts)


def run_all_checks(run: Run, tables: TableSource) -> DataFrame:
    """Run the completeness, reconciliation and health checks in parallel and return the logged alerts."""
    checks = (check_completeness, reconcile_counts, reconcile_revenue, check_health)
    return union_by_name(
        result.alerts
        for result in run_in_parallel(
            run.spark, *(partial(check, run, tables) for check in checks)
        )
    )


def summarize_quality_status(metrics: DataFrame) -> DataFrame:
    """Return each table's latest quality check, total check count and current number of consecutive failures.

    Failures are counted from each table's last non-failing check, which avoids sorting its checks.
    """
    # Wrap the table name in a struct to make the join key null-safe.
    checks = metrics.withColumn("subject", struct("table_name"))
    check_details = struct(
        "quality_id",
        "table_name",
        "check_date",
        "check_name",
        "pass_percentage",
        "status",
    )
    is_not_failed = ~col("status").eqNullSafe("FAIL")
    table_status = checks.groupBy("subject").agg(
        F.max(check_details).alias("latest"),
        F.max(when(is_not_failed, col("quality_id"))).alias("last_sound"),
    )
    in_failure_streak = expr("last_sound IS NULL OR quality_id > last_sound")
    return (
        lookup_join(
            checks.select("subject", "quality_id"),
            table_status,
            ["subject"],
            "inner",
            skewed_like=checks,
        )
        .groupBy("latest")
        .agg(
            count("*").alias("check_count"),
            count_if(in_failure_streak).alias("failing_streak"),
        )
        .select("latest.*", "check_count", "failing_streak")
    )
