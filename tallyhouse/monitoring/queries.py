"""Monitoring queries over source tables. Logs are modified only in a scratch warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.control.run import AS_OF, Run
from tallyhouse.monitoring import arrivals, errors, health, runs
from tallyhouse.quality.preview import WarehousePreview
from tallyhouse.sources.folder import ParquetFolder, Source, resolve_source
from tallyhouse.staging.layer import StagedData
from tallyhouse.tables import (
    AUDIT_LOG,
    ERROR_LOG,
    QUALITY_METRICS,
    RUN_STATISTICS,
    STG_CUSTOMERS,
    STG_ORDERS,
)


def health_check(
    spark: SparkSession, source: Source, run_time: datetime = AS_OF
) -> DataFrame:
    """Report the last run, recent pending errors, failing quality checks and overall health status."""
    return health.check_health(
        Run.scratch(spark, run_time), resolve_source(spark, source)
    ).result


def raise_alerts(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Run the quality, reconciliation and health checks, and add one alert per finding to the error log."""
    run = Run.scratch(spark, run_time)
    tables = ParquetFolder(spark, folder)
    run.warehouse.adopt(tables, ERROR_LOG)
    return health.run_all_checks(run, WarehousePreview(tables, one_pass=True))


def latest_quality_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's latest quality check and current number of consecutive failures."""
    return health.summarize_quality_status(
        resolve_source(spark, source).read(QUALITY_METRICS)
    )


def log_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Import error reports into the error log, truncating oversized fields and marking new errors as PENDING."""
    return errors.import_error_reports(
        Run.scratch(spark), resolve_source(spark, source).read(ERROR_LOG)
    ).drop("created_by")


def summarize_error_signatures(spark: SparkSession, source: Source) -> DataFrame:
    """Group errors by message signature, with numbers masked, to show which recur and remain pending."""
    return errors.signature_summary(resolve_source(spark, source).read(ERROR_LOG))


def close_run_records(spark: SparkSession, folder: str) -> DataFrame:
    """Close dead runs stuck in RUNNING and return the updated run table."""
    run = Run.scratch(spark)
    run.warehouse.adopt(
        ParquetFolder(spark, folder), RUN_STATISTICS, ERROR_LOG, AUDIT_LOG
    )
    return runs.close_dead_runs(run).select(
        "run_id",
        "run_type",
        "run_time",
        "run_status",
        "total_errors",
        "total_duration_minutes",
        "next_run_date",
        "closed",
    )


def audit_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill audit log durations, then aggregate executions, failures, rows and duration per job and day."""
    run = Run.scratch(spark)
    run.warehouse.adopt(ParquetFolder(spark, folder), AUDIT_LOG)
    return runs.summarize_daily_workload(runs.fill_audit_durations(run))


def batch_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and duplicate rows per staging table, batch and source system."""
    return arrivals.count_batch_rows(StagedData.read(resolve_source(spark, source)))


def load_volume_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the days on which a staging table received far fewer or far more rows than usual."""
    return arrivals.detect_volume_anomalies(
        StagedData.read(resolve_source(spark, source))
    )


def late_arriving_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers that are missing or were staged after their orders."""
    staging = resolve_source(spark, source)
    return arrivals.find_late_arriving_customers(
        staging.read(STG_ORDERS), staging.read(STG_CUSTOMERS)
    )
