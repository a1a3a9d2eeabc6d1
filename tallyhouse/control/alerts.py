"""Alerts: check findings written to the error log for operators or paging systems to pick up."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from tallyhouse.control.logs import ERROR_FIELD_LIMITS, append_record, append_rows
from tallyhouse.control.run import Run, best_effort
from tallyhouse.functions.dates import timestamp
from tallyhouse.tables import ERROR_LOG

SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


class CheckResult(NamedTuple):
    """The persisted result of a check and the alerts it logged."""

    result: DataFrame
    alerts: DataFrame


def _alert_fields(severity: str) -> dict[str, str]:
    if severity not in SEVERITIES:
        raise ValueError(f"unknown severity: {severity}")
    return {
        "procedure_name": f"ALERT_{severity}",
        "error_code": "ALERT",
        "status": "ACTIVE",
    }


def send_alert(run: Run, severity: str, subject: str, message: str) -> int:
    """Log a single active alert and return its error ID."""
    entry = {
        "error_message": subject[: ERROR_FIELD_LIMITS["error_message"]],
        "notes": message,
    }
    return append_record(
        run.warehouse,
        ERROR_LOG,
        {**_alert_fields(severity), **entry, "error_timestamp": run.time},
    )


def log_alerts(
    run: Run,
    df: DataFrame,
    check_name: str,
    severity: str,
    *,
    subject: Column,
    observed: str,
    message: Column,
) -> DataFrame:
    """Log one active alert per row of ``df``, identified by ``subject``.

    The alerts are returned even if the log cannot be written.
    """
    alerts_df = df.select(
        lit(check_name).alias("check_name"),
        subject.cast("string").alias("subject"),
        lit(severity).alias("severity"),
        col(observed).cast("decimal(38,2)").alias("observed"),
        *(lit(value).alias(name) for name, value in _alert_fields(severity).items()),
        message.alias("message"),
    )
    log_columns = {
        "error_message": concat_ws(": ", "check_name", "subject"),
        "error_timestamp": timestamp(run.time),
        "notes": col("message"),
    }
    with best_effort(f"log the alerts of {check_name}"):
        append_rows(
            run.warehouse, ERROR_LOG, alerts_df.withColumns(log_columns), ["subject"]
        )
    return alerts_df
