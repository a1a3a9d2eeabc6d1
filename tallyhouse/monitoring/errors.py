"""Bulk error log operations: import reports, resolve errors and summarize recurring errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    length,
    lit,
    regexp_replace,
    struct,
    substring,
    substring_index,
    trim,
    when,
)

from tallyhouse.control.logs import (
    ERROR_FIELD_LIMITS,
    NEW_ERROR_NOTE,
    append_rows_with_ids,
)
from tallyhouse.control.run import Run, best_effort
from tallyhouse.functions.dates import format_log_time, timestamp
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.merge import update_by_key
from tallyhouse.tables import ERROR_LOG


def to_error_log_entries(reports: DataFrame) -> DataFrame:
    """Truncate fields to the log's length limits, flag truncation in ``was_cut``, and mark new errors as PENDING."""
    is_new = isnull(empty_to_null("status"))
    exceeds_limit = [length(name) > limit for name, limit in ERROR_FIELD_LIMITS.items()]
    note = concat(lit(NEW_ERROR_NOTE), format_log_time("error_timestamp"))
    return reports.withColumns(
        {
            **{
                name: empty_to_null(substring(name, 1, limit))
                for name, limit in ERROR_FIELD_LIMITS.items()
            },
            "status": when(is_new, "PENDING").otherwise(col("status")),
            "notes": when(is_new, note).otherwise(col("notes")),
            "was_cut": greatest(*exceeds_limit, lit(False)),
        }
    )


def import_error_reports(run: Run, reports: DataFrame) -> DataFrame:
    """Append external error reports to the log, preserving their ids, and return the inserted entries.

    Existing ids are skipped, so the import is idempotent. If the write fails, the step is audited as a FAILURE and
    all reports are returned in the error log format instead of raising.
    """
    with best_effort("add reports to the error log"), run.step(
        "log_errors", ERROR_LOG
    ) as step:
        new_reports = reports.join(
            run.warehouse.read(ERROR_LOG), "error_id", "left_anti"
        )
        return step.count(
            append_rows_with_ids(
                run.warehouse, ERROR_LOG, to_error_log_entries(new_reports)
            )
        ).read()
    return to_error_log_entries(reports)


def resolve_errors(run: Run, resolutions: DataFrame) -> DataFrame:
    """Mark errors as RESOLVED at the run's time, given their ``error_id`` and ``notes``.

    Unknown ids are ignored. Returns the full log, with ``changed`` set to true for the resolved rows.
    """
    warehouse = run.warehouse
    with run.step("resolve_errors", ERROR_LOG, "UPDATE") as step, warehouse.lock(
        ERROR_LOG
    ):
        updates = resolutions.groupBy("error_id").agg(
            F.max("notes").alias("notes"),
            lit("RESOLVED").alias("status"),
            timestamp(run.time).alias("error_timestamp"),
        )
        updated_log = update_by_key(
            warehouse.read(ERROR_LOG), updates, ERROR_LOG.key, marker="changed"
        )
        load = warehouse.replace(
            ERROR_LOG, updated_log, measures={"changed": count_if("changed")}
        )
        step.rows = load.measures["changed"]
    return load.read()


def signature_summary(errors: DataFrame) -> DataFrame:
    """Group errors by code and by the first line of their message, with every number masked."""
    first_line = substring_index(coalesce("error_message", lit("")), "\n", 1)
    signature = trim(regexp_replace(first_line, "[0-9]+", "#"))
    return errors.groupBy(
        coalesce("error_code", lit("")).alias("error_code"),
        signature.alias("signature"),
    ).agg(
        count("*").alias("errors"),
        count_if(col("status") == "PENDING").alias("pending"),
        count_distinct("procedure_name").alias("procedures"),
        F.min("error_timestamp").alias("first_seen"),
        F.max("error_timestamp").alias("last_seen"),
        F.max(struct("error_timestamp", "error_id"))["error_id"].alias(
            "latest_error_id"
        ),
    )
