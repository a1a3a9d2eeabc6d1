"""Error log streams: pending error counts over a 24-hour sliding window, and sessionized incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.dates import MINUTE, time_bucket
from tallyhouse.functions.money import UNIT_SUM, unit_sum
from tallyhouse.monitoring.health import ERROR_LOOKBACK
from tallyhouse.operators.history import sessionize_intervals
from tallyhouse.sources.folder import ParquetFolder
from tallyhouse.sources.warehouse import Load, Warehouse
from tallyhouse.streaming.sinks import UpsertTable, follow
from tallyhouse.streaming.tables import ERROR_INCIDENTS, PENDING_ERRORS
from tallyhouse.tables import ERROR_LOG

# Session gap: an incident ends after more than this many seconds without an error.
INCIDENT_GAP = 30 * MINUTE
INCIDENT_GROUP_KEY = ("procedure_name", "error_code")


def _aggregate_intervals(stretches: DataFrame, group_col: ColumnOrName) -> DataFrame:
    agg_exprs = {
        "started": F.min("started"),
        "ended": F.max("ended"),
        "errors": F.sum("errors"),
        "pending": F.sum("pending"),
        "first_error_id": F.min("first_error_id"),
    }
    grouped = stretches.groupBy(*INCIDENT_GROUP_KEY, group_col).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return grouped.select(*INCIDENT_GROUP_KEY, *agg_exprs)


def _merge_error_intervals(stretches: DataFrame) -> DataFrame:
    """Merge intervals with the same procedure and error code that are at most ``INCIDENT_GAP`` apart."""
    sessionized = sessionize_intervals(
        stretches,
        INCIDENT_GROUP_KEY,
        start="started",
        end="ended",
        gap=INCIDENT_GAP,
        name="incident",
    )
    return _aggregate_intervals(sessionized, "incident")


PENDING_COUNTS = UpsertTable(PENDING_ERRORS)
INCIDENTS = UpsertTable(ERROR_INCIDENTS, _merge_error_intervals)


def follow_pending_errors(
    warehouse: Warehouse, feeds: ParquetFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain the health check's pending error count per job, over a window that slides hourly."""
    sliding_window = window(
        "error_timestamp", f"{ERROR_LOOKBACK.total_seconds():.0f} seconds", "1 hour"
    )
    counts = (
        feeds.stream(ERROR_LOG)
        .filter("status = 'PENDING'")
        .fillna("", "procedure_name")
        .groupBy(sliding_window, "procedure_name")
        .agg(
            count("*").alias("pending_errors"),
            unit_sum(col("record_count").cast(UNIT_SUM)).alias("records_hit"),
            F.max("error_timestamp").alias("last_error"),
        )
        .withColumns(
            {"period_start": col("window.start"), "period_end": col("window.end")}
        )
    )
    return PENDING_COUNTS.follow(warehouse, counts.drop("window"), every)


def follow_incidents(
    warehouse: Warehouse, feeds: ParquetFolder, every: str | None = None
) -> StreamingQuery:
    """Sessionize errors into incidents; a late error may extend an incident or merge two.

    Errors with the same key in one ``INCIDENT_GAP``-sized time bucket always belong to the same incident.
    They are pre-aggregated before sorting to limit skew, so a hot key sends its task only two rows per hour.
    """
    errors = feeds.stream(ERROR_LOG)
    error_intervals = errors.fillna("", [*INCIDENT_GROUP_KEY, "status"]).selectExpr(
        *INCIDENT_GROUP_KEY,
        "error_timestamp AS started",
        "error_timestamp AS ended",
        "1 AS errors",
        "int(status = 'PENDING') AS pending",
        "error_id AS first_error_id",
    )

    def upsert_batch(batch_df: DataFrame, micro_batch_id: int) -> Load:
        return INCIDENTS.upsert(
            warehouse,
            _merge_error_intervals(
                _aggregate_intervals(batch_df, time_bucket("started", INCIDENT_GAP))
            ),
            micro_batch_id,
        )

    return follow(warehouse, error_intervals, ERROR_INCIDENTS, upsert_batch, every)
