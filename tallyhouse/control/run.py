"""The run context shared by jobs (warehouse, run time and batch ID), with audit and error logging."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallyhouse.control.logs import (
    ERROR_FIELD_LIMITS,
    NEW_ERROR_NOTE,
    append_record,
    update_record,
)
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Load, Warehouse
from tallyhouse.tables import AUDIT_LOG, ERROR_LOG, RUN_STATISTICS

logger = logging.getLogger(__name__)

# Built-in queries run at AS_OF by default; those that demonstrate two successive loads run the first
# at FIRST_LOAD. No query reads the system clock, so results are reproducible.
AS_OF = datetime(2025, 3, 1, 2)
FIRST_LOAD = datetime(2025, 1, 1)

NIGHTLY_START = time(2)

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
WARNING = "WARNING"
PARTIAL = "PARTIAL"
FAILURE = "FAILURE"

FULL = "FULL"
INCREMENTAL = "INCREMENTAL"
BACKFILL = "BACKFILL"
MAIN_RUN_TYPES = (FULL, INCREMENTAL, BACKFILL)


def now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def make_batch_id(run_time: datetime) -> int:
    """Return the default batch ID: the run time as a yyyymmddhhmmss integer."""
    return int(run_time.strftime("%Y%m%d%H%M%S"))


@contextmanager
def best_effort(task: str) -> Iterator[None]:
    """Suppress exceptions from bookkeeping that must not fail the job, and write them to the application log."""
    try:
        yield
    except Exception:
        logger.exception("could not %s", task)


@dataclass
class StepResult:
    """Row counts and status of one table load. ``found`` counts rows already loaded by an earlier attempt."""

    table: Table
    rows: int = 0
    rejected: int = 0
    found: int = 0
    status: str = SUCCESS

    def count(self, load: Load) -> Load:
        """Add the load's accepted and rejected row counts to the step totals and return the load."""
        self.rows += load.accepted
        self.rejected += load.rejected
        return load


class Run:
    """One execution against a warehouse. Results depend only on ``run_time``; logs use wall-clock time."""

    def __init__(
        self,
        warehouse: Warehouse,
        run_time: datetime | None = None,
        batch_id: int | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.time = run_time or now()
        self.batch_id = make_batch_id(self.time) if batch_id is None else batch_id
        self.steps: dict[Table, StepResult] = {}
        self.errors: list[BaseException] = []

    @classmethod
    def scratch(cls, spark: SparkSession, run_time: datetime = AS_OF) -> Run:
        """Create a run against a new, empty warehouse in the session's scratch space."""
        return cls(Warehouse.scratch(spark), run_time)

    @property
    def spark(self) -> SparkSession:
        """The warehouse's Spark session."""
        return self.warehouse.spark

    @property
    def day(self) -> date:
        """The run date."""
        return self.time.date()

    def settled_batch(self, table: Table) -> int | None:
        """Return the last batch whose customers and products need no reprocessing, or None for a new table.

        This is never the current batch, which may have gained a source since an earlier attempt applied it.
        """
        high_water_mark = self.warehouse.mark(table)
        return (
            high_water_mark - 1 if high_water_mark == self.batch_id else high_water_mark
        )

    def is_overtaken(self, table: Table) -> bool:
        """Return whether the table has already loaded a later batch than this run's."""
        return self.warehouse.has_reached(table, self.batch_id + 1)

    def log_error(
        self,
        job: str,
        error: BaseException,
        context: str | None = None,
        record_count: int | None = None,
    ) -> None:
        """Write an exception to the error log as PENDING, at most once. Logging failures never propagate."""
        if any(error is logged for logged in self.errors):
            return
        self.errors.append(error)
        with best_effort(f"write the failure of {job} to the error log"):
            condition = (
                error.getCondition() if isinstance(error, PySparkException) else None
            )
            fields = {
                "procedure_name": job,
                "error_code": condition or type(error).__name__,
                "error_message": str(error),
                "error_context": context or f"batch {self.batch_id}",
            }
            logged_at = now()
            entry = {
                **{
                    name: fields[name][:limit] or None
                    for name, limit in ERROR_FIELD_LIMITS.items()
                },
                "record_count": record_count,
                "error_timestamp": logged_at,
                "status": "PENDING",
                "notes": NEW_ERROR_NOTE
                + logged_at.strftime("%d-%b-%Y %H:%M:%S").upper(),
                "created_by": self._user(),
            }
            append_record(self.warehouse, ERROR_LOG, entry)

    @contextmanager
    def logging_errors(self, job: str, context: str | None = None) -> Iterator[None]:
        """Log and re-raise any exception from the wrapped block."""
        try:
            yield
        except Exception as error:
            self.log_error(job, error, context)
            raise

    @contextmanager
    def step(
        self, job: str, table: Table, action: str = "INSERT"
    ) -> Iterator[StepResult]:
        """Track a table load: log any failure and write its row count, timing and status to the audit log."""
        step = self.steps[table] = StepResult(table)
        start_time = now()
        try:
            with self.logging_errors(
                job, f"batch {self.batch_id}, target {table.label}"
            ):
                yield step
        except BaseException:
            step.status = FAILURE
            raise
        finally:
            end_time = now()
            entry = {
                "procedure_name": job,
                "action": action,
                "table_name": table.label,
                "records_affected": step.rows,
                "execution_start": start_time,
                "execution_end": end_time,
                "duration_seconds": int((end_time - start_time).total_seconds()),
                "status": step.status,
                "created_by": self._user(),
            }
            with best_effort(f"audit {job}"):
                append_record(self.warehouse, AUDIT_LOG, entry)
            logger.info(
                "%s: %s, %d rows in %s",
                job,
                step.status,
                step.rows,
                end_time - start_time,
            )

    @contextmanager
    def recorded(self, run_type: str) -> Iterator[dict[str, object]]:
        """Insert a RUNNING record into the run statistics table and finalize it on exit.

        The caller sets its counts, and any status other than SUCCESS, on the yielded record.
        """
        record = {
            "run_date": self.day,
            "run_time": self.time,
            "run_type": run_type,
            "batch_id": self.batch_id,
            "run_status": RUNNING,
        }
        start_time = now()
        initial_error_count = len(self.errors)
        record["run_id"] = append_record(self.warehouse, RUN_STATISTICS, record)
        final_status = FAILURE
        try:
            with self.logging_errors(f"{run_type.lower()}_run"):
                yield record
            final_status = SUCCESS
        finally:
            minutes = Decimal((now() - start_time).total_seconds()) / 60
            record["total_duration_minutes"] = minutes.quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            record["total_errors"] = len(self.errors) - initial_error_count
            if record["run_status"] == RUNNING:
                record["run_status"] = final_status
            if run_type in MAIN_RUN_TYPES:
                record["next_run_date"] = datetime.combine(
                    self.day + timedelta(days=1), NIGHTLY_START
                )
            update_record(self.warehouse, RUN_STATISTICS, record)

    def _user(self) -> str:
        return self.spark.sparkContext.sparkUser()
