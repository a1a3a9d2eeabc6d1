"""Create and restore verified, timestamped backups of the reporting tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from tallyhouse.control.run import Run, make_batch_id
from tallyhouse.operators.combine import combine_summaries, union_by_name
from tallyhouse.reporting.summaries import refresh_daily_sales, size_and_total
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.records import from_records
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Load, Warehouse
from tallyhouse.tables import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES

# Tables to back up, each mapped to the column summed as a control total for manual reconciliation.
CONTROL_TOTALS = {
    FACT_SALES: "total_amount",
    DIM_CUSTOMER: None,
    DIM_PRODUCT: "unit_price",
}

_REPORT_SCHEMA = """table_name string, backup_name string, source_rows bigint, backup_rows bigint,
    control_total decimal(38,2), verified boolean"""


class BackupMismatchError(RuntimeError):
    """Raised when a copy's row count or checksum does not match its source table."""


def get_backup_table(table: Table, backup_time: datetime) -> Table:
    """Return the table that holds the backup of ``table`` taken at ``backup_time``."""
    return table.variant(
        f"{table.name}_bak_{make_batch_id(backup_time)}", sections=None
    )


def table_checksum(table: Table) -> Column:
    """Return an order-independent checksum aggregate, so tables can be compared without a shuffle."""
    # The hash skips nulls, so without null flags a value could shift into an adjacent null column undetected.
    hash_inputs = [expr for name in table.columns for expr in (isnull(name), name)]
    return F.sum(xxhash64(*hash_inputs).cast("decimal(38,0)"))


def back_up_reporting(run: Run) -> DataFrame:
    """Back up the fact table and both dimensions under the run's timestamp, and return one report row per backup.

    A backup is published only after it has been read back and verified. Existing backups are never overwritten. The
    fact table is saved with its quarantined rows and its batch watermark, from which a later load resumes.
    """
    with run.logging_errors("backup_reporting_tables"):
        for table in CONTROL_TOTALS:
            if run.warehouse.exists(backup := get_backup_table(table, run.time)):
                raise FileExistsError(f"the backup {backup.name} exists already")
    reports = run_in_parallel(
        run.spark, *(partial(_back_up_table, run, table) for table in CONTROL_TOTALS)
    )
    return union_by_name(reports)


def restore_reporting(run: Run, backup_time: datetime) -> None:
    """Restore the fact table and both dimensions from the backup at ``backup_time``, then refresh daily sales.

    Nothing changes unless all three backups exist and are verified. The next load reapplies the rolled-back batches.
    """
    warehouse = run.warehouse
    backups = {table: get_backup_table(table, backup_time) for table in CONTROL_TOTALS}
    with run.logging_errors("restore_reporting_tables"):
        if missing := [
            backup.name for backup in backups.values() if not warehouse.exists(backup)
        ]:
            raise FileNotFoundError(f"the backup lacks {', '.join(missing)}")
        loads = run_in_parallel(
            run.spark,
            *(
                partial(_copy_and_verify, warehouse, backup, table)
                for table, backup in backups.items()
            ),
        )
    # Restore the fact table first so that it never references missing dimension rows.
    for (table, backup), load in zip(backups.items(), loads):
        with run.step("restore_reporting_tables", table) as step:
            warehouse.publish(
                table,
                step.count(load).parts,
                replacing=None,
                mark=warehouse.mark(backup),
            )
    refresh_daily_sales(run)


def _copy_and_verify(warehouse: Warehouse, source: Table, target: Table) -> Load:
    """Copy ``source`` to ``target`` without publishing, then read it back to verify the row count and checksum."""
    source_df = warehouse.read_with_rejects(source)
    load = warehouse.write(
        target,
        source_df,
        measures={"fingerprint": table_checksum(source)},
        is_gathered=True,
    )
    actual = load.read().agg(count("*") - load.rejected, table_checksum(source)).first()
    if tuple(actual) != (warehouse.count(source), load.measures["fingerprint"]):
        raise BackupMismatchError(f"{target.name} differs from {source.name}")
    return load


def _back_up_table(run: Run, table: Table) -> DataFrame:
    """Back up and verify one table. Backup totals are computed lazily, when the returned report is evaluated."""
    warehouse = run.warehouse
    backup = get_backup_table(table, run.time)
    control_column = CONTROL_TOTALS[table]
    with run.step("backup_reporting_tables", backup) as step:
        load = step.count(_copy_and_verify(warehouse, table, backup))
        warehouse.publish(
            backup, load.parts, replacing=None, mark=warehouse.mark(table)
        )
    report_row = {
        "table_name": table.name,
        "backup_name": backup.name,
        "source_rows": warehouse.count(table),
        "verified": True,
    }
    totals = size_and_total(warehouse.read(backup), control_column).toDF(
        "backup_rows", "control_total"
    )
    return combine_summaries(
        from_records(run.spark, _REPORT_SCHEMA, [report_row]), totals
    )
