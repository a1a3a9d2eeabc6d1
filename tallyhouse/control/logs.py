"""Log table writers. A log table's high-water mark is its maximum ID, so allocating an ID needs no scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tallyhouse.sources.records import Record
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Load, Warehouse

# Maximum error log field lengths in characters, and the note prefix for new errors.
ERROR_FIELD_LIMITS = {
    "procedure_name": 100,
    "error_code": 20,
    "error_message": 1000,
    "error_context": 500,
}
NEW_ERROR_NOTE = "Auto-logged error - "


def append_record(warehouse: Warehouse, table: Table, record: Record) -> int:
    """Append one record with the next ID and return that ID."""
    with warehouse.lock(table):
        entry_id = _last_id(warehouse, table) + 1
        part = warehouse.write_records(
            table, [{**record, table.key[0]: entry_id}], partition=str(entry_id)
        )
        warehouse.publish(table, [part], replacing=(), mark=entry_id)
    return entry_id


def update_record(warehouse: Warehouse, table: Table, record: Record) -> None:
    """Overwrite the log entry that has the same ID as ``record``."""
    entry_id = record[table.key[0]]
    with warehouse.lock(table):
        part = warehouse.write_records(table, [record], partition=str(entry_id))
        if any(
            existing.partition == part.partition
            for existing in warehouse.version(table).parts
        ):
            warehouse.publish(table, [part], replacing=[part.partition])
        else:
            # The table was rewritten since the append, so the entry no longer has its own partition.
            remaining_load = warehouse.write(
                table, warehouse.read(table).filter(col(table.key[0]) != entry_id)
            )
            warehouse.publish(table, [*remaining_load.parts, part], replacing=None)


def append_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, order_by: Sequence[str]
) -> Load:
    """Append a DataFrame to a log table, assigning sequential IDs in ``order_by`` order.

    IDs are assigned in a single task, so use this for table- or batch-level findings, not row-level ones.
    """
    with warehouse.lock(table):
        entry_id = monotonically_increasing_id() + (_last_id(warehouse, table) + 1)
        entries_df = (
            df.repartition(1)
            .sortWithinPartitions(*order_by)
            .withColumn(table.key[0], entry_id)
        )
        return append_rows_with_ids(warehouse, table, entries_df)


def append_rows_with_ids(warehouse: Warehouse, table: Table, df: DataFrame) -> Load:
    """Append rows with preassigned, unused IDs. Missing columns without a default are set to null."""
    provided_columns = {*df.columns, *table.defaults}
    entries_df = df.withColumns(
        {name: lit(None) for name in table.columns if name not in provided_columns}
    )
    with warehouse.lock(table):
        load = warehouse.write(
            table, entries_df, measures={"last_id": F.max(table.key[0])}
        )
        if load.parts:
            last_id = max(load.measures["last_id"], _last_id(warehouse, table))
            warehouse.publish(table, load.parts, replacing=(), mark=last_id)
    return load


def _last_id(warehouse: Warehouse, table: Table) -> int:
    version = warehouse.version(table)
    if version.mark is None and version.parts:
        return warehouse.read(table).agg(F.max(table.key[0])).first()[0] or 0
    return version.mark or 0
