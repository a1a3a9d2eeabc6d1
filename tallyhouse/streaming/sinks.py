"""Exactly-once warehouse sinks that avoid rewriting a large table for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.control.run import Run
from tallyhouse.operators.ranking import latest
from tallyhouse.session import STATE_STORE_SETTINGS
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Load, Warehouse
from tallyhouse.tables import AUDIT_LOG

# Compact a table once its change rows reach this fraction of its base rows, or its part count exceeds the threshold.
COMPACTION_RATIO = 0.25
COMPACTION_PART_THRESHOLD = 24


def follow(
    warehouse: Warehouse,
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], Load],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch of ``stream_df`` and its ID.

    ``process_batch`` must publish ``table`` last, with the micro-batch ID as its ``mark``, so that a micro-batch
    replayed after a restart is detected and skipped. ``every`` is the trigger interval, such as "1 minute".
    If it is omitted, the query processes all available files and stops.

    Defaults to the disk-backed state store unless the session has configured one.
    """

    def process_batch_once(batch_df: DataFrame, number: int) -> None:
        if warehouse.has_reached(table, number):
            # A replayed micro-batch must still be evaluated so that its rows update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with Run(warehouse).step(f"follow_{table.name}", table) as step:
            step.count(process_batch(batch_df, number))
            warehouse.compact(table)
            warehouse.compact(AUDIT_LOG)

    conf = warehouse.spark.conf
    for name, value in STATE_STORE_SETTINGS.items():
        conf.set(name, conf.get(name, value))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/{table.name}/checkpoint"
    ).start()


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table for streaming upserts, with one row per key.

    Rewriting a large table for each micro-batch would cost more than processing the micro-batch. Instead, an
    upsert appends its changes, ``read`` merges them, and the table is compacted only once enough have accumulated.
    ``combine`` merges rows with the same key and must be associative; by default the latest row is kept.
    If ``is_sorted`` is set, rows are written in key order so that lookups can skip most of the data.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame] | None = None
    fold_share: float = COMPACTION_RATIO
    is_sorted: bool = False

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current row for each key."""
        df = warehouse.read(self.table)
        if len(warehouse.version(self.table).parts) > 1:
            df = (
                self.combine(df)
                if self.combine
                else latest(df, self.table.key, ["micro_batch"])
            )
        return df.select([name for name in self.table.columns if name != "micro_batch"])

    def upsert(self, warehouse: Warehouse, changes: DataFrame, number: int) -> Load:
        """Write and publish the changes of micro-batch ``number``, which must have one row per key."""
        load = self.write(warehouse, changes, number)
        self.publish(warehouse, load, number)
        return load

    def write(self, warehouse: Warehouse, changes: DataFrame, number: int) -> Load:
        """Write the changes without making them visible to readers (the first phase of ``upsert``)."""
        df = changes.withColumn("micro_batch", lit(number))
        return warehouse.write(
            self.table, df.orderBy(*self.table.key) if self.is_sorted else df
        )

    def publish(self, warehouse: Warehouse, load: Load, number: int) -> None:
        """Commit the written changes unless an interrupted attempt already did (the second phase of ``upsert``)."""
        if warehouse.has_reached(self.table, number):
            return
        warehouse.publish(self.table, load.parts, replacing=(), mark=number)
        row_counts = [part.rows for part in warehouse.version(self.table).parts]
        if len(row_counts) > COMPACTION_PART_THRESHOLD or (
            len(row_counts) > 1
            and sum(row_counts[1:]) >= self.fold_share * row_counts[0]
        ):
            warehouse.publish(
                self.table,
                self.write(warehouse, self.read(warehouse), number).parts,
                replacing=None,
            )

    def follow(
        self, warehouse: Warehouse, aggregates: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts the updated rows of a streaming aggregation in each micro-batch."""
        return follow(
            warehouse, aggregates, self.table, partial(self.upsert, warehouse), every
        )
