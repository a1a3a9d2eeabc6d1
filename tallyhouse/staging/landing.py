"""Ingest source extracts from delimited files into landing tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, length, lit, when

from tallyhouse.control.run import Run
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.delimited import read_delimited
from tallyhouse.sources.records import Record, from_records
from tallyhouse.sources.table import Table
from tallyhouse.tables import EXTRACT_TABLES

_REPORT_SCHEMA = """source_table string, records_read bigint, accepted bigint, quarantined bigint, null_values bigint,
    text_chars bigint"""


def to_landing_table(table: Table) -> Table:
    """Return the extract's landing table definition, which adds a quarantine for malformed records."""
    quarantine_ddl = (
        "source_table string, source_file string, record_text string, reason string"
    )
    return table.variant(
        table.name, quarantine=Table(f"{table.name}_malformed", quarantine_ddl)
    )


def land_extracts(run: Run, input_dir: str) -> DataFrame:
    """Load the five extracts from ``<input_dir>/<name>.csv`` into typed warehouse tables.

    Returns control totals for reconciliation with the source: record, null value and text character counts.
    The warehouse can then be used as the source for the staging loads.
    """
    jobs = [
        partial(land_extract, run, f"{input_dir.rstrip('/')}/{table.name}.csv", table)
        for table in EXTRACT_TABLES
    ]
    return from_records(run.spark, _REPORT_SCHEMA, run_in_parallel(run.spark, *jobs))


def land_extract(run: Run, path: str, table: Table) -> Record:
    """Overwrite one landing table from a CSV file or directory, quarantining malformed records."""
    with run.step("ingest_source_files", table) as step:
        is_valid = isnull("record_text")
        quarantine_cols = {
            "source_table": lit(table.name),
            "source_file": when(~is_valid, col("_metadata.file_path")),
            "reason": when(~is_valid, "MALFORMED"),
        }
        null_count = sum(isnull(name).cast("bigint") for name in table.columns)
        char_count = length(concat_ws("", *table.text_columns))
        load = run.warehouse.replace(
            to_landing_table(table),
            read_delimited(run.spark, path, table).withColumns(quarantine_cols),
            measures={
                "null_values": F.sum(when(is_valid, null_count)),
                "text_chars": F.sum(when(is_valid, char_count)),
            },
        )
        step.count(load)
    return {
        "source_table": table.name,
        "records_read": load.accepted + load.rejected,
        "accepted": load.accepted,
        "quarantined": load.rejected,
        **{name: total or 0 for name, total in load.measures.items()},
    }
