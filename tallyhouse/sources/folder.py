"""Read-only directories of Parquet tables, such as a delivery of source extracts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.table import Table

# Cap the input size of each micro-batch so that a backlog is processed and committed incrementally.
MICRO_BATCH_BYTES = 64 * 2**30
# By default, a file stream ignores files over a week older than the newest one. This effectively disables that limit.
MAX_FILE_AGE = f"{2**62}ms"


class TableSource(Protocol):
    """Interface for reading tables, implemented by Parquet folders and warehouses."""

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""


@dataclass(frozen=True)
class ParquetFolder:
    """A directory that stores each table as ``<name>.parquet``, either a single file or a directory of files."""

    spark: SparkSession
    root: str
    micro_batch_bytes: int = MICRO_BATCH_BYTES

    def path(self, table: Table) -> str:
        """Return the path to the table's Parquet data."""
        return f"{self.root.rstrip('/')}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a stream that processes each existing and new file once."""
        # The file stream source accepts a single file only through a glob pattern.
        glob_pattern = f"{self.root.rstrip('/')}/{{{table.name}.parquet}}"
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxBytesPerTrigger", self.micro_batch_bytes
        )
        return reader.option("maxFileAge", MAX_FILE_AGE).parquet(glob_pattern)


Source = str | TableSource


def resolve_source(spark: SparkSession, source: Source) -> TableSource:
    """Wrap a directory path in a ``ParquetFolder``; return any other source, such as a warehouse, unchanged."""
    return ParquetFolder(spark, source) if isinstance(source, str) else source
