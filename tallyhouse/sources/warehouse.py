"""Versioned Parquet tables with a write-then-publish commit protocol.

Each load writes to a new directory, then publishes a numbered manifest listing the table's directories. A failed
or interrupted load therefore leaves the table unchanged, and a job can read the table it is overwriting:

    <root>/<table>/data/<load>/...
    <root>/<table>/versions/0000000007.json

Rejected rows are published in the same manifest, so a table and its quarantine are always consistent.
Files are never overwritten or deleted. Only one application may write to a warehouse at a time.
"""

from __future__ import annotations

import io
import json
import math
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, monotonically_increasing_id
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import split_by_bloom_filter
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.folder import ParquetFolder
from tallyhouse.sources.records import Record, to_arrow
from tallyhouse.sources.table import REJECTED, UNPARTITIONED, Table

# An append-only table is compacted once it exceeds this many parts.
MAX_PARTS = 256
# A monthly partition that only receives appends is rewritten once it exceeds this many parts.
MAX_PARTS_PER_PARTITION = 48
# Row counts for up to this many partitions are collected during the write. More partitions require a second job.
TALLIED_PARTITIONS = 2048
# Superseded files remain until manually deleted, so favor smaller files over Spark's faster default codec.
COMPRESSION = "zstd"

# Replaces the root path in manifests, so a warehouse can be moved or accessed through a different path.
_ROOT_PLACEHOLDER = "<root>/"


class TablePart(NamedTuple):
    """One data directory of a table. ``rows`` is None for external files; ``last_key`` is its max identity value."""

    path: str
    partition: str
    rows: int | None
    last_key: int = 0

    def is_in(self, partitions: Collection[str] | None) -> bool:
        """Return whether this part's partition or its top-level partition is in ``partitions``. None matches all."""
        return (
            partitions is None
            or self.partition in partitions
            or self.partition.split(".")[0] in partitions
        )


class TableVersion(NamedTuple):
    """A published table snapshot. ``mark`` is the high-water mark: the last batch, month or micro-batch loaded.

    ``last_key`` is the highest identity value the table has ever held, tracked so that keys are never reused.
    """

    number: int = 0
    mark: int | None = None
    parts: tuple[TablePart, ...] = ()
    last_key: int = 0


@dataclass(frozen=True)
class Load:
    """The result of a table write: the parts written and the metrics observed."""

    spark: SparkSession
    schema: StructType
    parts: tuple[TablePart, ...]
    measures: Mapping[str, object]

    @property
    def accepted(self) -> int:
        """Number of rows accepted for the table."""
        return sum(part.rows for part in self.parts) - self.rejected

    @property
    def rejected(self) -> int:
        """Number of rows routed to the quarantine."""
        return sum(part.rows for part in self.parts if part.is_in([REJECTED]))

    def read(self) -> DataFrame:
        """Read the written rows, including columns outside the table's declared schema."""
        return _read_parts(self.spark, self.schema, self.parts)


def _read_parts(
    spark: SparkSession, schema: StructType | str, parts: Sequence[TablePart]
) -> DataFrame:
    df = spark.read.schema(schema).parquet(*(part.path for part in parts))
    # limit(0) tells the optimizer that the table is empty, so it can eliminate joins against it.
    return df if parts else df.limit(0)


def _merged_ddl(table: Table) -> str:
    types = table.types | (table.quarantine.types if table.quarantine else {})
    return ", ".join(map(" ".join, types.items()))


def cluster_by_partition(rows: DataFrame, partition: Column) -> DataFrame:
    """Rebalance rows by output partition, so that each task does not write a small file for every month."""
    return rows.withColumn("part", partition).hint("rebalance", "part")


def _rebase_paths(
    parts: Iterable[TablePart], old: str, new: str
) -> tuple[TablePart, ...]:
    return tuple(
        (
            part._replace(path=new + part.path.removeprefix(old))
            if part.path.startswith(old)
            else part
        )
        for part in parts
    )


class Warehouse:
    """Versioned tables stored under ``root``. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._locks: dict[str, AbstractContextManager] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's scratch storage."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def lock(self, table: Table) -> AbstractContextManager:
        """Return the lock that blocks other threads in this application from publishing the table."""
        return self._locks.setdefault(table.name, threading.RLock())

    def version(self, table: Table) -> TableVersion:
        """Return the latest published version of the table."""
        # Version numbers are contiguous, so exponential search finds the latest without listing every manifest.
        latest, step = 0, 1
        while step:
            if self._files.exists(self._version_path(table, latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest == 0:
            return TableVersion()
        manifest = json.loads(self._files.read(self._version_path(table, latest)))
        parts = _rebase_paths(
            (TablePart(*part) for part in manifest["parts"]),
            _ROOT_PLACEHOLDER,
            f"{self.root}/",
        )
        return TableVersion(
            latest, manifest["mark"], parts, manifest.get("last_key", 0)
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table has a published version."""
        return self.version(table).number > 0

    def mark(self, table: Table) -> int | None:
        """Return the table's high-water mark. It is published atomically with the data, so it is never ahead of it."""
        return self.version(table).mark

    def has_reached(self, table: Table, mark: int) -> bool:
        """Return whether the table's high-water mark is at least ``mark``."""
        current_mark = self.mark(table)
        return current_mark is not None and current_mark >= mark

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table or of the given partitions. Later loads do not affect the result."""
        return _read_parts(
            self.spark,
            table.ddl,
            [part for part in self._accepted_parts(table) if part.is_in(partitions)],
        )

    def rejects(self, table: Table, *extra_cols: str) -> DataFrame:
        """Read the table's quarantined rows with their rejection reason and any ``extra_cols``."""
        return self.read_with_rejects(table, [REJECTED]).select(
            *table.quarantine.columns, *extra_cols
        )

    def read_with_rejects(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read accepted and quarantined rows together. Only quarantined rows have a non-null ``reason``."""
        parts = [part for part in self.version(table).parts if part.is_in(partitions)]
        return _read_parts(self.spark, _merged_ddl(table), parts)

    def read_if_exists(self, table: Table) -> DataFrame | None:
        """Read the table, or return None if it has never been published."""
        return self.read(table) if self.exists(table) else None

    def count(self, table: Table) -> int:
        """Return the row count from the manifest, falling back to a scan if any part's count is unknown."""
        counts = [part.rows for part in self._accepted_parts(table)]
        return self.read(table).count() if None in counts else sum(counts)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        partitions: Collection[str] | None = None,
        mark: int | None = None,
        measures: Mapping[str, Column] | None = None,
        is_gathered: bool = False,
    ) -> Load:
        """Overwrite the whole table, or only the given partitions, with ``rows``.

        Rows that belong to other partitions are appended to them. Use ``REJECTED`` to target the quarantine.
        """
        load = self.write(table, rows, measures=measures, is_gathered=is_gathered)
        self.publish(table, load.parts, replacing=partitions, mark=mark)
        return load

    def append(
        self,
        table: Table,
        rows: DataFrame,
        *,
        mark: int | None = None,
        is_gathered: bool = False,
    ) -> Load:
        """Append ``rows`` to the table."""
        return self.replace(
            table, rows, partitions=(), mark=mark, is_gathered=is_gathered
        )

    def adopt(self, folder: ParquetFolder, *tables: Table) -> None:
        """Create the tables as shallow clones of those in ``folder``. Data files are shared and never modified."""
        for table in tables:
            if self.exists(table):
                raise FileExistsError(f"{table.name} already exists in {self.root}")
            self.publish(
                table,
                [TablePart(folder.path(table), UNPARTITIONED, None)],
                replacing=None,
            )

    def write(
        self,
        table: Table,
        rows: DataFrame,
        *,
        partition: Column | None = None,
        measures: Mapping[str, Column] | None = None,
        is_gathered: bool = False,
    ) -> Load:
        """Write ``rows`` to a new directory without publishing them.

        A single pass writes all partitions and rejects, counts the rows and computes the aggregates in ``measures``.
        ``partition`` overrides the table's partition expression. Set ``is_gathered`` to skip the shuffle when rows
        are already clustered by month, as they are when read from storage.
        """
        path, rows, measures = (
            self._new_path(table),
            table.conform(rows),
            measures or {},
        )
        partition = table.partition(rows) if partition is None else partition
        df, stats_exprs = rows, {"_rows": F.count("*")}
        if partition is not None:
            df = rows.withColumn("part", partition)
            # The sketch is exact as long as it has capacity for every distinct partition name.
            stats_exprs["_sizes"] = F.expr(
                f"approx_top_k(part, {TALLIED_PARTITIONS}, {4 * TALLIED_PARTITIONS})"
            )
        if table.sections == "month" and not is_gathered:
            df = cluster_by_partition(rows, partition)
        if table.identity:
            generated_key = monotonically_increasing_id() + (
                self.version(table).last_key + 1
            )
            df = df.withColumn(table.identity, coalesce(table.identity, generated_key))
            stats_exprs["_last_key"] = F.max(table.identity)
        observation = Observation()
        observed_df = df.observe(
            observation,
            *(expr.alias(name) for name, expr in {**stats_exprs, **measures}.items()),
        )
        observed_df.write.parquet(
            path,
            partitionBy=None if partition is None else "part",
            compression=COMPRESSION,
        )
        metrics = observation.get
        parts = (
            [TablePart(path, UNPARTITIONED, metrics["_rows"])]
            if partition is None
            else self._written_parts(path, metrics)
        )
        non_empty_parts = tuple(
            part._replace(last_key=metrics.get("_last_key", 0))
            for part in parts
            if part.rows
        )
        return Load(
            self.spark,
            rows.schema,
            non_empty_parts,
            {name: metrics[name] for name in measures},
        )

    def write_records(
        self, table: Table, records: Sequence[Record], partition: str = UNPARTITIONED
    ) -> TablePart:
        """Write a few log records without publishing them. Runs no Spark job, so it works even when jobs fail."""
        buffer = io.BytesIO()
        pq.write_table(to_arrow(table.ddl, records), buffer)
        path = f"{self._new_path(table)}.parquet"
        self._files.create(path, buffer.getvalue())
        return TablePart(path, partition, len(records))

    def publish(
        self,
        table: Table,
        parts: Sequence[TablePart],
        *,
        replacing: Collection[str] | None,
        mark: int | None = None,
    ) -> None:
        """Commit a new table version in which ``parts`` replace the partitions in ``replacing`` (None for all)."""
        with self.lock(table):
            current = self.version(table)
            retained_parts = [
                part for part in current.parts if not part.is_in(replacing)
            ]
            manifest_parts = _rebase_paths(
                [*retained_parts, *parts], f"{self.root}/", _ROOT_PLACEHOLDER
            )
            last_key = max(item.last_key for item in (current, *parts))
            manifest = {
                "mark": current.mark if mark is None else mark,
                "parts": manifest_parts,
                "last_key": last_key,
            }
            self._files.publish(
                self._version_path(table, current.number + 1),
                json.dumps(manifest).encode(),
            )

    def revise(
        self,
        table: Table,
        stale: Collection[str],
        changed_keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        new_parts: Sequence[TablePart] = (),
        mark: int | None = None,
    ) -> None:
        """Rewrite the ``stale`` partitions with ``transform`` and publish the result together with ``new_parts``.

        ``transform`` may only update or delete rows whose identity is in ``changed_keys_df``. A Bloom filter lets
        nearly all other rows bypass it and be copied without a shuffle.
        """
        part_counts = Counter(part.partition for part in self.version(table).parts)
        fragmented = {
            name
            for name, part_count in part_counts.items()
            if part_count > MAX_PARTS_PER_PARTITION
        }
        stale, rewritten_parts = {*stale, *fragmented}, ()
        if stale:
            candidate_df, unchanged_df = split_by_bloom_filter(
                self.read_with_rejects(table, stale - fragmented),
                changed_keys_df,
                [table.identity],
            )
            updated_df = transform(
                candidate_df.unionByName(self.read_with_rejects(table, fragmented))
            )
            df = (
                cluster_by_partition(updated_df, table.partition(updated_df))
                .select(unchanged_df.columns)
                .unionByName(unchanged_df)
            )
            rewritten_parts = self.write(table, df, is_gathered=True).parts
        self.publish(table, [*new_parts, *rewritten_parts], replacing=stale, mark=mark)

    def compact(self, table: Table, max_parts: int = MAX_PARTS) -> None:
        """If the table exceeds ``max_parts`` parts, keep the largest ``max_parts // 2`` and merge the rest."""
        with self.lock(table):
            parts = sorted(
                self.version(table).parts,
                key=lambda part: part.rows or math.inf,
                reverse=True,
            )
            if len(parts) > max_parts:
                large_parts = parts[: max_parts // 2]
                small_parts = parts[max_parts // 2 :]
                df = _read_parts(self.spark, _merged_ddl(table), small_parts)
                self.publish(
                    table,
                    [*large_parts, *self.write(table, df.hint("rebalance")).parts],
                    replacing=None,
                )

    def unused_paths(self, table: Table) -> list[str]:
        """List unreferenced paths from superseded or incomplete loads. Delete them only while no job is running."""
        referenced_paths = {part.path for part in self.version(table).parts}
        candidates = []
        for load_path in self._files.children(f"{self.root}/{table.name}/data"):
            if any(path.startswith(f"{load_path}/") for path in referenced_paths):
                candidates += [
                    path
                    for path in self._files.children(load_path)
                    if path.startswith(f"{load_path}/part=")
                ]
            else:
                candidates.append(load_path)
        return [path for path in candidates if path not in referenced_paths]

    def _accepted_parts(self, table: Table) -> list[TablePart]:
        return [
            part for part in self.version(table).parts if not part.is_in([REJECTED])
        ]

    def _written_parts(
        self, path: str, metrics: Mapping[str, object]
    ) -> list[TablePart]:
        """Return the parts of a partitioned write, using Parquet footers if the observed row counts are incomplete."""
        counts = dict(metrics["_sizes"])
        if sum(counts.values()) != metrics["_rows"]:
            counts = dict(
                self.spark.read.schema("part string")
                .parquet(path)
                .groupBy("part")
                .count()
                .collect()
            )
        return [
            TablePart(f"{path}/part={name}", name, row_count)
            for name, row_count in sorted(counts.items())
        ]

    def _version_path(self, table: Table, version_number: int) -> str:
        return f"{self.root}/{table.name}/versions/{version_number:010d}.json"

    def _new_path(self, table: Table) -> str:
        return f"{self.root}/{table.name}/data/{uuid.uuid4().hex}"
