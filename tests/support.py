"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallyhouse.sources.records import from_records, to_arrow
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import EXTRACT_TABLES, LOG_TABLES, STAGING

INPUT_TABLES = (*EXTRACT_TABLES, *STAGING, *LOG_TABLES)

# Lower the thresholds so Spark plans a few thousand rows as it would a terabyte-scale dataset.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


class InMemoryTables:
    """In-memory input tables. Tables missing from ``contents`` are read as empty."""

    def __init__(
        self, spark: SparkSession, contents: Mapping[Table, Iterable[Mapping]]
    ) -> None:
        self.spark, self.contents = spark, contents

    def read(self, table: Table) -> DataFrame:
        return make_df(self.spark, table, self.contents.get(table, []))


def cast_records(table: Table, records: Iterable[Mapping]) -> list[dict]:
    """Cast numbers and strings to the decimal, date and timestamp types in the table schema."""
    parsers = {
        "decimal": Decimal,
        "date": date.fromisoformat,
        "timestamp_ntz": datetime.fromisoformat,
    }
    column_parsers = {
        name: parsers.get(dtype.split("(")[0]) for name, dtype in table.types.items()
    }

    def parse(name: str, value: object) -> object:
        return (
            column_parsers[name](str(value))
            if column_parsers[name] and value is not None
            else value
        )

    return [
        {name: parse(name, value) for name, value in record.items()}
        for record in records
    ]


def make_df(
    spark: SparkSession, table: Table | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using a table definition or DDL string as the schema."""
    table = Table("made_up", table) if isinstance(table, str) else table
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return from_records(spark, table.ddl, cast_records(table, records))


def evaluate(
    spark: SparkSession, ddl: str, expression: Column, inputs: Iterable[Sequence]
) -> list:
    """Evaluate a column expression for each input tuple."""
    return (
        make_df(spark, ddl, inputs).select(expression).toArrow().column(0).to_pylist()
    )


def write_file(path: Path, table: Table, records: Iterable[Mapping]) -> None:
    """Write a Parquet file atomically so a running stream never sees a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(to_arrow(table.ddl, cast_records(table, records)), temp_path)
    temp_path.rename(path)


def write_folder(folder: Path, contents: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write all input tables to ``folder`` and return its path. Tables missing from ``contents`` are empty."""
    for table in INPUT_TABLES:
        write_file(folder / f"{table.name}.parquet", table, contents.get(table, []))
    return str(folder)


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    records = (rows.select(*columns) if columns else rows).toArrow().to_pylist()
    return sorted(
        (tuple(record.values()) for record in records),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared to ten significant digits."""
    names = sorted(expected.column_names)
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }

    def count_rows(table: pa.Table) -> Counter:
        rows = zip(*(table[name].to_pylist() for name in names))
        return Counter(
            tuple(
                f"{cell + 0.0:.9e}" if isinstance(cell, float) else cell for cell in row
            )
            for row in rows
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{names}\nunexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return the final adaptive query execution (AQE) plan."""
    rows.collect()
    return get_physical_plan(rows).split("== Initial Plan ==")[0]


def get_largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    rows_per_task = Counter(
        rows.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with input and shuffle metrics for jobs run in the block."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    for stage in map(
        store.lastStageAttempt,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    ):
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )
        metrics.update(rows_shuffled=stage.shuffleWriteRecords())
        tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks() + 1)
        records_read = [
            tasks.apply(i).taskMetrics().get().shuffleReadMetrics().recordsRead()
            for i in range(tasks.size())
        ]
        metrics |= Counter(most_rows_in_a_task=max(records_read, default=0))


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each SQL execution in the block."""
    bus = spark.sparkContext._jsc.sc().listenerBus()
    store = spark._jsparkSession.sharedState().statusStore()

    def get_next_execution_id() -> int:
        bus.waitUntilEmpty()
        return (
            store.executionsList().last().executionId() + 1
            if store.executionsCount()
            else 0
        )

    plans, first_id = [], get_next_execution_id()
    yield plans
    plans += [
        store.execution(i).get().physicalPlanDescription()
        for i in range(first_id, get_next_execution_id())
    ]


class SimulatedCrash(BaseException):
    """Simulates an application crash. Extends ``BaseException`` so that jobs do not catch it."""


@contextmanager
def failing(table: Table, error: BaseException, after: int = 0) -> Iterator[None]:
    """Let the first ``after`` loads of ``table`` succeed, then fail later loads between write and publish."""
    original_publish = Warehouse.publish
    load_counter = count()

    def publish_or_fail(
        warehouse: Warehouse, target: Table, *args: object, **kwargs: object
    ) -> None:
        if target.name == table.name and next(load_counter) >= after:
            raise error
        original_publish(warehouse, target, *args, **kwargs)

    with patch.object(Warehouse, "publish", publish_or_fail):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
