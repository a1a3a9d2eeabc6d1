"""Helpers for running this package's NumPy kernels in Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.session import new_scratch_path
from tallyhouse.sources.files import HadoopFileSystem

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's modules to the executors, once per application, so it does not need to be installed there."""
    if spark.sparkContext in _SHIPPED_CONTEXTS:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.write(module, module.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, 'library')}.zip"
    HadoopFileSystem(spark, path).create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def make_arrow_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies ``kernel`` to Arrow batches of its arguments."""
    ship_library(spark)
    # The kernels are deterministic, but this flag stops Spark from re-evaluating the UDF for a filter on its result.
    return arrow_udf(
        lambda *columns: kernel(*columns), return_type
    ).asNondeterministic()


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each Arrow batch of ``df`` and return the rows it yields."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernel(batch)

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)
