"""Convert small lists of Python records, such as log entries and labels, to Arrow tables and DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = Mapping[str, object]


@cache
def _parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def to_arrow(ddl: str, records: Sequence[Record]) -> pa.Table:
    """Convert records to an Arrow table with the schema ``ddl``. Missing fields become null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(_parse_ddl(ddl)))


def from_records(spark: SparkSession, ddl: str, records: Sequence[Record]) -> DataFrame:
    """Create a DataFrame from records, using Arrow so that downstream plans do not need Python workers."""
    return spark.createDataFrame(to_arrow(ddl, records), _parse_ddl(ddl))
