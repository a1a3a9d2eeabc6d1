"""Column expressions for text, money, dates, code mappings and validation. All of them run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Resolve a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col
