"""Parity test cases that pair queries with their plain SQL equivalents."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class SqlParityCase(NamedTuple):
    """A query, its reference SQL, and the columns whose values are implementation-defined."""

    query: Callable[[SparkSession, str], DataFrame]
    sql: str
    open_columns: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.query.__name__
