"""Clean a source's staging tables, write them to a scratch warehouse and return the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.control.run import Run
from tallyhouse.sources.folder import Source, resolve_source
from tallyhouse.tables import CLEAN_CUSTOMERS, CLEAN_ORDERS, CLEAN_PRODUCTS
