"""Stage extracts from a directory into a scratch warehouse and return the loaded data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.control.run import AS_OF, Run
from tallyhouse.sources.folder import ParquetFolder
from tallyhouse.sources.records import from_records
from tallyhouse.staging.layer import StagedData
from tallyhouse.tables import STG_CUSTOMERS, STG_ORDERS, STG_PRODUCTS
