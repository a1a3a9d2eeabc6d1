"""Maintenance jobs, run on a scratch copy of the tables in a folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.control.run import AS_OF, Run
from tallyhouse.maintenance import archive, backup
from tallyhouse.sources.folder import ParquetFolder
from tallyhouse.staging.layer import StagedData
from tallyhouse.tables import STAGING, STG_ORDERS


def write_range_partitions(
    spark: SparkSession, folder: str, date_range: str = "part_2024"
) -> DataFrame:
    """Archive the staged orders into three date range partitions, deduplicate one, and summarize each."""
    run = Run.scratch(spark)
    archive.archive_orders(run, ParquetFolder(spark, folder).read(STG_ORDERS))
    archive.deduplicate_date_range(run, date_range)
    return archive.summarize_date_ranges(run.warehouse)
