"""Test backups, retention and the order archive."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tallyhouse.maintenance import archive, backup
from tallyhouse.sources.table import Table
from tallyhouse.tables import AUDIT_LOG, DIM_PRODUCT, ORDER_ARCHIVE, STG_ORDERS
from tests.made_up import make_order_line
from tests.support import SimulatedCrash, failing, make_df, rows_of


def test_backup_is_independent_copy_and_never_overwritten(spark, run):
    warehouse = run.warehouse
    backup_table = backup.get_backup_table(DIM_PRODUCT, run.time)
    warehouse.replace(
        DIM_PRODUCT,
        make_df(spark, DIM_PRODUCT, [{"product_id": "P1", "unit_price": 3}]),
    )
    backup.back_up_reporting(run)
    assert not set(warehouse.read(backup_table).inputFiles()) & set(
        warehouse.read(DIM_PRODUCT).inputFiles()
    )

    warehouse.replace(
        DIM_PRODUCT, warehouse.read(DIM_PRODUCT).withColumn("unit_price", lit(4))
    )
    with pytest.raises(FileExistsError):
        backup.back_up_reporting(run)
    assert rows_of(warehouse.read(backup_table), "product_id", "unit_price") == [
        ("P1", 3)
    ]


def test_incomplete_backup_restores_no_tables(spark, run):
    with pytest.raises(SimulatedCrash), failing(
        backup.get_backup_table(DIM_PRODUCT, run.time), SimulatedCrash()
    ):
        backup.back_up_reporting(run)
    with pytest.raises(FileNotFoundError, match="dim_product_bak"):
        backup.restore_reporting(run, run.time)
    assert not any(map(run.warehouse.exists, backup.CONTROL_TOTALS))


def test_checksum_ignores_row_order_but_detects_duplicates_and_swapped_values(spark):
    table = Table("pairs", "a string, b string")
    row_a = ("x", None)
    row_b = ("y", "z")

    def compute_checksum(*rows):
        return make_df(spark, table, rows).agg(backup.table_checksum(table)).first()[0]

    assert compute_checksum(row_a, row_b) == compute_checksum(row_b, row_a)
    assert (
        len(
            {
                compute_checksum(row_a, row_b),
                compute_checksum(row_a[::-1], row_b),
                compute_checksum(row_a, *[row_b] * 3),
            }
        )
        == 3
    )


def test_deduplication_rewrites_only_target_partition(spark, run):
    rows = [
        make_order_line(str(year), order_date=f"{year}-06-01")
        for year in (2023, 2024, 2025)
    ] * 2
    archive.archive_orders(run, make_df(spark, STG_ORDERS, rows))
    other_partition_files = set(
        run.warehouse.read(ORDER_ARCHIVE, ["part_2023", "part_future"]).inputFiles()
    )
    assert archive.deduplicate_date_range(run, "part_2024").rows == 1
    assert other_partition_files < set(run.warehouse.read(ORDER_ARCHIVE).inputFiles())
    with pytest.raises(ValueError):
        archive.deduplicate_date_range(run, "part_1999")
