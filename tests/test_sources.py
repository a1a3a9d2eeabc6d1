"""Test warehouse tables, scratch storage and delimited files."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tallyhouse.session import materialize, new_scratch_path
from tallyhouse.sources.delimited import write_delimited
from tallyhouse.sources.folder import ParquetFolder
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.landing import land_extract, to_landing_table
from tallyhouse.tables import ERROR_LOG, ORDER_HEADERS, ORDER_ITEMS, STG_ORDERS
from tests.made_up import make_order_line
from tests.support import make_df, measured, rows_of, write_folder

NOTES = Table(
    "notes",
    "id int, day date, kind string",
    defaults={"kind": "'plain'"},
    ranged_by="day",
    quarantine=Table("note_rejects", "id int, reason string"),
)


@pytest.fixture
def notes(spark, warehouse):
    rows = [
        (1, "2023-12-31"),
        (2, "2024-01-01"),
        (3, "2025-01-01"),
        (4, None),
        (5, None, "BAD"),
    ]
    return warehouse.replace(
        NOTES, make_df(spark, "id int, day date, reason string", rows), mark=7
    )


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.read(NOTES).columns == NOTES.columns
    assert (
        warehouse.count(NOTES),
        warehouse.rejects(NOTES).count(),
        warehouse.mark(NOTES),
    ) == (0, 0, None)


def test_load_splits_rows_into_range_partitions_and_rejects(warehouse, notes):
    assert (
        notes.accepted,
        notes.rejected,
        warehouse.count(NOTES),
        warehouse.mark(NOTES),
    ) == (4, 1, 4, 7)
    assert rows_of(warehouse.read(NOTES, ["part_future"]), "id", "kind") == [
        (3, "plain"),
        (4, "plain"),
    ]
    assert all(
        "part_2023" in path
        for path in warehouse.read(NOTES, ["part_2023"]).inputFiles()
    )
    assert rows_of(warehouse.rejects(NOTES)) == [(5, "BAD")]


@pytest.mark.parametrize(("tallied", "times_read"), [(64, 1), (2, 2)])
def test_partition_row_counts_are_collected_during_write(
    spark, warehouse, monkeypatch, tallied, times_read
):
    monkeypatch.setattr("tallyhouse.sources.warehouse.TALLIED_PARTITIONS", tallied)
    batches_df = spark.range(900, numPartitions=3).selectExpr(
        "floor(sqrt(id)) AS batch_id"
    )
    with measured(spark) as metrics:
        load = warehouse.replace(
            Table("batches", "batch_id bigint", sections="batch"), batches_df
        )
    assert {part.partition: part.rows for part in load.parts} == {
        f"batch.{batch_id}": 2 * batch_id + 1 for batch_id in range(30)
    }
    assert metrics["rows_read"] == 900 * times_read


@pytest.mark.parametrize("condition", ["false", "id % 2 = 2"])
def test_empty_monthly_load_has_no_parts(spark, warehouse, condition):
    empty_df = (
        spark.range(9).filter(condition).selectExpr("id", "DATE '2024-06-01' AS day")
    )
    assert (
        warehouse.replace(NOTES.variant("monthly", sections="month"), empty_df).parts
        == ()
    )


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    warehouse, notes
):
    snapshot_df = warehouse.read(NOTES)
    other_files = set(warehouse.read(NOTES, ["part_2023", "part_future"]).inputFiles())
    warehouse.replace(
        NOTES,
        warehouse.read(NOTES, ["part_2024"]).withColumn("id", lit(9)),
        partitions=["part_2024"],
    )
    assert rows_of(warehouse.read(NOTES), "id") == [(1,), (3,), (4,), (9,)]
    assert rows_of(snapshot_df, "id") == [(1,), (2,), (3,), (4,)]
    assert other_files < set(warehouse.read(NOTES).inputFiles())
    assert warehouse.unused_paths(NOTES) == [
        part.path for part in notes.parts if part.partition == "part_2024"
    ]


def test_failed_write_leaves_table_version_unchanged(spark, warehouse, notes):
    version = warehouse.version(NOTES)
    with pytest.raises(PySparkException):
        warehouse.replace(
            NOTES,
            spark.range(9).selectExpr("int(1 / (id - 8)) AS id", "NULL AS day"),
            mark=8,
        )
    assert Warehouse(spark, warehouse.root).version(NOTES) == version


def test_version_returns_latest_published_version(warehouse):
    for version_number in range(1, 21):
        warehouse.publish(NOTES, [], replacing=(), mark=-version_number)
        assert warehouse.version(NOTES)[:2] == (version_number, -version_number)


def test_moved_warehouse_resolves_data_paths(spark, warehouse, notes, tmp_path):
    moved_warehouse = Warehouse(
        spark, Path(warehouse.root).rename(tmp_path / "moved").as_uri()
    )
    assert moved_warehouse.read(NOTES).count() == 4
    assert moved_warehouse.unused_paths(NOTES) == []


def test_compaction_merges_small_parts_and_preserves_rows_partitions_and_rejects(
    spark, warehouse, notes
):
    large_load = warehouse.append(
        NOTES, make_df(spark, "id int, day date", [(6, None)] * 3)
    )
    warehouse.append(NOTES, notes.read())
    before = [
        rows_of(warehouse.read(NOTES)),
        rows_of(warehouse.read(NOTES, ["part_2024"])),
        [(5, "BAD")] * 2,
    ]
    warehouse.compact(NOTES, max_parts=2)
    after = (
        warehouse.read(NOTES),
        warehouse.read(NOTES, ["part_2024"]),
        warehouse.rejects(NOTES),
    )
    assert list(map(rows_of, after)) == before
    _, watermark, parts, _ = warehouse.version(NOTES)
    assert (watermark, len(parts), parts[0]) == (7, 5, large_load.parts[0])


def test_external_files_are_never_modified_or_listed_as_unused(
    spark, warehouse, tmp_path
):
    folder = ParquetFolder(
        spark,
        write_folder(
            tmp_path / "given",
            {STG_ORDERS: [make_order_line("A"), make_order_line("B", number=2)]},
        ),
    )
    original_bytes = Path(folder.path(STG_ORDERS)).read_bytes()
    warehouse.adopt(folder, STG_ORDERS)
    warehouse.replace(STG_ORDERS, warehouse.read(STG_ORDERS).filter("order_id = 'A'"))
    assert warehouse.count(STG_ORDERS) == 1
    assert Path(folder.path(STG_ORDERS)).read_bytes() == original_bytes
    assert warehouse.unused_paths(STG_ORDERS) == []
    with pytest.raises(FileExistsError):
        warehouse.adopt(folder, STG_ORDERS)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "numbers")


def test_delimited_round_trip_preserves_values(spark, run, tmp_path):
    # Synthetic edge cases that incorrect quoting, escaping or parsing would corrupt.
    values = ['a,"b"', '"', '""', "\\", 'a\\"', "a\nb", "a\r\nb", "\r", "\n"]
    values += [" 007 ", "\t", "#x", "\0", "\N{BYTE ORDER MARK}a", "null"]
    values += ["order_number", "é\U0001f600\u2028", " ", '"a', "'", "x" * 50_000, None]
    rows = [
        {"order_number": value, "cust_id": value, "payment_type": value}
        for value in values
    ]
    rows += [
        {
            "order_id": -(2**63),
            "order_date": "2024-03-10 02:30:00.000120",
            "discount_pct": "-999.99",
        }
    ]
    original_df = make_df(spark, ORDER_HEADERS, rows)
    write_delimited(original_df, str(tmp_path / "headers"))
    land_extract(run, str(tmp_path / "headers"), ORDER_HEADERS)
    assert rows_of(run.warehouse.read(ORDER_HEADERS)) == rows_of(original_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_records_are_quarantined_with_raw_text(run, tmp_path, line_end):
    # The last four records are deliberately malformed.
    records = ["1,A,2,3.50", "x,B,1,1", "2,C,1,99999999999", "3,D", "4,E,1,1,extra"]
    (tmp_path / "items.csv").write_bytes(
        line_end.join(["order_id,sku,quantity,unit_price", *records, ""]).encode()
    )
    report = land_extract(run, str(tmp_path / "items.csv"), ORDER_ITEMS)
    assert (report["records_read"], report["accepted"], report["quarantined"]) == (
        5,
        1,
        4,
    )
    quarantined = rows_of(
        run.warehouse.rejects(to_landing_table(ORDER_ITEMS)),
        "source_table",
        "record_text",
    )
    assert quarantined == sorted((ORDER_ITEMS.name, record) for record in records[1:])


def test_file_with_mismatched_header_is_rejected(run, tmp_path):
    (tmp_path / "items.csv").write_text("order_id,sku,unit_price,quantity\n1,A,2,3\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        land_extract(run, str(tmp_path / "items.csv"), ORDER_ITEMS)
    assert not run.warehouse.exists(ORDER_ITEMS)
    assert run.warehouse.count(ERROR_LOG) == 1
