"""Test that loads shuffle only changed rows, not unchanged history. All test data is synthetic."""

from __future__ import annotations

import re
import shutil
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import concat, spark_partition_id

from tallyhouse.cleaning import normalize
from tallyhouse.cleaning.orders import (
    clean_orders,
    find_flag_changes,
    apply_flag_changes,
)
from tallyhouse.maintenance.backup import back_up_reporting, restore_reporting
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize, enable_concurrent_writers
from tallyhouse.sources.folder import ParquetFolder
from tallyhouse.tables import (
    CLEAN_ORDERS,
    FACT_SALES,
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PRODUCTS,
)
from tests.made_up import make_customer, make_order_line, make_product
from tests.support import (
    make_df,
    get_largest_task_share,
    measured,
    rows_of,
    settings,
    write_folder,
)

LINE_COUNT = 3000
MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="module")
def staging(spark, tmp_path_factory):
    lines = [
        make_order_line(f"SO-{i}", 1, i, product_id="P1" if i else "P2")
        for i in range(LINE_COUNT)
    ]
    tables = {
        STG_CUSTOMERS: [make_customer("C1")],
        STG_PRODUCTS: [make_product("P1"), make_product("P2", 1, 2)],
        STG_ORDERS: lines,
    }
    return ParquetFolder(
        spark, write_folder(tmp_path_factory.mktemp("staging"), tables)
    )


def test_restore_does_not_shuffle_fact_rows(spark, run):
    expected = rows_of(run.warehouse.read(FACT_SALES))
    back_up_reporting(run)
    with measured(spark) as metrics:
        restore_reporting(run, run.time)
    assert metrics["rows_shuffled"] < LINE_COUNT / 10
    assert rows_of(run.warehouse.read(FACT_SALES, ["part_future.202502"])) == expected


def test_lookup_join_shuffles_no_more_than_plain_join(spark):
    left_df = spark.range(1).selectExpr("id + 1 AS key")
    lookup_df = spark.range(100_000).selectExpr("id + 1 AS key")
    with measured(spark) as baseline_metrics:
        expected = rows_of(left_df.join(lookup_df, "key"))
    with measured(spark) as metrics:
        assert rows_of(lookup_join(left_df, lookup_df, ["key"], "inner")) == expected
    assert metrics["bytes_shuffled"] < 1.1 * baseline_metrics["bytes_shuffled"]


def test_order_lines_are_colocated_except_for_skewed_keys(spark):
    order_ids = [f"SO-{i // 3}" for i in range(30_000)] + ["hot"] * 15_000
    lines_df = make_df(
        spark,
        STG_ORDERS,
        [
            make_order_line(order_id, 1, i, product_id=f"P{i}")
            for i, order_id in enumerate(order_ids)
        ],
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": "10m",
        },
    ):
        clean_df = clean_orders(
            lines_df, spark.range(1).selectExpr("'C1' AS customer_id")
        )
        order_partitions = set(rows_of(clean_df, "order_id", spark_partition_id()))
        assert get_largest_task_share(clean_df.filter("order_id = 'hot'")) < 0.3
    assert len(order_partitions) < 1.01 * len(set(order_ids))


def test_enable_concurrent_writers_preserves_existing_config(spark):
    with settings(spark, {MAX_WRITERS_CONF_KEY: 0}):
        enable_concurrent_writers(spark)
        assert spark.conf.get(MAX_WRITERS_CONF_KEY) == "0"


def test_cleansing_sorts_only_latest_row_per_order_and_batch(spark):
    lines = [
        make_order_line(order_id, batch, i)
        for order_id in ("A", None)
        for batch in (1, 2)
        for i in range(100)
    ] * 2
    null_key_lines = [
        {**make_order_line("A"), "batch_id": None},
        {**make_order_line("B"), "stg_order_id": None},
    ]
    with patch.object(normalize, "latest", wraps=normalize.latest) as latest_spy:
        cleansed_df = normalize.intermediate_orders(
            make_df(spark, STG_ORDERS, lines + null_key_lines)
        )
    assert latest_spy.call_args.args[0].count() < 10
    latest_rows = rows_of(cleansed_df, "order_id", "batch_id", "int_order_id")
    assert latest_rows == [("A", None, 1), ("A", 1, 99), ("A", 2, 99), ("B", 1, None)]


def test_finds_superseded_and_new_customer_orders_in_single_scan(spark):
    def make_clean_order(
        clean_order_id, order_id, product_id, customer_id, is_duplicate, customer_known
    ):
        ids = {
            "clean_order_id": clean_order_id,
            "order_id": order_id,
            "product_id": product_id,
            "customer_id": customer_id,
        }
        return {**ids, "is_duplicate": is_duplicate, "customer_known": customer_known}

    orders = [
        make_clean_order(1, "A", "P1", "C1", "N", "N"),
        make_clean_order(2, "A", "P1", "C1", "Y", "N"),
        make_clean_order(3, "A", "P1", "C1", "Y", "Y"),
        make_clean_order(4, "A", "P2", None, "N", "N"),
        make_clean_order(5, "B", "P1", None, "N", "N"),
        make_clean_order(6, "C1", "", "A", "N", "N"),
    ]
    stored_df = materialize(
        make_df(spark, CLEAN_ORDERS.quarantine, orders), "stored-orders"
    )
    new_versions = [
        make_clean_order(7, order_id, "P1", "C1", "N", "Y") for order_id in "AAB"
    ] + [make_clean_order(8, "A", "P2", "C1", "Y", "Y")]
    incoming_df = make_df(spark, CLEAN_ORDERS, new_versions)
    customers_df = make_df(spark, "customer_id string", [("C1",), (None,)] * 2)
    changes_df = find_flag_changes(stored_df, incoming_df, customers_df)
    with measured(spark) as metrics:
        assert rows_of(changes_df, "clean_order_id") == [(1,), (1,), (2,), (5,)]
    flags = rows_of(
        apply_flag_changes(stored_df, changes_df),
        "clean_order_id",
        concat("is_duplicate", "customer_known"),
    )
    assert flags == [(1, "YY"), (2, "YY"), (3, "YY"), (4, "NN"), (5, "YN"), (6, "NN")]
    assert find_flag_changes(
        stored_df, incoming_df.limit(0), customers_df.limit(0)
    ).isEmpty()
    assert 0 < metrics["rows_read"] <= len(orders)
