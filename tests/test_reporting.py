"""Test incremental, repeated and failed loads of the clean layer and the star schema."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tallyhouse.analytics.queries import fiscal_sales_rollup
from tallyhouse.analytics.sales import fiscal_rollup
from tallyhouse.reporting import histories, queries, sql
from tallyhouse.sources.folder import ParquetFolder
from tallyhouse.tables import (
    AUDIT_LOG,
    ERROR_LOG,
    RUN_STATISTICS,
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PRODUCTS,
)
from tests.made_up import make_product
from tests.support import assert_same_rows, make_df, rows_of, run_sql


def assert_matches_sql(df, statement, folder, columns=None):
    expected = run_sql(statement, folder)
    columns = columns or expected.column_names
    assert_same_rows(df.select(columns).toArrow(), expected.select(columns))


@pytest.mark.parametrize(
    ("history", "statement"),
    [
        (histories.CUSTOMERS, sql.CUSTOMER_VERSIONS),
        (histories.PRODUCTS, sql.PRODUCT_VERSIONS),
    ],
    ids=["customers", "products"],
)
def test_scd2_history_does_not_depend_on_load_batching(
    spark, run, odd_folder, history, statement
):
    staged_df = ParquetFolder(spark, odd_folder).read(history.source)
    for bucket in (2, 0, 2, 1):
        history.load(
            run, staged_df.filter(pmod(F.hash(*staged_df.columns), 3) == bucket)
        )
    assert_matches_sql(run.warehouse.read(history.table), statement, odd_folder)


def test_load_does_not_rewrite_versions_closed_in_earlier_months(spark, run):
    def load_costs(*costs):
        rows = [
            make_product("P1", batch_id, load_timestamp=f"2024-{day}", unit_cost=cost)
            for batch_id, day, cost in costs
        ]
        histories.PRODUCTS.load(run, make_df(spark, STG_PRODUCTS, rows))
        return set(run.warehouse.version(histories.PRODUCTS.table).parts)

    initial_parts = load_costs(
        (1, "01-10", 1), (2, "02-10", 2), (3, "03-10", 3), (4, "05-01", 4)
    )
    assert load_costs() == initial_parts
    # A second batch for 1 May reverts that day's change, which reopens the version that ended on 30 April.
    updated_parts = load_costs((5, "05-01", 3))
    assert {part.partition for part in initial_parts & updated_parts} == {
        "ended.202402",
        "ended.202403",
    }
    versions = rows_of(
        run.warehouse.read(histories.PRODUCTS.table), "unit_cost", "end_date"
    )
    assert versions == [
        (1, date(2024, 2, 9)),
        (2, date(2024, 3, 9)),
        (3, date(9999, 12, 31)),
    ]
