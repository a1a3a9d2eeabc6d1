"""Test that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhouse.analytics.queries import approx_amount_quantiles, approx_distinct_buyers
from tallyhouse.analytics.sketches import PERCENTILES, find_hot_keys
from tallyhouse.analytics.sql import EXACT_MONTHLY_BUYERS
from tests.support import rows_of, run_sql


@pytest.fixture(scope="module", params=["largest", "odd", "empty"])
def folder(request, samples):
    return (
        str(samples / "sf0.1")
        if request.param == "largest"
        else request.getfixturevalue(f"{request.param}_folder")
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    estimates = rows_of(approx_distinct_buyers(spark, folder))
    exact_counts = sorted(
        tuple(row.values()) for row in run_sql(EXACT_MONTHLY_BUYERS, folder).to_pylist()
    )
    for estimated_row, exact_row in zip(estimates, exact_counts, strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percentage_point(spark, folder):
    orders = pq.read_table(
        f"{folder}/stg_orders.parquet", columns=["order_date", "total_amount"]
    ).drop_null()
    amounts_by_month = defaultdict(list)
    for month, amount in sorted(
        (row["order_date"].replace(day=1), row["total_amount"])
        for row in orders.to_pylist()
    ):
        amounts_by_month[month].append(amount)
    estimates = rows_of(approx_amount_quantiles(spark, folder))
    expected = [
        (month, percentile, len(values))
        for month, values in amounts_by_month.items()
        for percentile in PERCENTILES
    ]
    assert [row[:3] for row in estimates] == expected
    for month, percentile, count, amount in estimates:
        lower_rank = bisect_left(amounts_by_month[month], amount)
        upper_rank = bisect_right(amounts_by_month[month], amount)
        assert lower_rank < upper_rank
        assert (
            lower_rank <= count * (percentile + 1) / 100
            and upper_rank >= count * (percentile - 1) / 100
        )


def test_finds_hot_key_confined_to_one_partition(spark):
    df = spark.range(100_000, numPartitions=16).selectExpr(
        "if(id < 1000, 'hot', string(id)) AS key"
    )
    assert rows_of(find_hot_keys(df, "key")) == [("key", "hot", 100_000, 1_000)]
