"""Test model accuracy on holdout data and robustness to edge cases and empty tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tallyhouse.cleaning.orders import sold_lines
from tallyhouse.learning import queries
from tallyhouse.learning.categories import labelled_products, predict_categories
from tallyhouse.learning.forecast import forecast_revenue
from tallyhouse.learning.segments import RFM_FEATURES, segment
from tallyhouse.sources.folder import ParquetFolder
from tallyhouse.tables import STG_ORDERS, STG_PRODUCTS
from tests.made_up import make_product
from tests.support import make_df, rows_of

HOLDOUT_START = datetime(2024, 7, 1)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, samples):
    return str(samples / request.param)


def test_category_holdout_accuracy_meets_threshold(spark, folder):
    predictions = queries.predict_product_category(spark, folder).toArrow()
    holdout_rows = [row for row in predictions.to_pylist() if row["label"]]
    assert (
        np.mean([row["predicted_category"] == row["label"] for row in holdout_rows])
        >= 0.75
    )
    assert all(
        0 <= confidence <= 1 for confidence in predictions["confidence"].to_pylist()
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_folder):
    products_df = labelled_products(
        ParquetFolder(spark, odd_folder).read(STG_PRODUCTS), HOLDOUT_START
    )
    products_df = products_df.withColumn(
        "product_role", expr("if(product_id < 'P6', 'HELD_OUT', product_role)")
    )
    relabelled_df = products_df.withColumn(
        "label", expr("if(product_role = 'HELD_OUT', 'MADE UP', label)")
    ).repartition(3)
    expected, actual = (
        rows_of(predict_categories(df).drop("label"))
        for df in (products_df, relabelled_df)
    )
    assert expected and expected == actual


@pytest.mark.parametrize(
    ("first_staged", "prediction"),
    [("2024-01-01", ("FURNITURE", 1.0)), ("2025-01-01", (None, None))],
)
def test_predictions_with_single_class_or_empty_training_set(
    spark, first_staged, prediction
):
    unnamed_product = make_product(
        "P2", number=2, product_name=None, category=None, unit_price=None
    )
    staged_df = make_df(
        spark,
        STG_PRODUCTS,
        [make_product("P1", load_timestamp=first_staged), unnamed_product],
    )
    predictions = rows_of(
        predict_categories(labelled_products(staged_df, HOLDOUT_START))
    )
    assert predictions[-1] == ("P2", "UNLABELLED", None, *prediction)


def test_forecast_outperforms_historical_mean_baseline(spark, samples):
    forecast_rows = queries.forecast_daily_revenue(
        spark, str(samples / "sf0.1")
    ).collect()
    forecast_mae, baseline_mae = (
        np.mean([abs(row[column] - float(row.actual_revenue)) for row in forecast_rows])
        for column in ("forecast_revenue", "baseline_revenue")
    )
    assert forecast_mae < 0.7 * baseline_mae


def test_future_actuals_do_not_leak_into_forecast(spark, odd_folder):
    lines_df = sold_lines(ParquetFolder(spark, odd_folder).read(STG_ORDERS))
    forecast_start = date(2025, 2, 1)
    full_data_forecast, history_only_forecast = (
        rows_of(
            forecast_revenue(df, date(2023, 10, 1), forecast_start, 21),
            "forecast_date",
            "forecast_revenue",
        )
        for df in (lines_df, lines_df.where(col("order_date") < forecast_start))
    )
    assert full_data_forecast == history_only_forecast
    assert all(
        math.isfinite(revenue) and revenue >= 0 for _, revenue in full_data_forecast
    )


def test_forecast_is_robust_to_single_outlier(spark):
    history_start = date(2024, 1, 1)
    days = [history_start + timedelta(offset) for offset in range(140)]
    normal_rows = [(day, 100 if day.weekday() >= 5 else 400) for day in days]
    lines_df = make_df(
        spark,
        "order_date date, total_amount decimal(12,2)",
        [*normal_rows, (days[70], 999_999_999)],
    )
    forecast_df = forecast_revenue(
        lines_df, history_start, history_start + timedelta(140), 7
    )
    revenues = [
        revenue
        for _, revenue in rows_of(forecast_df, "forecast_date", "forecast_revenue")
    ]
    assert revenues == pytest.approx([400] * 5 + [100] * 2, rel=0.1)


def test_five_segments_explain_most_variance(spark, folder):
    customers_pdf = queries.segment_customers(spark, folder).toPandas()
    features = np.log1p(customers_pdf[list(RFM_FEATURES)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers_pdf.segment).transform("mean")
    assert set(customers_pdf.segment) == set(range(5))
    assert ((features - centroids) ** 2).to_numpy().sum() <= 0.4 * (
        features**2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    ("revenues", "segments"),
    [([5], [0]), ([5, 5], [0, 0]), ([7, 3], [1, 0]), ([9, -1, 0, 9], [1, 0, 0, 1])],
)
def test_customers_with_identical_features_share_segment(spark, revenues, segments):
    rows = [
        (customer_id, revenue, revenue, revenue)
        for customer_id, revenue in enumerate(revenues)
    ]
    rfm_df = make_df(
        spark,
        "customer_id int, recency_days int, order_count bigint, revenue decimal(38,2)",
        rows,
    )
    assert [
        segment_id
        for _, segment_id in rows_of(segment(rfm_df), "customer_id", "segment")
    ] == segments
