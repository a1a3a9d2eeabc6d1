"""ML queries that train models on a source's staging tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.customers import customer_rfm, get_customer_purchases
from tallyhouse.cleaning.orders import sold_lines
from tallyhouse.control.run import AS_OF
from tallyhouse.learning.categories import labelled_products, predict_categories
from tallyhouse.learning.forecast import forecast_revenue
from tallyhouse.learning.segments import NUM_SEGMENTS, segment
from tallyhouse.sources.folder import Source, resolve_source
from tallyhouse.tables import STG_ORDERS, STG_PRODUCTS


def predict_product_category(
    spark: SparkSession, source: Source, holdout_start: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Predict categories for unlabelled products, and for a holdout set of newer labelled ones for evaluation."""
    return predict_categories(
        labelled_products(
            resolve_source(spark, source).read(STG_PRODUCTS), holdout_start
        )
    )


def forecast_daily_revenue(
    spark: SparkSession,
    source: Source,
    history_start: date = date(2023, 10, 1),
    forecast_start: date = date(2025, 2, 1),
    horizon_days: int = 21,
) -> DataFrame:
    """Fit trend, day-of-week and seasonal effects to daily sales, and forecast revenue over the horizon."""
    return forecast_revenue(
        sold_lines(resolve_source(spark, source).read(STG_ORDERS)),
        history_start,
        forecast_start,
        horizon_days,
    )


def segment_customers(
    spark: SparkSession,
    source: Source,
    run_time: datetime = AS_OF,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Cluster customers into segments by recency, frequency and monetary value (RFM)."""
    run_date = run_time.date()
    return segment(
        customer_rfm(
            get_customer_purchases(
                resolve_source(spark, source).read(STG_ORDERS), run_date
            ),
            run_date,
        ),
        num_segments,
    )
