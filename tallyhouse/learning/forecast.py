"""Daily revenue forecasting from trend, day-of-week and month-of-year features."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, datediff, greatest, least, lit, sqrt

from tallyhouse.functions.money import money_sum
from tallyhouse.operators.combine import union_by_name
from tallyhouse.reporting.calendar import generate_dates
from tallyhouse.session import materialize

# Seasonality can be separated from trend only once a calendar month appears twice in the history.
MIN_SEASONALITY_DAYS = 400
# Just enough regularization to keep the solution unique when a weekday or month feature is constant.
RIDGE_PENALTY = 1e-3
# Training labels are clipped to this many interquartile ranges beyond the quartiles (Tukey's fences).
IQR_MULTIPLIER = 1.5


def daily_revenue(df: DataFrame, start: date, end: date) -> DataFrame:
    """Sum order line revenue per ``day`` over an inclusive date range, filling missing days with 0."""
    sales_df = df.filter(F.col("order_date").between(start, end)).selectExpr(
        "order_date AS day", "total_amount"
    )
    date_spine_df = generate_dates(df.sparkSession, start, end).toDF("day")
    return (
        union_by_name([sales_df, date_spine_df])
        .groupBy("day")
        .agg(money_sum("total_amount").alias("revenue"))
    )


def forecast_revenue(
    df: DataFrame, history_start: date, forecast_start: date, horizon: int
) -> DataFrame:
    """Forecast revenue for ``horizon`` days, alongside the actuals and a historical mean baseline.

    The regression is fit on the square root of revenue with outliers clipped, so that a single large
    order or placeholder quantity cannot skew it.
    """
    history_days = (forecast_start - history_start).days
    if history_days < 1:
        raise ValueError("the history must begin before the forecast")
    daily_df = materialize(
        daily_revenue(df, history_start, forecast_start + timedelta(horizon - 1)),
        "daily-revenue",
    )

    features = [datediff("day", lit(history_start)) / history_days]
    features += [F.weekday("day") == weekday for weekday in range(1, 7)]
    if history_days >= MIN_SEASONALITY_DAYS:
        features += [F.month("day") == month for month in range(2, 13)]
    daily_df = daily_df.withColumn(
        "features", array_to_vector(array(*(col.cast("double") for col in features)))
    )
    history_df = daily_df.filter(F.col("day") < forecast_start)
    train_df = history_df.select(
        "features", sqrt(greatest("revenue", lit(0))).alias("label")
    )
    q1, q3 = train_df.approxQuantile("label", [0.25, 0.75], relativeError=0)
    margin = IQR_MULTIPLIER * (q3 - q1)
    train_df = train_df.withColumn(
        "label", least(greatest("label", lit(q1 - margin)), lit(q3 + margin))
    )
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(train_df)

    baseline = history_df.agg(F.sum("revenue").cast("double") / history_days).scalar()
    return model.transform(daily_df.filter(F.col("day") >= forecast_start)).select(
        F.col("day").alias("forecast_date"),
        F.col("revenue").alias("actual_revenue"),
        baseline.alias("baseline_revenue"),
        F.round(greatest("prediction", lit(0.0)) ** 2, 2).alias("forecast_revenue"),
    )
