"""Sales analytics: fiscal rollups, top products and point-in-time margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    try_divide,
    when,
)

from tallyhouse.cleaning.entities import current_products
from tallyhouse.cleaning.normalize import filter_identified_products
from tallyhouse.cleaning.orders import sold_lines
from tallyhouse.functions.codes import CATEGORIES
from tallyhouse.functions.dates import to_date, month_start
from tallyhouse.functions.money import MONEY_SUM, money_sum, null_to_zero, profit
from tallyhouse.operators.joins import lookup_join, as_of_join
from tallyhouse.operators.ranking import latest, top_n_per_key
from tallyhouse.reporting.calendar import fiscal_quarter
from tallyhouse.tables import LINE_KEY, STG_PRODUCTS

TOP_PRODUCT_COUNT = 10


def fiscal_rollup(facts: DataFrame) -> DataFrame:
    """Roll up lines, orders, revenue and profit by fiscal quarter, category and customer type. ALL marks a subtotal.

    A distinct count in a rollup would shuffle every order once per level. Instead, each order is pre-aggregated to
    the finest grain, and at each level only its first row in a group contributes to the order count.
    """
    levels = ["fiscal_quarter", "category", "customer_type"]
    order_totals = facts.groupBy(
        "order_id", fiscal_quarter("load_date").alias(levels[0]), *levels[1:]
    ).agg(
        F.count("*").alias("lines"),
        F.sum("total_amount").alias("revenue"),
        F.sum("profit_amount").alias("profit"),
    )
    window = Window.partitionBy("order_id").orderBy(*levels)
    change_depths = [
        when(lag(name).over(window) != col(name), depth)
        for depth, name in enumerate(levels, 1)
    ]
    totals = (
        order_totals.withColumn("first_from_depth", coalesce(*change_depths, lit(0)))
        .groupBy(*levels, "first_from_depth")
        .agg(
            F.count("*").alias("orders"),
            *(F.sum(name).alias(name) for name in ("lines", "revenue", "profit")),
        )
    )
    group_cols = [
        expr(f"if(depth >= {depth}, {name}, 'ALL') AS {name}")
        for depth, name in enumerate(levels, 1)
    ]
    return (
        totals.withColumn("depth", explode(lit(list(range(len(levels) + 1)))))
        .groupBy(*group_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            expr("sum(orders) FILTER (WHERE first_from_depth <= depth)").alias(
                "order_count"
            ),
            money_sum("revenue").alias("revenue"),
            money_sum("profit").alias("profit"),
        )
    )


def best_sellers(
    lines: DataFrame, staged_products: DataFrame, count: int = TOP_PRODUCT_COUNT
) -> DataFrame:
    """Return the top ``count`` products by revenue per month and category, with their revenue share."""
    group_cols = ["order_month", "category"]
    revenues = (
        lines.filter(isnotnull("order_date"))
        .groupBy(month_start("order_date").alias("order_month"), "product_id")
        .agg(money_sum("total_amount").alias("revenue"))
    )
    categories = current_products(staged_products).select("product_id", "category")
    revenues = lookup_join(revenues, categories, ["product_id"]).withColumn(
        "category", CATEGORIES.standardize("category")
    )
    totals = revenues.groupBy(*group_cols).agg(
        F.sum("revenue").cast("double").alias("total")
    )
    top_products = top_n_per_key(
        revenues, group_cols, [desc("revenue"), "product_id"], count, "sales_rank"
    )
    share = try_divide(col("revenue").cast("double"), "total")
    return top_products.join(totals, group_cols).select(
        *group_cols, "sales_rank", "product_id", "revenue", share.alias("revenue_share")
    )


def compare_historical_margins(
    staged_orders: DataFrame, staged_products: DataFrame
) -> DataFrame:
    """Return each dated sale's cost and profit using both the cost as of its order date and the latest cost."""
    versions = filter_identified_products(staged_products).withColumn(
        "load_day", to_date("load_timestamp")
    )
    costs = latest(versions, ["product_id", "load_day"], STG_PRODUCTS.key).withColumn(
        "cost", null_to_zero("unit_cost")
    )
    dated_sales = sold_lines(staged_orders).filter(isnotnull("order_date"))
    sales_with_costs = as_of_join(
        dated_sales,
        costs,
        "product_id",
        at="order_date",
        since="load_day",
        value="cost",
        skewed_like=staged_orders,
    )
    return sales_with_costs.select(
        *LINE_KEY,
        "order_date",
        "cost_then",
        "cost_now",
        profit("order_quantity", "unit_price", "cost_then")
        .cast(MONEY_SUM)
        .alias("profit_then"),
        profit("order_quantity", "unit_price", "cost_now")
        .cast(MONEY_SUM)
        .alias("profit_now"),
    )
