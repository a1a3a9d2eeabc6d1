"""Clean order lines. A line is keyed by order and product; each staged row is one version of a line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    desc,
    equal_null,
    expr,
    isnull,
    lag,
    lit,
    month,
    stack,
    struct,
    when,
    year,
)

from tallyhouse.cleaning.normalize import filter_identified_lines
from tallyhouse.functions.codes import ORDER_STATUSES, PAYMENT_METHODS, is_void
from tallyhouse.functions.money import percent_of, to_money, nulls_to_zero
from tallyhouse.functions.text import flag
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.joins import filter_by_keys, lookup_join, hint_hash_join
from tallyhouse.operators.ranking import latest, deduplicate_by_key
from tallyhouse.operators.skew import HotKeys, key_hash
from tallyhouse.tables import CLEAN_ORDER_REJECTS, LINE_KEY, STG_ORDERS


def current_lines(staged: DataFrame) -> DataFrame:
    """Return the latest staged row for each order line, unchanged."""
    return latest(filter_identified_lines(staged), LINE_KEY, STG_ORDERS.key)


def current_lines_by_order(staged: DataFrame, skewed_like: DataFrame) -> DataFrame:
    """Return the same rows as ``current_lines``, co-located by order to reduce shuffle size here and downstream.

    ``skewed_like`` is the input itself or an upstream DataFrame. It is scanned eagerly for hot order and line keys.
    """
    lines = filter_identified_lines(staged)
    hot_keys = HotKeys(filter_identified_lines(skewed_like), LINE_KEY, ["order_id"])
    return (
        _deduplicate_versions(lines, hot_keys).filter("_newest").select(lines.columns)
    )


def sold_lines(staged: DataFrame) -> DataFrame:
    """Return current order lines, excluding cancelled and failed ones."""
    return (
        current_lines(staged.withColumn("_void", is_void("status")))
        .filter("NOT _void")
        .drop("_void")
    )


def with_amounts(lines: DataFrame) -> DataFrame:
    """Derive gross (``total_amount``), discount, net and final amounts from non-null inputs.

    Overflow yields a null that propagates to dependent amounts, so a non-null ``final_amount`` means no overflow.
    """
    return (
        lines.withColumn(
            "total_amount", to_money(col("order_quantity") * col("unit_price"))
        )
        .withColumn(
            "discount_amount", to_money(percent_of("total_amount", "discount_percent"))
        )
        .withColumn(
            "net_amount", to_money(col("total_amount") - col("discount_amount"))
        )
        .withColumn("final_amount", to_money(col("net_amount") + col("tax_amount")))
    )


def normalize_order_lines(staged: DataFrame) -> DataFrame:
    """Fill null numeric inputs with 0, standardize status and payment method, and derive amounts."""
    normalized_cols = {
        **nulls_to_zero(
            "order_quantity", "unit_price", "discount_percent", "tax_amount"
        ),
        "status_code": ORDER_STATUSES.standardize("status"),
        "payment_method": PAYMENT_METHODS.standardize("payment_method"),
    }
    return with_amounts(staged.withColumns(normalized_cols))


def clean_orders(staged: DataFrame, known_customers: DataFrame) -> DataFrame:
    """Return all distinct line versions, flagging older ones as duplicates and setting a reject reason on overflow."""
    lines = filter_identified_lines(staged)
    hot_keys = HotKeys(lines, LINE_KEY, ["order_id"], ["customer_id"])
    derived_cols = {
        "order_month": month("order_date"),
        "order_year": year("order_date"),
        "is_duplicate": flag(~col("_newest")),
        "customer_known": flag(col("_known")),
        "clean_order_id": lit(None),
        "reason": when(isnull("final_amount"), "OVERFLOW"),
    }
    versions = _deduplicate_versions(lines, hot_keys)
    versions = lookup_join(
        versions,
        hint_hash_join(_known_customer_ids(known_customers)),
        ["customer_id"],
        skewed_like=hot_keys,
    )
    return (
        normalize_order_lines(versions)
        .withColumns(derived_cols)
        .selectExpr(*CLEAN_ORDER_REJECTS.columns)
    )


def _deduplicate_versions(lines: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate rows and flag the latest version of each line as ``_newest``.

    Both steps share one shuffle and one sort by line. Lines are co-located by order so their shared values compress
    well in this and later shuffles; only hot orders are split across partitions. A hot line key would still overload
    one task, so its rows are instead deduplicated by staging key and broadcast-joined to the line's latest version.
    """
    line_hash = key_hash(lines, LINE_KEY)
    order_hash = key_hash(lines, ["order_id"])
    hot_line_hashes = hot_keys.hashes(LINE_KEY)
    partition_key = when(
        order_hash.isin(hot_keys.hashes(["order_id"])), line_hash
    ).otherwise(order_hash)
    lines = lines.withColumns(
        {"_bundle": partition_key, "_is_hot": line_hash.isin(hot_line_hashes)}
    )
    version = struct(*STG_ORDERS.key)
    version_window = Window.partitionBy("_bundle", *LINE_KEY).orderBy(
        *map(desc, STG_ORDERS.key)
    )
    non_hot_versions = (
        lines.filter("NOT _is_hot")
        .repartition("_bundle")
        .withColumn("_newer", lag(version).over(version_window))
        .filter(~equal_null("_newer", version))
        .select(*lines.columns, isnull("_newer").alias("_newest"))
    )
    if not hot_line_hashes:
        return non_hot_versions
    hot_lines = lines.filter("_is_hot")
    latest_versions = broadcast(
        hot_lines.groupBy(*LINE_KEY).agg(F.max(version).alias("_latest"))
    )
    hot_versions = deduplicate_by_key(hot_lines, STG_ORDERS.key).join(
        latest_versions, list(LINE_KEY)
    )
    return non_hot_versions.unionByName(
        hot_versions.select(
            *lines.columns, (version == col("_latest")).alias("_newest")
        )
    )


def find_flag_changes(
    existing: DataFrame, incoming: DataFrame, new_customers: DataFrame
) -> DataFrame:
    """Find existing clean orders that are ``_superseded`` by an ``incoming`` row or belong to a new customer.

    Returns one row per change, with the order's key and the columns that identify its storage location.
    Each order is unpivoted into a line key row and a customer key row, so one scan detects both types of change.
    """
    join_keys = ("_superseded", "_id", "_item")
    line_exprs = ("true", "order_id", "product_id")
    customer_exprs = ("false", "customer_id", "''")
    key_dfs = incoming.filter("is_duplicate = 'N'").selectExpr(
        *line_exprs
    ), new_customers.selectExpr(*customer_exprs)
    incoming_keys = union_by_name(df.toDF(*join_keys) for df in key_dfs)
    location_cols = (
        "clean_order_id",
        "order_date",
        "is_duplicate",
        "customer_known",
        "reason",
    )
    stacked_keys = stack(lit(2), *map(expr, line_exprs + customer_exprs)).alias(
        *join_keys
    )
    unpivoted = existing.filter("is_duplicate = 'N' OR customer_known = 'N'").select(
        *location_cols, stacked_keys
    )
    candidates = unpivoted.filter("if(_superseded, is_duplicate, customer_known) = 'N'")
    return filter_by_keys(candidates, incoming_keys, join_keys).selectExpr(
        *location_cols, "_superseded", "NOT _superseded AS _known"
    )


def apply_flag_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Update ``is_duplicate`` and ``customer_known`` on existing clean orders from ``find_flag_changes`` output."""
    flags = {
        "is_duplicate": when(col("_superseded"), "Y").otherwise(col("is_duplicate")),
        "customer_known": when(col("_known"), "Y").otherwise(col("customer_known")),
    }
    updates = changes.groupBy("clean_order_id").agg(
        *(bool_or(name).alias(name) for name in ("_superseded", "_known"))
    )
    return (
        lookup_join(existing, updates, ["clean_order_id"], is_large=True)
        .withColumns(flags)
        .drop("_superseded", "_known")
    )


def _known_customer_ids(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id").distinct().withColumn("_known", lit(True))
