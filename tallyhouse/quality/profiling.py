"""Source profiling before a load: column statistics, spelling variants and product master change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnull,
    length,
    lit,
    negative,
    struct,
    trim,
    when,
)

from tallyhouse.cleaning.entities import current_products
from tallyhouse.functions.codes import CodeMapping, normalize_code
from tallyhouse.functions.money import null_to_zero
from tallyhouse.functions.text import is_not_blank, strict_flag
from tallyhouse.operators.combine import union_by_name
from tallyhouse.sources.folder import TableSource
from tallyhouse.sources.records import from_records
from tallyhouse.sources.table import Table


def count_spelling_variants(
    df: DataFrame,
    column: str,
    mapping: CodeMapping,
    output_column: str,
    *measures: Column,
) -> DataFrame:
    """Return each spelling variant with its standard code (in ``output_column``), row count and any extra measures."""
    counts = df.groupBy(normalize_code(column).alias("spelling")).agg(
        count("*").alias("row_count"), *measures
    )
    return counts.select(
        "spelling",
        mapping.standardize("spelling").alias(output_column),
        *counts.columns[1:],
    )


def profile_text_columns(source: TableSource, tables: Sequence[Table]) -> DataFrame:
    """Compute null, blank, padded and distinct counts, maximum length and most frequent value per text column.

    Each table is scanned once to count value frequencies, and all statistics are derived from those counts.
    """
    unpivoted = union_by_name(
        source.read(table)
        .unpivot([], table.text_columns, "column_name", "value")
        .withColumn("table_name", lit(table.name))
        for table in tables
    )
    frequencies = unpivoted.groupBy("table_name", "column_name", "value").agg(
        count("*").alias("rows")
    )
    # Add a zero-count placeholder per column so that the columns of empty tables still appear in the profile.
    placeholders = from_records(
        unpivoted.sparkSession,
        "table_name string, column_name string, value string, rows bigint",
        [
            {"table_name": table.name, "column_name": name, "rows": 0}
            for table in tables
            for name in table.text_columns
        ],
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    value = col("value")
    has_text = is_not_blank("value")
    most_frequent = F.min(
        when(has_text, struct(negative("rows").alias("rarity"), value))
    )
    return (
        frequencies.unionByName(placeholders)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(isnull(value)).alias("null_count"),
            count_rows_where(trim(value) == "").alias("blank_count"),
            count_rows_where(has_text & (trim(value) != value)).alias("padded_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )


def detect_product_changes(
    product_master: DataFrame, staged_products: DataFrame
) -> DataFrame:
    """Return the products added (NEW), deleted (GONE) or updated (CHANGED) in the master since they were last staged."""

    def build_tracked_attributes(cost: str, price: str, discontinued: str) -> Column:
        return struct(
            null_to_zero(cost).alias("cost"),
            null_to_zero(price).alias("price"),
            strict_flag(discontinued).alias("discontinued"),
        )

    old_snapshot = current_products(staged_products).withColumn(
        "old", build_tracked_attributes("unit_cost", "unit_price", "is_discontinued")
    )
    new_snapshot = (
        product_master.filter(is_not_blank("product_code"))
        .groupBy(col("product_code").alias("product_id"))
        .agg(
            F.max(
                build_tracked_attributes(
                    "standard_cost", "list_price", "discontinued_flag"
                )
            ).alias("new")
        )
    )
    change_type = (
        when(isnull("old"), "NEW").when(isnull("new"), "GONE").otherwise("CHANGED")
    )
    comparison_columns = [
        col(f"{version}.{field}").alias(f"{version}_{field}")
        for field in ("cost", "price", "discontinued")
        for version in ("old", "new")
    ]
    changes = old_snapshot.join(new_snapshot, "product_id", "full").filter(
        ~equal_null("old", "new")
    )
    return changes.select(
        "product_id", change_type.alias("change_type"), *comparison_columns
    )
