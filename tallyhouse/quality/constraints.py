"""Validation reports for primary key, foreign key and column length constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.functions.text import is_blank, is_not_blank
from tallyhouse.operators.combine import union_by_name
from tallyhouse.sources.folder import TableSource
from tallyhouse.sources.table import Table
from tallyhouse.tables import (
    AGG_CUSTOMER_METRICS,
    AGG_PRODUCT_PERFORMANCE,
    CLEAN_CUSTOMERS,
    CLEAN_ORDERS,
    CRM_ACCOUNTS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    ERP_CUSTOMERS,
    FACT_SALES,
    ORDER_HEADERS,
    ORDER_ITEMS,
    PRODUCT_MASTER,
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PRODUCTS,
)


class ForeignKey(NamedTuple):
    """A foreign key constraint: child values in rows matching ``scope`` must exist in at least one parent column."""

    name: str
    child: Table
    column: str
    parents: Mapping[Table, str]
    scope: str = "true"


SOURCE_FOREIGN_KEYS = (
    ForeignKey("ITEM_ORDER", ORDER_ITEMS, "order_id", {ORDER_HEADERS: "order_id"}),
    ForeignKey("ITEM_PRODUCT", ORDER_ITEMS, "sku", {PRODUCT_MASTER: "product_code"}),
    ForeignKey(
        "ORDER_CUSTOMER",
        ORDER_HEADERS,
        "cust_id",
        {CRM_ACCOUNTS: "account_id", ERP_CUSTOMERS: "kunnr"},
    ),
    ForeignKey(
        "STAGED_CUSTOMER", STG_ORDERS, "customer_id", {STG_CUSTOMERS: "source_id"}
    ),
    ForeignKey(
        "STAGED_PRODUCT", STG_ORDERS, "product_id", {STG_PRODUCTS: "product_id"}
    ),
)
WAREHOUSE_FOREIGN_KEYS = (
    ForeignKey(
        "CLEAN_ORDER_CUSTOMER",
        CLEAN_ORDERS,
        "customer_id",
        {CLEAN_CUSTOMERS: "source_customer_id"},
        scope="customer_known = 'Y'",
    ),
    ForeignKey(
        "FACT_CUSTOMER", FACT_SALES, "customer_sk", {DIM_CUSTOMER: "customer_sk"}
    ),
    ForeignKey("FACT_PRODUCT", FACT_SALES, "product_sk", {DIM_PRODUCT: "product_sk"}),
    ForeignKey("FACT_DATE", FACT_SALES, "date_sk", {DIM_DATE: "date_id"}),
    ForeignKey(
        "METRICS_CUSTOMER",
        AGG_CUSTOMER_METRICS,
        "customer_id",
        {DIM_CUSTOMER: "customer_id"},
    ),
    ForeignKey(
        "PERFORMANCE_PRODUCT",
        AGG_PRODUCT_PERFORMANCE,
        "product_id",
        {DIM_PRODUCT: "product_id"},
    ),
)

# Maximum length, in characters, that the staging schema allows for each source column.
SOURCE_MAX_LENGTHS = {
    CRM_ACCOUNTS: {
        "account_id": 100,
        "name": 200,
        "email": 200,
        "phone": 20,
        "address": 500,
        "city": 100,
        "state": 50,
        "postal_code": 20,
        "country": 100,
        "customer_segment": 50,
    },
    ERP_CUSTOMERS: {
        "kunnr": 100,
        "kunnm": 200,
        "smtp_addr": 200,
        "telf1": 20,
        "stras": 500,
        "ort01": 100,
        "land1": 50,
        "pstlz": 20,
    },
    PRODUCT_MASTER: {
        "product_code": 50,
        "product_id": 100,
        "product_description": 300,
        "product_category": 100,
        "product_subcategory": 100,
        "supplier_code": 50,
    },
    ORDER_HEADERS: {
        "order_number": 50,
        "cust_id": 50,
        "order_status": 50,
        "payment_type": 50,
    },
    ORDER_ITEMS: {"sku": 50},
}


def find_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return primary keys that are MISSING, REPEATED (exact duplicate rows) or in CONFLICT (differing rows).

    All rows with a blank key column form one group, whose key is reported as an empty string.
    """
    key_columns = [col(name).cast("string") for name in table.key]
    key = when(~greatest(*map(is_blank, key_columns), lit(False)), array(*key_columns))
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = distinct_rows.groupBy(key.alias("key")).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    violation = (
        when(isnull("key"), "MISSING")
        .when(col("distinct_rows") == 1, "REPEATED")
        .otherwise("CONFLICT")
    )
    return key_counts.filter("key IS NULL OR row_count > 1").select(
        lit(table.name).alias("table_name"),
        concat_ws(", ", "key").alias("key_value"),
        "row_count",
        "distinct_rows",
        violation.alias("violation"),
    )


def find_orphan_keys(
    tables: TableSource, foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Return the non-blank foreign key values that have no matching parent, with their child row counts.

    Child and parent keys for all constraints are counted in one aggregation, so each task keeps a single hash table
    of distinct values and avoids a sort. Partial aggregation combines duplicate values before the shuffle.
    """

    def union_key_values(fk: ForeignKey) -> DataFrame:
        child_keys = (
            tables.read(fk.child).filter(fk.scope).select(fk.column, lit(False))
        )
        parent_keys = [
            tables.read(table).select(column, lit(True))
            for table, column in fk.parents.items()
        ]
        return union_by_name(
            df.toDF("value", "is_parent") for df in (child_keys, *parent_keys)
        ).select(
            lit(fk.name).alias("relation"),
            col("value").cast("string").alias("missing_key"),
            "is_parent",
        )

    return (
        union_by_name(map(union_key_values, foreign_keys))
        .filter(is_not_blank("missing_key"))
        .groupBy("relation", "missing_key")
        .agg(count("*").alias("child_rows"), bool_or("is_parent").alias("is_held"))
        .filter("NOT is_held")
        .drop("is_held")
    )


def build_integrity_report(
    tables: TableSource, selected_tables: Collection[Table]
) -> DataFrame:
    """Return violation counts and a status for each primary and foreign key constraint on the selected tables."""

    def summarize_violations(
        constraint_type: str, constraint_name: str, violations: DataFrame
    ) -> DataFrame:
        return violations.select(
            lit(constraint_type).alias("constraint_type"),
            lit(constraint_name).alias("constraint_name"),
            count("*").alias("broken_keys"),
            coalesce(F.sum("count"), lit(0)).alias("broken_rows"),
        )

    def check_primary_key(table: Table) -> DataFrame:
        is_violation = greatest(col("count") > 1, *map(isnull, table.key))
        return summarize_violations(
            "PRIMARY_KEY",
            table.label,
            tables.read(table).groupBy(*table.key).count().filter(is_violation),
        )

    def check_foreign_key(fk: ForeignKey) -> DataFrame:
        return summarize_violations(
            "FOREIGN_KEY",
            fk.name,
            find_orphan_keys(tables, [fk]).selectExpr("child_rows AS count"),
        )

    foreign_keys = [fk for fk in WAREHOUSE_FOREIGN_KEYS if fk.child in selected_tables]
    report = union_by_name(
        [
            *map(check_primary_key, selected_tables),
            *map(check_foreign_key, foreign_keys),
        ]
    )
    return report.withColumn(
        "status", when(col("broken_keys") == 0, "PASS").otherwise("FAIL")
    )


def build_length_report(
    tables: TableSource, max_lengths: Mapping[Table, Mapping[str, int]]
) -> DataFrame:
    """Count the values that exceed each column's maximum length, scanning each table once."""

    def build_length_stats(column: str, limit: int) -> Column:
        return struct(
            lit(column).alias("column_name"),
            lit(limit).alias("max_allowed"),
            count(column).alias("values_checked"),
            count_if(length(column) > limit).alias("too_long"),
            F.max(length(column)).alias("longest"),
        )

    report = union_by_name(
        tables.read(table)
        .agg(
            array(
                *(build_length_stats(column, limit) for column, limit in limits.items())
            ).alias("columns")
        )
        .select(lit(table.name).alias("table_name"), inline("columns"))
        for table, limits in max_lengths.items()
    )
    return report.withColumn(
        "status", when(col("too_long") == 0, "PASS").otherwise("FAIL")
    )
