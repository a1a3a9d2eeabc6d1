"""DuckDB reference queries that compute the expected results of the maintenance jobs for tests."""

from tallyhouse.cleaning.sql import CLEAN_CUSTOMERS, CLEAN_PRODUCTS
from tallyhouse.functions.sql import count_if, money_sum
from tallyhouse.reporting.sql import SALES_FACTS

BACKUP_REPORT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{table}_bak_20250301020000' AS backup_name, count(*) AS source_rows,
       count(*) AS backup_rows, {total_expr} AS control_total, true AS verified
FROM ({source_query})
"""
    for table, source_query, total_expr in (
        ("fact_sales", SALES_FACTS, money_sum("total_amount")),
        ("dim_customer", CLEAN_CUSTOMERS, "NULL"),
        ("dim_product", CLEAN_PRODUCTS, money_sum("unit_price")),
    )
)

PURGE_COUNTS = " UNION ALL ".join(f"""
SELECT '{table.upper()}' AS table_name, count(*) AS rows_before, {count_if("NOT kept")} AS rows_deleted,
       {count_if("kept")} AS rows_kept, min(load_timestamp) FILTER (WHERE kept) AS oldest_kept
FROM (SELECT load_timestamp, load_timestamp >= TIMESTAMP '2025-01-30 02:00:00' AS kept FROM {table})
""" for table in ("stg_customers", "stg_products", "stg_orders"))

RANGE_SUMMARY = " UNION ALL ".join(
    f"""
SELECT '{date_range}' AS partition_name, count(*) AS row_count, min(order_date) AS first_date,
       max(order_date) AS last_date, {money_sum("total_amount")} AS total_amount
FROM ({source_query})
"""
    for date_range, source_query in (
        ("part_2023", "SELECT * FROM stg_orders WHERE year(order_date) < 2024"),
        (
            "part_2024",
            "SELECT DISTINCT * FROM stg_orders WHERE year(order_date) = 2024",
        ),
        (
            "part_future",
            "SELECT * FROM stg_orders WHERE year(order_date) > 2024 OR order_date IS NULL",
        ),
    )
)
