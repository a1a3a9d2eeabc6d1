"""Reference DuckDB SQL for the expected results of end-to-end pipeline runs, used in tests."""

from tallyhouse.cleaning import sql as cleaning
from tallyhouse.cleaning.sql import CLEAN_ORDERS, CURRENT_PRODUCTS, KNOWN_CUSTOMERS
from tallyhouse.functions.sql import count_if, not_blank, money_sum, over
from tallyhouse.reporting.sql import (
    CALENDAR_YEARS,
    DAILY_SALES,
    REJECTED_LINES,
    SALES_FACTS,
    first_load_sql,
)
from tallyhouse.sources.table import Table
from tallyhouse.staging.sql import (
    ACCEPTED_SOURCE_LINES_SQL,
    STAGED_CUSTOMERS,
    STAGED_ORDERS_SQL,
    STAGED_PRODUCTS,
)
from tallyhouse.tables import STAGING


def _numbered_batch_sql(table: Table, query: str) -> str:
    """Build SQL that assigns sequential row IDs to a new batch, ordered by its column values."""
    order_by = ", ".join(
        f"{name} NULLS FIRST" for name in table.columns[1:] if name != "load_timestamp"
    )
    return f"SELECT row_number() OVER (ORDER BY {order_by}) AS {table.columns[0]}, * FROM ({query})"


_NEW_BATCH = {
    table.name: _numbered_batch_sql(table, query)
    for table, query in zip(
        STAGING, (STAGED_CUSTOMERS, STAGED_PRODUCTS, STAGED_ORDERS_SQL)
    )
}
_ALL_BATCHES = {
    table: f"SELECT * FROM {table} UNION ALL BY NAME {query}"
    for table, query in _NEW_BATCH.items()
}

FULL_RUN_RECORD = over(
    f"""
SELECT 20250301020000 AS batch_id, 'FULL' AS run_type, 'SUCCESS' AS run_status,
       (SELECT count(*) FROM stg_customers) AS stg_customers_loaded,
       (SELECT count(*) FROM stg_products) AS stg_products_loaded,
       (SELECT count(*) FROM stg_orders) AS stg_orders_loaded,
       (SELECT count(*) FROM ({KNOWN_CUSTOMERS})) AS clean_customers_transformed,
       (SELECT count(*) FROM ({CURRENT_PRODUCTS})) AS clean_products_transformed,
       (SELECT count(*) FROM ({CLEAN_ORDERS}) WHERE is_duplicate = 'N') AS clean_orders_transformed,
       (SELECT count(*) FROM ({KNOWN_CUSTOMERS})) AS dim_customer_records,
       (SELECT count(*) FROM ({CURRENT_PRODUCTS})) AS dim_product_records,
       count(*) AS fact_sales_records, {money_sum("total_amount")} AS fact_revenue,
       count(DISTINCT load_date) AS agg_daily_records, TIMESTAMP '2025-03-02 02:00:00' AS next_run_date
FROM ({SALES_FACTS})
""",
    _NEW_BATCH,
)

DAYS_AFTER_INCREMENT = f"""
SELECT agg_date, coalesce(new.total_orders, 0) AS total_orders, coalesce(new.total_quantity, 0) AS total_quantity,
       coalesce(new.total_revenue, 0) AS total_revenue, coalesce(old.total_revenue, 0) AS previous_revenue
FROM ({over(DAILY_SALES, _ALL_BATCHES)}) new FULL JOIN ({DAILY_SALES}) old USING (agg_date)
"""


def _hourly_batch_sql(query: str, hour: int) -> str:
    """Build SQL for the batch staged by an hourly run on the day before the nightly run."""
    headers_sql = f"SELECT * FROM ext_orders WHERE order_date <= TIMESTAMP '2025-02-28 {hour}:00:00'"
    backdated_sql = query.replace("20250301020000", f"20250228{hour}0000").replace(
        "2025-01-30", "2025-01-29"
    )
    return over(backdated_sql, {"ext_orders": headers_sql})


_ALL_STAGED_ROWS = {
    table: " UNION ALL BY NAME ".join(
        [
            _ALL_BATCHES[table],
            _hourly_batch_sql(query, 15),
            _hourly_batch_sql(query, 16),
        ]
    )
    for table, query in _NEW_BATCH.items()
}

TABLES_AFTER_NIGHTLY_RUN = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count, {money_sum(amount_column) if amount_column else "NULL"} AS amount
FROM ({over(query, staging_queries)})
"""
    for table, query, staging_queries, amount_column in (
        ("STG_CUSTOMERS", "SELECT * FROM stg_customers", _NEW_BATCH, None),
        ("STG_PRODUCTS", "SELECT * FROM stg_products", _NEW_BATCH, "unit_cost"),
        ("STG_ORDERS", "SELECT * FROM stg_orders", _NEW_BATCH, "total_amount"),
        ("INT_CUSTOMERS", KNOWN_CUSTOMERS.replace("DISTINCT", "ALL"), _NEW_BATCH, None),
        ("INT_PRODUCTS", cleaning.CLEANSED_PRODUCTS, _NEW_BATCH, "unit_cost"),
        ("INT_ORDERS", cleaning.CLEANSED_ORDERS, _NEW_BATCH, None),
        ("CLEAN_CUSTOMERS", KNOWN_CUSTOMERS, _ALL_STAGED_ROWS, None),
        ("CLEAN_PRODUCTS", CURRENT_PRODUCTS, _ALL_STAGED_ROWS, "unit_cost"),
        (
            "CLEAN_ORDERS",
            f"SELECT * FROM ({CLEAN_ORDERS}) WHERE is_duplicate = 'N'",
            _ALL_STAGED_ROWS,
            "final_amount",
        ),
        ("DIM_CUSTOMER", KNOWN_CUSTOMERS, _ALL_STAGED_ROWS, None),
        ("DIM_PRODUCT", CURRENT_PRODUCTS, _ALL_STAGED_ROWS, "unit_cost"),
        ("FACT_SALES", SALES_FACTS, _ALL_STAGED_ROWS, "total_amount"),
        ("AGG_DAILY_SALES", DAILY_SALES, _ALL_STAGED_ROWS, "total_revenue"),
    )
)

EXTENDED_CALENDAR_YEARS = f"""
SELECT year(day)::INT AS year_num, {count_if("kind = 'day'")} AS calendar_days,
       {count_if("kind = 'before'")} AS facts_before, {count_if("kind = 'after'")} AS facts_after,
       {money_sum("amount")} AS revenue, {count_if("kind = 'BAD_DATE'")} AS bad_date_lines
FROM (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2035-12-31', INTERVAL 1 DAY)), 'day', NULL
      UNION ALL SELECT load_date, 'before', NULL FROM ({SALES_FACTS.replace(CALENDAR_YEARS, "2020 AND 2024")})
      UNION ALL SELECT load_date, 'after', total_amount FROM ({SALES_FACTS.replace(CALENDAR_YEARS, "2015 AND 2035")})
      UNION ALL SELECT order_date, reason, NULL FROM ({REJECTED_LINES.replace(CALENDAR_YEARS, "2015 AND 2035")})
                WHERE reason = 'BAD_DATE' AND order_date IS NOT NULL) dated(day, kind, amount)
GROUP BY year_num
"""

_FACT_MATCH_COLUMNS = """order_id, product_id, customer_id, load_date, order_quantity, unit_price, discount_percent, tax_amount,
       order_status, payment_method"""

RECOSTED_FACTS = f"""
SELECT order_id, product_id, load_date, new.total_amount, coalesce(old.cost_amount, new.cost_amount) AS booked_cost,
       coalesce(old.profit_amount, new.profit_amount) AS booked_profit,
       new.cost_amount, new.profit_amount, new.profit_percent,
       coalesce(old.cost_amount <> new.cost_amount OR old.profit_percent <> new.profit_percent, false) AS recosted
FROM ({SALES_FACTS}) new LEFT JOIN ({first_load_sql(SALES_FACTS)}) old USING ({_FACT_MATCH_COLUMNS})
"""

RESTORED_TABLES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, new.rows AS rows_before, old.rows AS rows_restored, new.rows AS rows_reloaded,
       new.total AS total_before, old.total AS total_restored, new.total AS total_reloaded
FROM (SELECT count(*) AS rows, {total_expr} AS total FROM ({query})) new,
     (SELECT count(*) AS rows, {total_expr} AS total FROM ({first_load_sql(query)})) old
"""
    for table, query, total_expr in (
        ("fact_sales", SALES_FACTS, money_sum("total_amount")),
        ("dim_customer", KNOWN_CUSTOMERS, "NULL::DECIMAL(38,2)"),
        ("dim_product", CURRENT_PRODUCTS, money_sum("unit_price")),
        ("agg_daily_sales", DAILY_SALES, money_sum("total_revenue")),
    )
)

_LOAD_TIMES = "TIMESTAMP '2025-01-01 02:00:00', TIMESTAMP '2025-03-01 02:00:00'"

FACT_LINEAGE = f"""
SELECT order_id, product_id, f.customer_id, batch_id, stg_order_id,
       if(f.customer_id IN ({first_load_sql(KNOWN_CUSTOMERS)}), {_LOAD_TIMES}) AS customer_created,
       if(product_id IN (SELECT product_id FROM ({first_load_sql(CURRENT_PRODUCTS)})), {_LOAD_TIMES}) AS product_created
FROM ({SALES_FACTS}) f JOIN ({cleaning.CURRENT_LINES}) USING (order_id, product_id)
"""

BACKFILLED_DAYS = f"""
WITH added AS (
    SELECT DISTINCT * FROM ({ACCEPTED_SOURCE_LINES_SQL}) ANTI JOIN stg_orders USING (order_id, product_id)
    WHERE {not_blank("order_id", "product_id")}
)
SELECT day::DATE AS order_date, (SELECT count(*) FROM stg_orders s WHERE s.order_date = day) AS lines_before,
       count(added.order_date) AS lines_added, {money_sum("total_amount")} AS amount_added
FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days(day)
LEFT JOIN added ON added.order_date = day
GROUP BY day
"""

PUBLISHED_MONTHS = f"""
SELECT date_trunc('month', load_timestamp)::DATE AS load_month, count(*) AS row_count,
       {money_sum("total_amount")} AS total_amount, if(load_month < DATE '2024-07-01', 1, 2) AS attempt
FROM (SELECT * FROM stg_orders WHERE {not_blank("order_id", "product_id")}
      QUALIFY row_number() OVER (PARTITION BY batch_id, order_id, product_id ORDER BY stg_order_id DESC) = 1)
GROUP BY load_month
"""
