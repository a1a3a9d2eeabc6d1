"""DuckDB reference SQL for the final state of each stream's table, used for comparison in tests."""

from tallyhouse.cleaning.sql import CURRENT_CUSTOMERS, SOLD_LINES
from tallyhouse.functions.sql import (
    count_if,
    not_blank,
    money_sum,
    safe_divide,
    trim_columns,
    trim_to_null,
)
from tallyhouse.quality.sql import IS_COMPLETE_ORDER
from tallyhouse.staging.sql import ACCEPTED_SOURCE_LINES_SQL

STREAMED_LINES_SQL = f"""
SELECT order_id, customer_id, product_id, order_date, order_quantity, unit_price, total_amount, tax_amount
FROM ({ACCEPTED_SOURCE_LINES_SQL})
"""

DISTINCT_DELIVERIES_SQL = "SELECT DISTINCT order_id, order_number, cust_id, order_date, order_status FROM ext_orders"

ORDER_STATES_SQL = """
SELECT order_id, coalesce(h.n, 0) AS header_rows, coalesce(i.n, 0) AS line_rows, order_date,
       coalesce(gross, 0)::DECIMAL(38,2) AS gross_amount,
       CASE WHEN h.n IS NULL THEN 'NO_HEADER' WHEN i.n IS NULL THEN 'NO_LINES' ELSE 'COMPLETE' END AS order_state
FROM (SELECT order_id, count(*) AS n, max(order_date) AS order_date FROM ext_orders GROUP BY order_id) h
FULL JOIN (SELECT order_id, count(*) AS n, sum(quantity::DECIMAL(20,0) * unit_price) AS gross
           FROM ext_order_items GROUP BY order_id) i USING (order_id)
WHERE order_id IS NOT NULL
"""

BATCH_QUALITY_SCORES_SQL = f"""
SELECT *, records_checked - records_passed AS records_failed,
       {safe_divide("100 * records_passed", "records_checked")}::DECIMAL(5,2) AS pass_percentage,
       if(pass_percentage >= 95, 'PASS', 'FAIL') AS status
FROM (SELECT batch_id, count(*) AS records_checked, {count_if(IS_COMPLETE_ORDER)} AS records_passed
      FROM stg_orders GROUP BY batch_id)
"""

DAILY_TOTALS_SQL = f"""
SELECT *, {safe_divide("total_revenue", "total_orders")}::DECIMAL(13,2) AS average_order_value
FROM (SELECT order_date AS agg_date, count(*) AS total_orders, coalesce(sum(order_quantity), 0) AS total_quantity,
             {money_sum("total_amount")} + {money_sum("tax_amount")} AS total_revenue
      FROM ({SOLD_LINES}) WHERE order_date IS NOT NULL GROUP BY order_date)
"""

CURRENT_CUSTOMERS_SQL = f"""
SELECT source_id AS customer_id, {trim_columns("customer_name")}, lower({trim_to_null("email")}) AS email,
       {trim_columns("phone", "city", "country")}, source_system, batch_id, first_loaded
FROM ({CURRENT_CUSTOMERS})
JOIN (SELECT source_id, min(load_timestamp) AS first_loaded FROM stg_customers
      WHERE {not_blank("customer_name")} GROUP BY source_id) USING (source_id)
"""

PENDING_COUNTS_SQL = """
SELECT period_start, coalesce(procedure_name, '') AS procedure_name, period_start + INTERVAL 24 HOUR AS period_end,
       count(*) AS pending_errors, coalesce(sum(record_count), 0)::DECIMAL(38,0) AS records_hit,
       max(error_timestamp) AS last_error
FROM (SELECT *, date_trunc('hour', error_timestamp) - to_hours(unnest(range(24))) AS period_start
      FROM error_log WHERE status = 'PENDING')
GROUP BY 1, 2
"""

INCIDENTS_SQL = f"""
WITH faults AS (
    SELECT coalesce(procedure_name, '') AS job, coalesce(error_code, '') AS code, error_timestamp AS moment,
           error_id, status,
           moment > lag(moment) OVER (PARTITION BY job, code ORDER BY moment) + INTERVAL 30 MINUTE AS opens
    FROM error_log
)
SELECT job AS procedure_name, code AS error_code, min(moment) AS started, max(moment) AS ended, count(*) AS errors,
       {count_if("status = 'PENDING'")} AS pending, min(error_id) AS first_error_id
FROM (SELECT *, {count_if("opens")} OVER (PARTITION BY job, code ORDER BY moment) AS incident FROM faults)
GROUP BY job, code, incident
"""
