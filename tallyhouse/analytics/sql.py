"""DuckDB SQL reference implementations of the analytical reports, for comparison in tests."""

from tallyhouse.cleaning.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_PRODUCTS,
    CURRENT_PRODUCTS,
    IS_VOID,
    LATEST_ORDERS_PER_BATCH,
    SOLD_LINES,
)
from tallyhouse.functions.codes import CATEGORIES, ORDER_STATUSES
from tallyhouse.functions.sql import count_if, not_blank, money_sum, standardize_code
from tallyhouse.reporting.sql import CUSTOMER_VERSIONS, SALES_FACTS

FISCAL_ROLLUP = f"""
SELECT coalesce(label, 'ALL') AS fiscal_quarter, coalesce(category_standardized, 'ALL') AS category,
       coalesce(customer_type_standardized, 'ALL') AS customer_type, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, sum(total_amount) AS revenue, sum(profit_amount) AS profit
FROM (SELECT *, 'FY' || year(load_date + 90) || 'Q' || quarter(load_date + 90) AS label FROM ({SALES_FACTS}))
JOIN ({CLEAN_PRODUCTS}) ON source_product_id = product_id
JOIN ({CLEAN_CUSTOMERS}) ON source_customer_id = customer_id
GROUP BY ROLLUP (label, category_standardized, customer_type_standardized)
HAVING count(*) > 0
"""

BEST_SELLERS = f"""
SELECT order_month, category,
       (row_number() OVER (PARTITION BY order_month, category ORDER BY revenue DESC, product_id))::INT AS sales_rank,
       product_id, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY order_month, category), 0)::DOUBLE AS revenue_share
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, {standardize_code(CATEGORIES, "p.category")} AS category,
             product_id, {money_sum("total_amount")} AS revenue
      FROM ({SOLD_LINES}) LEFT JOIN ({CURRENT_PRODUCTS}) p USING (product_id)
      WHERE order_date IS NOT NULL GROUP BY ALL)
QUALIFY sales_rank <= 10
"""

HISTORICAL_MARGIN_COMPARISON = f"""
SELECT order_id, product_id, order_date, cost_then, cost_now,
       coalesce((price - cost_then) * quantity, 0)::DECIMAL(38,2) AS profit_then,
       coalesce((price - cost_now) * quantity, 0)::DECIMAL(38,2) AS profit_now
FROM (SELECT order_id, product_id, order_date, unit_price AS price, order_quantity::DECIMAL(20,0) AS quantity,
             arg_max(cost, recency) FILTER (WHERE load_day <= order_date) AS cost_then,
             arg_max(cost, recency) AS cost_now
      FROM ({SOLD_LINES})
      LEFT JOIN (SELECT product_id, coalesce(unit_cost, '0') AS cost, load_timestamp::DATE AS load_day,
                        (load_day, batch_id, stg_product_id) AS recency
                 FROM stg_products) USING (product_id)
      WHERE order_date IS NOT NULL GROUP BY ALL)
"""

CUSTOMER_PURCHASES = f"""
SELECT * FROM ({SOLD_LINES})
WHERE {not_blank("customer_id")} AND order_date BETWEEN DATE '2020-01-01' AND DATE '2025-03-01'
"""

COHORT_RETENTION = f"""
SELECT cohort_month, months_since,
       max(active_customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
       active_customers, active_customers / cohort_size AS retention, revenue
FROM (SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
             count(DISTINCT customer_id) AS active_customers, {money_sum("total_amount")} AS revenue
      FROM (SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
            FROM ({CUSTOMER_PURCHASES}))
      GROUP BY ALL)
"""

CUSTOMER_RFM = f"""
SELECT customer_id, (DATE '2025-03-01' - max(order_date))::INT AS recency_days,
       count(DISTINCT order_id) AS order_count, {money_sum("total_amount")} AS revenue
FROM ({CUSTOMER_PURCHASES}) GROUP BY customer_id
"""

REVENUE_RESTATEMENTS = f"""
WITH versions AS (
    SELECT order_date, revenue, row_number() OVER forwards = 1 AS is_first, row_number() OVER backwards = 1 AS is_last,
           first_value((order_date, revenue)) OVER forwards IS DISTINCT FROM (order_date, revenue) AS restated
    FROM (SELECT DISTINCT *, if({IS_VOID}, 0, coalesce(total_amount, 0)) AS revenue
          FROM stg_orders WHERE {not_blank("order_id", "product_id")})
    WINDOW forwards AS (PARTITION BY order_id, product_id ORDER BY batch_id, stg_order_id),
           backwards AS (PARTITION BY order_id, product_id ORDER BY batch_id DESC, stg_order_id DESC)
)
SELECT order_date, {money_sum("if(is_first, revenue, 0)")} AS first_revenue,
       {money_sum("if(is_last, revenue, 0)")} AS current_revenue, current_revenue - first_revenue AS difference,
       {count_if("is_last AND restated")} AS restated_lines
FROM versions WHERE order_date IS NOT NULL AND (is_first OR is_last) GROUP BY order_date
"""

STATUS_TRANSITIONS = f"""
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(micros) / 3600000000 AS mean_hours
FROM (SELECT order_id, lag(to_status) OVER batches AS from_status, to_status,
             epoch_us(load_timestamp) - epoch_us(lag(load_timestamp) OVER batches) AS micros
      FROM (SELECT *, {standardize_code(ORDER_STATUSES, "status")} AS to_status FROM ({LATEST_ORDERS_PER_BATCH}))
      WINDOW batches AS (PARTITION BY order_id ORDER BY batch_id))
WHERE from_status <> to_status GROUP BY ALL
"""

HOT_KEYS = " UNION ALL ".join(f"""
SELECT * FROM (SELECT '{column}' AS column_name, {column} AS key_value,
                      (SELECT count({column}) FROM stg_orders) AS total_rows, count(*) AS estimated_rows
               FROM stg_orders WHERE {column} IS NOT NULL GROUP BY {column})
WHERE estimated_rows * 100 >= total_rows
""" for column in ("customer_id", "product_id"))

EXACT_MONTHLY_BUYERS = f"""
WITH dated AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           if({not_blank("customer_id")}, customer_id, NULL) AS buyer, if({not_blank("order_id")}, order_id, NULL) AS purchase
    FROM stg_orders WHERE order_date IS NOT NULL
), newcomers AS (SELECT min(order_month) AS first_month FROM dated WHERE buyer IS NOT NULL GROUP BY buyer)
SELECT order_month, count(*) AS row_count, count(DISTINCT buyer) AS customers, count(DISTINCT purchase) AS orders,
       (SELECT count(*) FROM newcomers WHERE first_month <= order_month) AS customers_to_date
FROM dated GROUP BY order_month
"""

CUSTOMER_TYPE_MIGRATION = f"""
WITH history AS ({CUSTOMER_VERSIONS})
SELECT past.customer_type AS customer_type_then, present.customer_type AS customer_type_now,
       count(DISTINCT f.customer_id) AS customers, count(*) AS line_count, {money_sum("total_amount")} AS revenue
FROM ({SALES_FACTS}) f
JOIN history present ON present.customer_id = f.customer_id AND present.is_current = 'Y'
LEFT JOIN history past ON past.customer_id = f.customer_id AND load_date BETWEEN past.effective_date AND past.end_date
GROUP BY 1, 2
"""
