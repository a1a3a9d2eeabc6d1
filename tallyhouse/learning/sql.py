"""Reference DuckDB SQL for the model inputs, for comparison in tests. Model predictions are not covered."""

from tallyhouse.cleaning.sql import CURRENT_PRODUCTS, SOLD_LINES
from tallyhouse.functions.codes import CATEGORIES
from tallyhouse.functions.sql import not_blank, money_sum, standardize_code

PRODUCTS_TO_PREDICT = f"""
SELECT product_id, if(label IS NULL, 'UNLABELLED', 'HELD_OUT') AS product_role, label
FROM (SELECT product_id, nullif({standardize_code(CATEGORIES, "category")}, 'OTHER') AS label FROM ({CURRENT_PRODUCTS}))
JOIN (SELECT product_id, min(load_timestamp) AS first_seen FROM stg_products GROUP BY product_id) USING (product_id)
WHERE label IS NULL OR first_seen >= TIMESTAMP '2024-07-01'
"""

DAYS_TO_FORECAST = f"""
WITH sold AS ({SOLD_LINES})
SELECT day::DATE AS forecast_date, {money_sum("total_amount")} AS actual_revenue,
       (SELECT {money_sum("total_amount")} / 489 FROM sold
        WHERE order_date BETWEEN DATE '2023-10-01' AND DATE '2025-01-31') AS baseline_revenue
FROM generate_series(DATE '2025-02-01', DATE '2025-02-21', INTERVAL 1 DAY) days(day)
LEFT JOIN sold ON order_date = day
GROUP BY day
"""

CUSTOMER_RFM = f"""
SELECT customer_id, (DATE '2025-03-01' - max(order_date))::INT AS recency_days,
       count(DISTINCT order_id) AS order_count, {money_sum("total_amount")} AS revenue
FROM ({SOLD_LINES})
WHERE {not_blank("customer_id")} AND order_date BETWEEN DATE '2020-01-01' AND DATE '2025-03-01'
GROUP BY customer_id
"""
