"""DuckDB reference SQL for the star schema, used for comparison in tests. Dimension surrogate keys are omitted."""

from tallyhouse.cleaning.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_PRODUCTS,
    CURRENT_PRODUCTS,
    KNOWN_CUSTOMERS,
    PRICED_VERSIONS,
)
from tallyhouse.functions.codes import CUSTOMER_TYPES
from tallyhouse.functions.sql import (
    not_blank,
    fits_money,
    flag,
    markup,
    money_sum,
    over,
    safe_divide,
    standardize_code,
    trim_columns,
    trim_to_null,
    nulls_to_zero,
)


def first_load_sql(query: str) -> str:
    """Return the query with its inputs filtered to rows staged before 2025."""
    tables = ("stg_customers", "stg_products", "stg_orders")
    return over(
        query,
        {
            table: f"SELECT * FROM {table} WHERE year(load_timestamp) < 2025"
            for table in tables
        },
    )


def _merged_dimension_sql(
    source_sql: str, key: str, columns: str, tracked: str, following: str
) -> str:
    """Build SQL for a dimension after two loads of ``source_sql``, including each row's merge action."""
    has_changed = " OR ".join(f"old.{name} <> new.{name}" for name in tracked.split())
    update_cols = f"{tracked} {following}".split()
    select_list = ", ".join(
        f"if(old.{key} IS NULL OR {has_changed if name in update_cols else 'false'}, new.{name}, old.{name}) AS {name}"
        for name in columns.split()
    )
    return f"""
SELECT new.{key}, {select_list}, if(old.{key} IS NULL, DATE '2025-03-01', DATE '2025-01-01') AS effective_date,
       DATE '9999-12-31' AS end_date, 'Y' AS is_current,
       CASE WHEN old.{key} IS NULL THEN 'INSERTED' WHEN {has_changed} THEN 'UPDATED' ELSE 'UNCHANGED' END AS merge_action
FROM ({source_sql}) new LEFT JOIN ({first_load_sql(source_sql)}) old ON new.{key} = old.{key}
"""


def _scd2_versions_sql(snapshots_sql: str, key: str, tracked: str) -> str:
    """Build SQL that derives SCD Type 2 versions from one snapshot per key and load date."""
    return f"""
SELECT {key}, (row_number() OVER days)::INT AS version_number, {tracked}, load_day AS effective_date,
       coalesce(lead(load_day) OVER days - 1, DATE '9999-12-31') AS end_date,
       {flag("lead(load_day) OVER days IS NULL")} AS is_current
FROM (SELECT * FROM ({snapshots_sql})
      QUALIFY ({tracked}) IS DISTINCT FROM lag(({tracked})) OVER (PARTITION BY {key} ORDER BY load_day))
WINDOW days AS (PARTITION BY {key} ORDER BY load_day)
"""


ORDER_PROFILES = f"""
SELECT source_id AS customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       sum(final)::DECIMAL(38,2) AS total_lifetime_value, count(DISTINCT order_id) AS order_count
FROM ({KNOWN_CUSTOMERS}) LEFT JOIN (SELECT * FROM ({PRICED_VERSIONS}) WHERE newest AND fits) l
     ON l.customer_id = source_id
GROUP BY source_id
"""

MERGED_CUSTOMERS = _merged_dimension_sql(
    f"""SELECT * REPLACE (customer_type_standardized AS customer_type), 'Y' AS active_flag
        FROM ({CLEAN_CUSTOMERS}) JOIN ({ORDER_PROFILES}) ON customer_id = source_customer_id""",
    key="customer_id",
    columns="""customer_name email phone city state country customer_type first_order_date last_order_date
               total_lifetime_value order_count active_flag""",
    tracked="email phone city customer_type",
    following="state country last_order_date total_lifetime_value order_count",
)

MERGED_PRODUCTS = _merged_dimension_sql(
    f"SELECT source_product_id AS product_id, * REPLACE (category_standardized AS category) FROM ({CLEAN_PRODUCTS})",
    key="product_id",
    columns="product_name category subcategory unit_cost unit_price margin_percent supplier_id is_discontinued",
    tracked="unit_cost unit_price is_discontinued",
    following="margin_percent",
)

CUSTOMER_VERSIONS = _scd2_versions_sql(
    f"""SELECT source_id AS customer_id, load_timestamp::DATE AS load_day, lower({trim_to_null("email")}) AS email,
               {trim_columns("phone", "city")}, {standardize_code(CUSTOMER_TYPES, "customer_type")} AS customer_type
        FROM stg_customers WHERE {not_blank("source_id", "customer_name")}
        QUALIFY row_number() OVER (
            PARTITION BY source_id, load_day ORDER BY batch_id DESC, source_system DESC, stg_customer_id DESC) = 1""",
    key="customer_id",
    tracked="email, phone, city, customer_type",
)

PRODUCT_VERSIONS = _scd2_versions_sql(
    f"""SELECT product_id, load_timestamp::DATE AS load_day, {nulls_to_zero("unit_cost", "unit_price")},
               {flag("is_discontinued = 'Y'")} AS is_discontinued
        FROM stg_products WHERE {not_blank("product_id")}
        QUALIFY row_number() OVER (
            PARTITION BY product_id, load_day ORDER BY batch_id DESC, stg_product_id DESC) = 1""",
    key="product_id",
    tracked="unit_cost, unit_price, is_discontinued",
)

ORDER_DATE_KEYS = """
SELECT order_id, order_number, order_date, coalesce(strftime(calendar.day, '%Y%m%d')::BIGINT, -1) AS date_sk
FROM ext_orders
LEFT JOIN generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) calendar(day)
       ON calendar.day::DATE = order_date::DATE
"""

CALENDAR_YEARS = "2020 AND 2030"

ASSESSED_LINES = f"""
SELECT l.*, p.cost, p.cost * order_quantity::DECIMAL(20,0) AS cost_amount, gross - cost_amount AS profit_amount,
       CASE WHEN status_code IN ('CANCELLED', 'FAILED') THEN 'EXCLUDED_STATUS'
            WHEN order_date IS NULL OR year(order_date) NOT BETWEEN {CALENDAR_YEARS} THEN 'BAD_DATE'
            WHEN c.source_id IS NULL THEN 'UNKNOWN_CUSTOMER'
            WHEN p.product_id IS NULL THEN 'UNKNOWN_PRODUCT'
            WHEN NOT (fits AND {fits_money("cost_amount", "profit_amount")}) THEN 'OVERFLOW' END AS reason
FROM ({PRICED_VERSIONS}) l
LEFT JOIN ({KNOWN_CUSTOMERS}) c ON c.source_id = l.customer_id
LEFT JOIN (SELECT product_id, coalesce(unit_cost, '0') AS cost FROM ({CURRENT_PRODUCTS})) p
       ON p.product_id = l.product_id
WHERE newest
"""

SALES_FACTS = f"""
SELECT order_id, product_id, customer_id, strftime(order_date, '%Y%m%d')::BIGINT AS date_sk, order_quantity,
       unit_price, discount_percent, discount::DECIMAL(12,2) AS discount_amount,
       net::DECIMAL(12,2) AS subtotal_amount, tax_amount, final::DECIMAL(12,2) AS total_amount,
       cost_amount::DECIMAL(12,2) AS cost_amount, profit_amount::DECIMAL(12,2) AS profit_amount,
       if(markup BETWEEN 0 AND 999.99, markup, 0)::DECIMAL(5,2) AS profit_percent,
       status_code AS order_status, payment_method, order_date AS load_date
FROM (SELECT *, {markup("cost", "unit_price")} AS markup FROM ({ASSESSED_LINES}) WHERE reason IS NULL)
"""

REJECTED_LINES = f"""
SELECT order_id, product_id, batch_id, stg_order_id, customer_id, order_date, reason
FROM ({ASSESSED_LINES}) WHERE reason IS NOT NULL
"""

APPENDED_FACTS = f"""
SELECT order_id, product_id, customer_id, date_sk, total_amount, cost_amount, load_number
FROM (SELECT *, 1 AS load_number FROM ({first_load_sql(SALES_FACTS)}) UNION ALL SELECT *, 2 FROM ({SALES_FACTS}))
QUALIFY load_number = min(load_number) OVER (PARTITION BY order_id, product_id)
"""

SALES_KEYS = f"""
SELECT order_id, product_id, row_number() OVER (ORDER BY load_number, order_id, product_id) AS sales_id, load_number
FROM (SELECT order_id, product_id, if(min(load_timestamp) < TIMESTAMP '2025-01-01', 1, 2) AS load_number
      FROM stg_orders WHERE {not_blank("order_id", "product_id")} GROUP BY ALL)
"""

DAILY_SALES = f"""
SELECT load_date AS agg_date, count(*) AS total_orders, sum(order_quantity) AS total_quantity,
       sum(total_amount) AS total_revenue, sum(cost_amount) AS total_cost, sum(profit_amount) AS total_profit,
       {safe_divide("sum(total_amount)", "count(*)")}::DECIMAL(12,2) AS average_order_value
FROM ({SALES_FACTS}) GROUP BY load_date
"""

MERGED_DAILY_SALES = f"""
WITH earlier AS ({first_load_sql(DAILY_SALES)}), later AS ({DAILY_SALES})
SELECT *, if(agg_date IN (SELECT agg_date FROM earlier), 'UPDATED', 'INSERTED') AS merge_action FROM later
UNION ALL
SELECT *, 'KEPT' FROM earlier WHERE agg_date NOT IN (SELECT agg_date FROM later)
"""

CUSTOMER_METRICS = f"""
SELECT *, sum(daily_revenue) OVER so_far AS month_to_date_revenue,
       (sum(daily_orders) OVER so_far)::BIGINT AS month_to_date_orders
FROM (SELECT customer_id, load_date AS metric_date, sum(total_amount) AS daily_revenue,
             count(DISTINCT order_id) AS daily_orders
      FROM ({SALES_FACTS}) GROUP BY ALL)
WINDOW so_far AS (PARTITION BY customer_id, year(metric_date), month(metric_date) ORDER BY metric_date)
"""

PRODUCT_PERFORMANCE = f"""
SELECT *, try_cast({safe_divide("total_profit * 100", "total_revenue")} AS DECIMAL(5,2)) AS profit_margin
FROM (SELECT product_id, load_date AS metric_date, sum(order_quantity) AS units_sold,
             sum(total_amount) AS total_revenue, sum(profit_amount) AS total_profit
      FROM ({SALES_FACTS}) GROUP BY ALL)
"""

STAR_COUNTS = f"""
WITH facts AS ({SALES_FACTS})
SELECT 'DIM_DATE' AS table_name, 4018::BIGINT AS row_count, NULL::DECIMAL(38,2) AS revenue, 'SUCCESS' AS status
UNION ALL SELECT 'DIM_CUSTOMER', count(*), NULL, 'SUCCESS' FROM ({KNOWN_CUSTOMERS})
UNION ALL SELECT 'DIM_PRODUCT', count(*), NULL, 'SUCCESS' FROM ({CURRENT_PRODUCTS})
UNION ALL SELECT 'FACT_SALES', count(*), {money_sum("total_amount")}, 'SUCCESS' FROM facts
UNION ALL SELECT 'AGG_DAILY_SALES', count(DISTINCT load_date), {money_sum("total_amount")}, 'SUCCESS' FROM facts
"""

SALES_CALENDAR = f"""
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_id, d AS date_value, upper(dayname(d)) AS day_of_week,
       day(d)::INT AS day_of_month, month(d)::INT AS month_num, upper(monthname(d)) AS month_name,
       quarter(d)::INT AS quarter_num, year(d)::INT AS year_num,
       'FY' || year(d + 90) || 'Q' || quarter(d + 90) AS fiscal_quarter, year(d)::INT AS fiscal_year,
       {flag("dayname(d) IN ('Saturday', 'Sunday')")} AS is_weekend,
       {nulls_to_zero("total_orders", "total_revenue", "total_profit")},
       coalesce(sum(s.total_revenue) OVER (PARTITION BY fiscal_quarter ORDER BY d), 0) AS quarter_to_date_revenue
FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS d)
LEFT JOIN ({DAILY_SALES}) s ON agg_date = d
"""
