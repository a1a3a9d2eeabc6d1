"""DuckDB SQL reference implementations of the data quality reports, used for comparison in tests."""

from tallyhouse.cleaning.sql import (
    BLANK_FIELD_COUNT,
    CLEAN_CUSTOMERS,
    CLEAN_ORDERS,
    CURRENT_PRODUCTS,
    QUALITY_SCORE,
)
from tallyhouse.functions.codes import (
    CATEGORIES,
    CUSTOMER_TYPES,
    ORDER_STATUSES,
    PAYMENT_METHODS,
)
from tallyhouse.functions.sql import (
    count_if,
    not_blank,
    flag,
    line_tax,
    line_total,
    markup,
    money_sum,
    safe_divide,
    normalize_code,
    standardize_code,
    trim_columns,
    valid_email,
    valid_phone,
)
from tallyhouse.quality.constraints import SOURCE_MAX_LENGTHS
from tallyhouse.reporting.sql import ASSESSED_LINES, SALES_FACTS
from tallyhouse.tables import EXTRACT_TABLES

CONTACT_VALIDATION = f"""
SELECT batch_id, source_system, stg_customer_id, source_id, {flag(valid_email("email"))} AS email_valid,
       {flag(valid_phone("phone"))} AS phone_valid
FROM (SELECT DISTINCT * FROM stg_customers)
"""

POSTAL_CODE_VALIDATION = f"""
SELECT *, if(CASE WHEN zip_code IS NULL THEN false
                  WHEN country = 'US' THEN regexp_full_match(zip_code, '[0-9]{{5}}(-[0-9]{{4}})?')
                  WHEN country = 'CA' THEN regexp_full_match(zip_code, '[A-Z][0-9][A-Z] ?[0-9][A-Z][0-9]')
                  WHEN country = 'UK' THEN length(zip_code) BETWEEN 6 AND 8
                  ELSE true END, 'Y', 'N') AS zip_valid
FROM (SELECT DISTINCT batch_id, source_system, stg_customer_id, {trim_columns("country", "zip_code")} FROM stg_customers)
"""

CUSTOMER_SCORES = f"""
SELECT batch_id, source_system, stg_customer_id, {BLANK_FIELD_COUNT} AS null_count,
       {QUALITY_SCORE} AS data_quality_score
FROM (SELECT DISTINCT * FROM stg_customers)
"""

RANGE_VALIDATION = f"""
SELECT batch_id, stg_order_id, {flag("order_date BETWEEN DATE '2020-01-01' AND DATE '2025-03-01'")} AS date_valid,
       {flag("order_quantity BETWEEN 1 AND 10000")} AS quantity_valid, {flag("unit_price > 0")} AS price_valid,
       {flag("discount_percent BETWEEN 0 AND 100")} AS discount_valid,
       {flag("date_valid || quantity_valid || price_valid || discount_valid = 'YYYY'")} AS all_valid
FROM (SELECT DISTINCT * FROM stg_orders)
"""

PRICING_VALIDATION = f"""
SELECT * EXCLUDE (reason), {flag("reason = 'OK'")} AS pricing_valid, reason
FROM (SELECT batch_id, stg_product_id, product_id,
             if(unit_cost > 0 AND unit_price > 0, {markup("unit_cost", "unit_price")}, NULL)::DECIMAL(18,2)
                 AS markup_percent,
             CASE WHEN unit_cost IS NULL OR unit_price IS NULL THEN 'MISSING'
                  WHEN unit_cost <= 0 OR unit_price <= 0 THEN 'NOT_POSITIVE'
                  WHEN unit_price <= unit_cost THEN 'NOT_ABOVE_COST'
                  WHEN markup_percent > 999.99 THEN 'OVERFLOW'
                  WHEN markup_percent < 10 THEN 'LOW_MARKUP'
                  ELSE 'OK' END AS reason
      FROM (SELECT DISTINCT * FROM stg_products))
"""

AMOUNT_MISMATCHES = f"""
SELECT batch_id, stg_order_id, order_id, total_amount,
       {line_total("order_quantity", "unit_price", "discount_percent")}::DECIMAL(38,2) AS expected_total,
       tax_amount, {line_tax("order_quantity", "unit_price")}::DECIMAL(38,2) AS expected_tax,
       CASE WHEN tax_amount IS NOT DISTINCT FROM expected_tax THEN 'TOTAL'
            WHEN total_amount IS NOT DISTINCT FROM expected_total THEN 'TAX' ELSE 'BOTH' END AS mismatch
FROM (SELECT DISTINCT * FROM stg_orders)
WHERE total_amount IS DISTINCT FROM expected_total OR tax_amount IS DISTINCT FROM expected_tax
"""

DUPLICATE_FLAGS = f"""
WITH amounts AS (SELECT DISTINCT *, (total_amount + tax_amount)::DECIMAL(13,2) AS final_amount FROM stg_orders)
SELECT a.batch_id, a.stg_order_id, a.order_id, a.final_amount, {flag("count(b.batch_id) > 0")} AS is_duplicate,
       min(b.batch_id) AS first_batch_id
FROM amounts a LEFT JOIN amounts b
  ON a.customer_id = b.customer_id AND a.order_id = b.order_id AND a.order_date = b.order_date
 AND a.final_amount = b.final_amount AND b.batch_id < a.batch_id AND {not_blank("b.customer_id", "b.order_id")}
GROUP BY ALL
"""

CUSTOMER_TYPE_SPELLINGS = f"""
SELECT {normalize_code("customer_type")} AS spelling, {standardize_code(CUSTOMER_TYPES, "customer_type")} AS standard_type,
       count(*) AS row_count
FROM stg_customers GROUP BY ALL
"""

CATEGORY_SPELLINGS = f"""
SELECT {normalize_code("category")} AS spelling, {standardize_code(CATEGORIES, "category")} AS standard_category,
       count(*) AS row_count
FROM stg_products GROUP BY ALL
"""

PAYMENT_SPELLINGS = f"""
SELECT {normalize_code("payment_method")} AS spelling, {standardize_code(PAYMENT_METHODS, "payment_method")} AS standard_method,
       count(*) AS row_count, {money_sum("total_amount")} AS total_amount
FROM stg_orders GROUP BY ALL
"""

STATUS_SPELLINGS = f"""
SELECT {normalize_code("status")} AS spelling, {standardize_code(ORDER_STATUSES, "status")} AS standard_status,
       count(*) AS row_count, count(DISTINCT order_id) FILTER (WHERE {not_blank("order_id")}) AS order_count
FROM stg_orders GROUP BY ALL
"""

TEXT_PROFILE = " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       {count_if(f"{column} IS NULL")} AS null_count, {count_if(f"trim({column}, ' ') = ''")} AS blank_count,
       {count_if(f"{not_blank(column)} AND ({column} LIKE ' %' OR {column} LIKE '% ')")} AS padded_count,
       count(DISTINCT {column}) AS distinct_count, max(length({column}))::INT AS max_length,
       first({column} ORDER BY frequency DESC, {column}) FILTER (WHERE {not_blank(column)}) AS top_value,
       coalesce(max(frequency) FILTER (WHERE {not_blank(column)}), 0) AS top_count
FROM (SELECT {column}, count(*) OVER (PARTITION BY {column}) AS frequency FROM {table.name})
""" for table in EXTRACT_TABLES for column in table.text_columns)

PRODUCT_CHANGES = f"""
WITH staged AS (
    SELECT product_id, coalesce(unit_cost, '0') AS old_cost, coalesce(unit_price, '0') AS old_price,
           {flag("is_discontinued = 'Y'")} AS old_discontinued
    FROM ({CURRENT_PRODUCTS})
), listed AS (
    SELECT product_code AS product_id, coalesce(standard_cost, '0') AS new_cost,
           coalesce(list_price, '0') AS new_price, {flag("discontinued_flag = 'Y'")} AS new_discontinued
    FROM ext_products WHERE {not_blank("product_code")}
    QUALIFY row_number() OVER (
        PARTITION BY product_code ORDER BY new_cost DESC, new_price DESC, new_discontinued DESC) = 1
)
SELECT product_id,
       CASE WHEN old_cost IS NULL THEN 'NEW' WHEN new_cost IS NULL THEN 'GONE' ELSE 'CHANGED' END AS change_type,
       old_cost, new_cost, old_price, new_price, old_discontinued, new_discontinued
FROM staged FULL JOIN listed USING (product_id)
WHERE (old_cost, old_price, old_discontinued) IS DISTINCT FROM (new_cost, new_price, new_discontinued)
"""

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, if({not_blank(f"{key}::VARCHAR")}, {key}::VARCHAR, '') AS key_value,
       count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
       CASE WHEN key_value = '' THEN 'MISSING' WHEN distinct_rows = 1 THEN 'REPEATED' ELSE 'CONFLICT' END AS violation
FROM {table} whole_row GROUP BY key_value HAVING key_value = '' OR count(*) > 1
"""
    for table, key in (
        ("ext_salesforce_accounts", "account_id"),
        ("ext_sap_customers", "kunnr"),
        ("ext_products", "product_code"),
        ("ext_orders", "order_id"),
    )
)

ORPHANS = " UNION ALL ".join(
    f"""
SELECT '{relation}' AS relation, {column}::VARCHAR AS missing_key, count(*) AS child_rows
FROM {child} ANTI JOIN ({parents}) parents(id) ON id = {column}
WHERE {not_blank(f"{column}::VARCHAR")} GROUP BY ALL
"""
    for relation, child, column, parents in (
        (
            "ITEM_ORDER",
            "ext_order_items",
            "order_id",
            "SELECT order_id FROM ext_orders",
        ),
        (
            "ITEM_PRODUCT",
            "ext_order_items",
            "sku",
            "SELECT product_code FROM ext_products",
        ),
        (
            "ORDER_CUSTOMER",
            "ext_orders",
            "cust_id",
            "SELECT account_id FROM ext_salesforce_accounts UNION SELECT kunnr FROM ext_sap_customers",
        ),
        (
            "STAGED_CUSTOMER",
            "stg_orders",
            "customer_id",
            "SELECT source_id FROM stg_customers",
        ),
        (
            "STAGED_PRODUCT",
            "stg_orders",
            "product_id",
            "SELECT product_id FROM stg_products",
        ),
    )
)

LENGTH_REPORT = " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, {limit} AS max_allowed,
       count({column}) AS values_checked, {count_if(f"length({column}) > {limit}")} AS too_long,
       max(length({column}))::INT AS longest, if(too_long = 0, 'PASS', 'FAIL') AS status
FROM {table.name}
""" for table, limits in SOURCE_MAX_LENGTHS.items() for column, limit in limits.items())

CUSTOMER_REACHABILITY = f"""
SELECT 'STG_CUSTOMERS' AS table_name, 'CUSTOMER_VALIDATION' AS check_name, checked AS records_checked,
       passed AS records_passed, checked - passed AS records_failed,
       {safe_divide("100 * passed", "checked")}::DECIMAL(5,2) AS pass_percentage,
       if(checked > 0 AND passed >= 0.95 * checked, 'PASS', 'FAIL') AS status
FROM (SELECT count(*) AS checked,
             {count_if(f"{not_blank('customer_name')} AND ({valid_email('email')} OR {valid_phone('phone')})")} AS passed
      FROM stg_customers)
"""

STAGING_SUMMARY = f"""
SELECT *, {safe_divide("100 * valid_customers", "total_customers", places=1)}::DECIMAL(4,1) AS valid_percent,
       (SELECT count(*) FROM stg_orders) AS total_orders, (SELECT count(*) FROM stg_products) AS total_products,
       valid_customers < 0.95 * total_customers AS warning
FROM (SELECT count(*) AS total_customers, {count_if(not_blank("customer_name", "source_id"))} AS valid_customers
      FROM stg_customers)
"""

IS_COMPLETE_ORDER = (
    f"{not_blank('order_id', 'customer_id')} AND order_quantity > 0 AND unit_price > 0"
)

COMPLETENESS_GRADES = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, 'COMPLETENESS_CHECK' AS check_name, *,
       coalesce({safe_divide("100 * records_passed", "records_checked")}, 0)::DECIMAL(5,2) AS pass_percentage,
       if(pass_percentage >= 95, 'PASS', 'FAIL') AS status
FROM (SELECT count(*) AS records_checked, {count_if(rule)} AS records_passed FROM {relation})
"""
    for name, relation, rule in (
        ("STG_CUSTOMERS", "stg_customers", not_blank("customer_name", "source_id")),
        ("STG_ORDERS", "stg_orders", IS_COMPLETE_ORDER),
        (
            "STG_PRODUCTS",
            "stg_products",
            f"{not_blank('product_name')} AND unit_price > 0",
        ),
        ("CLEAN_CUSTOMERS", f"({CLEAN_CUSTOMERS})", "data_quality_score >= 70"),
        ("FACT_SALES", f"({SALES_FACTS})", "total_amount > 0"),
    )
)

COUNT_VARIANCES = f"""
SELECT *, abs(staging_count - clean_count) AS count_variance,
       if(entity = 'CUSTOMERS', {safe_divide("100 * count_variance", "staging_count")}, NULL)::DECIMAL(5,2)
           AS variance_percent,
       entity = 'CUSTOMERS' AND count_variance > 0.05 * staging_count AS alert
FROM (SELECT 'CUSTOMERS' AS entity, batch_id, count(*) AS staging_count,
             count(DISTINCT source_id) FILTER (WHERE {not_blank("source_id", "customer_name")}) AS clean_count
      FROM stg_customers GROUP BY ALL
      UNION ALL
      SELECT 'ORDERS', batch_id, count(*),
             count(DISTINCT (order_id, product_id)) FILTER (WHERE {not_blank("order_id", "product_id")})
      FROM stg_orders GROUP BY ALL
      UNION ALL
      SELECT 'PRODUCTS', batch_id, count(*), count(DISTINCT product_id) FILTER (WHERE {not_blank("product_id")})
      FROM stg_products GROUP BY ALL)
"""

REVENUE_VARIANCE = f"""
SELECT clean_orders, fact_orders, abs(clean_orders - fact_orders) AS count_variance, clean_revenue, fact_revenue,
       abs(clean_revenue - fact_revenue) AS revenue_variance, revenue_variance * 100 > clean_revenue AS alert
FROM (SELECT count(*) AS clean_orders, {money_sum("final_amount")} AS clean_revenue
      FROM ({CLEAN_ORDERS}) WHERE is_duplicate = 'N')
POSITIONAL JOIN (SELECT count(*) AS fact_orders, {money_sum("total_amount")} AS fact_revenue FROM ({SALES_FACTS}))
"""

REVENUE_BY_OUTCOME = f"""
SELECT * EXCLUDE (month_lines), {safe_divide("100 * line_count", "month_lines")}::DECIMAL(5,2) AS line_percent
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, coalesce(reason, 'FACT') AS outcome,
             count(*) AS line_count, {money_sum("final")} AS revenue,
             sum(count(*)) OVER (PARTITION BY order_month) AS month_lines
      FROM ({ASSESSED_LINES}) WHERE fits GROUP BY order_month, outcome)
"""
