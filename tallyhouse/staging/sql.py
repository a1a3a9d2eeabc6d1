"""DuckDB reference SQL for the staging loads, used for comparison in tests. Row numbers are excluded."""

from tallyhouse.functions.sql import (
    count_if,
    fits_money,
    flag,
    line_tax,
    line_total,
    trim_to_null,
)

STAGED_CUSTOMERS = f"""
SELECT {trim_to_null("name")} AS customer_name, lower({trim_to_null("email")}) AS email, {trim_to_null("phone")} AS phone,
       {trim_to_null("address")} AS address, {trim_to_null("city")} AS city, {trim_to_null("state")} AS state,
       {trim_to_null("postal_code")} AS zip_code, {trim_to_null("country")} AS country,
       {trim_to_null("customer_segment")} AS customer_type, 'CRM_SALESFORCE' AS source_system,
       nullif(account_id, '') AS source_id, 'Y' AS is_active, 20250301020000 AS batch_id
FROM ext_salesforce_accounts
WHERE ext_salesforce_accounts.is_active = 1 AND created_date >= DATE '2025-01-30'
UNION ALL
SELECT {trim_to_null("kunnm")}, lower({trim_to_null("smtp_addr")}), {trim_to_null("telf1")}, {trim_to_null("stras")}, {trim_to_null("ort01")},
       {trim_to_null("land1")}, {trim_to_null("pstlz")}, {trim_to_null("land1")},
       CASE WHEN ktokd IN ('0001', '0002') THEN 'RETAIL' WHEN ktokd = '0003' THEN 'WHOLESALE' ELSE 'ENTERPRISE' END,
       'ERP_SAP', nullif(kunnr, ''), 'Y', 20250301020000
FROM ext_sap_customers
WHERE {trim_to_null("loevm")} IS NULL
"""

STAGED_CRM_CUSTOMERS = (
    f"SELECT * FROM ({STAGED_CUSTOMERS}) WHERE source_system = 'CRM_SALESFORCE'"
)

STAGED_PRODUCTS = f"""
SELECT nullif(product_code, '') AS product_id, {trim_to_null("product_description")} AS product_name,
       {trim_to_null("product_category")} AS category, {trim_to_null("product_subcategory")} AS subcategory,
       coalesce(standard_cost, '0') AS unit_cost, coalesce(list_price, '0') AS unit_price,
       nullif(supplier_code, '') AS supplier_id, {flag("discontinued_flag = 'Y'")} AS is_discontinued,
       'MASTER_PRODUCT_DB' AS source_system, nullif(ext_products.product_id, '') AS source_id,
       20250301020000 AS batch_id
FROM ext_products
WHERE active_flag = 'Y' OR discontinued_flag = 'N'
"""

SOURCE_LINES = f"""
SELECT nullif(order_number, '') AS order_id, nullif(cust_id, '') AS customer_id, nullif(sku, '') AS product_id,
       h.order_date::DATE AS order_date, quantity AS order_quantity, unit_price,
       {line_total("quantity", "unit_price", "discount_pct")} AS total_amount,
       coalesce(discount_pct, '0') AS discount_percent, {line_tax("quantity", "unit_price")} AS tax_amount,
       order_status AS status, nullif(payment_type, '') AS payment_method, 'OLTP_ORDERS' AS source_system,
       nullif(order_number, '') AS source_id, 20250301020000 AS batch_id
FROM ext_orders h JOIN ext_order_items i ON h.order_id = i.order_id
WHERE order_status NOT IN ('', 'DELETED', 'DRAFT')
"""

ACCEPTED_SOURCE_LINES_SQL = f"""
SELECT * REPLACE (total_amount::DECIMAL(12,2) AS total_amount, tax_amount::DECIMAL(12,2) AS tax_amount)
FROM ({SOURCE_LINES})
WHERE {fits_money("total_amount", "tax_amount")}
"""

STAGED_ORDERS_SQL = (
    f"SELECT * FROM ({ACCEPTED_SOURCE_LINES_SQL}) WHERE order_date >= DATE '2025-01-30'"
)

STAGED_COUNTS_SQL = f"""
SELECT 'STG_CUSTOMERS' AS table_name, 1 AS load_order, 20250301020000 AS batch_id, count(*) AS rows_loaded,
       0::BIGINT AS rows_rejected, 'SUCCESS' AS status
FROM ({STAGED_CUSTOMERS})
UNION ALL
SELECT 'STG_PRODUCTS', 2, 20250301020000, count(*), 0, 'SUCCESS' FROM ({STAGED_PRODUCTS})
UNION ALL
SELECT 'STG_ORDERS', 3, 20250301020000, {count_if("fits")}, {count_if("NOT fits")}, 'SUCCESS'
FROM (SELECT {fits_money("total_amount", "tax_amount")} AS fits FROM ({SOURCE_LINES})
      WHERE order_date >= DATE '2025-01-30')
"""
