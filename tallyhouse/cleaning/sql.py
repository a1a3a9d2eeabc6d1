"""DuckDB reference queries for the intermediate and clean tables, used in tests. Surrogate keys are omitted."""

from tallyhouse.functions.codes import (
    CATEGORIES,
    CUSTOMER_TYPES,
    ORDER_STATUSES,
    PAYMENT_METHODS,
)
from tallyhouse.functions.sql import (
    not_blank,
    fits_money,
    flag,
    markup,
    normalize_code,
    standardize_code,
    trim_columns,
    trim_to_null,
    title_case,
    valid_email,
    valid_phone,
    nulls_to_zero,
)

_CUSTOMER_TEXT = f"""{title_case(trim_to_null("customer_name"))} AS customer_name, lower({trim_to_null("email")}) AS email,
       {trim_columns("phone", "address", "city", "state", "zip_code", "country", "customer_type")}"""

BLANK_FIELD_COUNT = f"""len([field FOR field IN [customer_name, email, phone, address, city, state, zip_code, country]
            IF {trim_to_null("field")} IS NULL])::INT"""

QUALITY_SCORE = f"""(100 - if({valid_email("email")}, 0, 15) - if({valid_phone("phone")}, 0, 10)
        - if({not_blank("address")}, 0, 10) - round(6.25 * {BLANK_FIELD_COUNT}))::INT"""

CLEANSED_CUSTOMERS = f"""
SELECT stg_customer_id AS int_customer_id, {_CUSTOMER_TEXT}, source_system, source_id, batch_id
FROM stg_customers
WHERE {not_blank("stg_customers.customer_name", "source_id")}
"""

CLEANSED_PRODUCTS = f"""
SELECT stg_product_id AS int_product_id, product_id, {trim_columns("product_name", "category", "subcategory")},
       {nulls_to_zero("unit_cost", "unit_price")}, {trim_columns("supplier_id")}, is_discontinued, source_system, source_id,
       batch_id
FROM stg_products
WHERE {not_blank("product_id")}
"""

LATEST_ORDERS_PER_BATCH = f"""
SELECT * FROM stg_orders WHERE {not_blank("order_id")}
QUALIFY row_number() OVER (PARTITION BY batch_id, order_id ORDER BY stg_order_id DESC) = 1
"""

CLEANSED_ORDERS = f"""
SELECT batch_id, order_id, stg_order_id AS int_order_id, customer_id, product_id, order_date,
       {nulls_to_zero("order_quantity", "unit_price", "total_amount", "discount_percent", "tax_amount")},
       CASE WHEN {normalize_code("status")} IN ('COMPLETE', 'COMPLETED', 'SHIPPED') THEN 'COMPLETED'
            WHEN {normalize_code("status")} IN ('CANCELLED', 'CANCELED') THEN 'CANCELLED'
            ELSE coalesce({trim_to_null("status")}, 'UNKNOWN') END AS status,
       {trim_columns("payment_method")}, source_system, source_id
FROM ({LATEST_ORDERS_PER_BATCH})
"""

CLEANSED_COUNTS = f"""
SELECT batch_id, 'CLEANING' AS run_type, 'SUCCESS' AS run_status,
       (SELECT count(*) FROM ({CLEANSED_CUSTOMERS}) c WHERE c.batch_id = b.batch_id) AS clean_customers_transformed,
       (SELECT count(*) FROM ({CLEANSED_PRODUCTS}) p WHERE p.batch_id = b.batch_id) AS clean_products_transformed,
       (SELECT count(*) FROM ({CLEANSED_ORDERS}) o WHERE o.batch_id = b.batch_id) AS clean_orders_transformed
FROM (SELECT batch_id FROM stg_customers UNION SELECT batch_id FROM stg_products
      UNION SELECT batch_id FROM stg_orders) b
"""

KNOWN_CUSTOMERS = f"SELECT DISTINCT source_id FROM stg_customers WHERE {not_blank('customer_name', 'source_id')}"

CURRENT_CUSTOMERS = f"""
SELECT * FROM stg_customers WHERE {not_blank("customer_name", "source_id")}
QUALIFY row_number() OVER (
    PARTITION BY source_id ORDER BY batch_id DESC, source_system DESC, stg_customer_id DESC) = 1
"""

CURRENT_PRODUCTS = f"""
SELECT * FROM stg_products WHERE {not_blank("product_id")}
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_id DESC, stg_product_id DESC) = 1
"""

CURRENT_LINES = f"""
SELECT * FROM stg_orders WHERE {not_blank("order_id", "product_id")}
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY batch_id DESC, stg_order_id DESC) = 1
"""

IS_VOID = f"{normalize_code('status')} IN ('CANCELLED', 'CANCEL', 'REFUNDED', 'FAILED', 'ERROR')"

SOLD_LINES = f"SELECT * FROM ({CURRENT_LINES}) WHERE NOT {IS_VOID}"

CLEAN_CUSTOMERS = f"""
SELECT source_id AS source_customer_id, {_CUSTOMER_TEXT}, {flag(valid_email("email"))} AS email_valid,
       {flag(valid_phone("phone"))} AS phone_valid,
       {standardize_code(CUSTOMER_TYPES, "customer_type")} AS customer_type_standardized, source_system, is_active,
       {QUALITY_SCORE} AS data_quality_score
FROM ({CURRENT_CUSTOMERS})
"""

CLEAN_PRODUCTS = f"""
SELECT product_id AS source_product_id, product_name, category,
       {standardize_code(CATEGORIES, "category")} AS category_standardized, subcategory, unit_cost, unit_price,
       {flag("unit_cost > 0")} AS cost_valid, {flag("unit_price > unit_cost")} AS price_valid,
       coalesce(try_cast({markup("unit_cost", "unit_price")} AS DECIMAL(5,2)), '0') AS margin_percent,
       supplier_id, {flag("is_discontinued = 'Y'")} AS is_discontinued
FROM (SELECT product_id, is_discontinued, {trim_columns("product_name", "category", "subcategory", "supplier_id")},
             {nulls_to_zero("unit_cost", "unit_price")}
      FROM ({CURRENT_PRODUCTS}))
"""

PRICED_VERSIONS = f"""
SELECT *, order_quantity::DECIMAL(20,0) * unit_price AS gross,
       round(gross * discount_percent * 0.01, 2) AS discount, gross - discount AS net, net + tax_amount AS final,
       {fits_money("gross", "discount", "net", "final")} AS fits,
       row_number() OVER (PARTITION BY order_id, product_id ORDER BY batch_id DESC, stg_order_id DESC) = 1 AS newest
FROM (SELECT DISTINCT batch_id, stg_order_id, order_id, customer_id, product_id, order_date,
             {nulls_to_zero("order_quantity", "unit_price", "discount_percent", "tax_amount")},
             {standardize_code(ORDER_STATUSES, "status")} AS status_code,
             {standardize_code(PAYMENT_METHODS, "payment_method")} AS payment_method
      FROM stg_orders WHERE {not_blank("order_id", "product_id")})
"""

CLEAN_ORDERS = f"""
SELECT batch_id, stg_order_id, order_id, customer_id,
       {flag(f"customer_id IN ({KNOWN_CUSTOMERS})")} AS customer_known, product_id, order_date,
       month(order_date)::INT AS order_month, year(order_date)::INT AS order_year, order_quantity, unit_price,
       gross::DECIMAL(12,2) AS total_amount, discount_percent, discount::DECIMAL(12,2) AS discount_amount,
       net::DECIMAL(12,2) AS net_amount, tax_amount, final::DECIMAL(12,2) AS final_amount, status_code,
       payment_method, {flag("NOT newest")} AS is_duplicate
FROM ({PRICED_VERSIONS})
WHERE fits
"""
