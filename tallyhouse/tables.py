"""Definitions of the tables that the library reads or writes, grouped by layer."""

from __future__ import annotations

from tallyhouse.sources.table import Table

# Source extracts: current snapshots of the CRM, the ERP, the product master and the order system.

CRM_ACCOUNTS = Table(
    "ext_salesforce_accounts",
    """account_id string, name string, email string, phone string, address string, city string, state string,
    postal_code string, country string, customer_segment string, is_active int, created_date date""",
    key=("account_id",),
)
ERP_CUSTOMERS = Table(
    "ext_sap_customers",
    """kunnr string, kunnm string, smtp_addr string, telf1 string, stras string, ort01 string, land1 string,
    pstlz string, ktokd string, loevm string""",
    key=("kunnr",),
)
PRODUCT_MASTER = Table(
    "ext_products",
    """product_code string, product_id string, product_description string, product_category string,
    product_subcategory string, standard_cost decimal(12,2), list_price decimal(12,2), supplier_code string,
    discontinued_flag string, active_flag string""",
    key=("product_code",),
)
ORDER_HEADERS = Table(
    "ext_orders",
    """order_id bigint, order_number string, cust_id string, order_date timestamp_ntz,
    discount_pct decimal(5,2), order_status string, payment_type string""",
    key=("order_id",),
)
ORDER_ITEMS = Table(
    "ext_order_items",
    "order_id bigint, sku string, quantity decimal(10,0), unit_price decimal(12,2)",
)
EXTRACT_TABLES = (
    CRM_ACCOUNTS,
    ERP_CUSTOMERS,
    PRODUCT_MASTER,
    ORDER_HEADERS,
    ORDER_ITEMS,
)

# Staging: per-batch snapshots of the sources. The key also orders the rows: a higher key means a later row.
# Rows with equal keys are exact duplicates.

STG_CUSTOMERS = Table(
    "stg_customers",
    """stg_customer_id bigint, customer_name string, email string, phone string, address string, city string,
    state string, zip_code string, country string, customer_type string, source_system string,
    source_id string, load_timestamp timestamp_ntz, is_active string, batch_id bigint""",
    key=("batch_id", "source_system", "stg_customer_id"),
    defaults={"is_active": "'Y'"},
    sections="batch",
)
STG_PRODUCTS = Table(
    "stg_products",
    """stg_product_id bigint, product_id string, product_name string, category string, subcategory string,
    unit_cost decimal(12,2), unit_price decimal(12,2), supplier_id string, is_discontinued string,
    source_system string, source_id string, load_timestamp timestamp_ntz, batch_id bigint""",
    key=("batch_id", "stg_product_id"),
    defaults={"is_discontinued": "'N'"},
    sections="batch",
)
_STAGED_ORDER_DDL = """stg_order_id bigint, order_id string, customer_id string, product_id string, order_date date,
    order_quantity decimal(10,0), unit_price decimal(12,2), total_amount decimal(12,2),
    discount_percent decimal(5,2), tax_amount decimal(12,2), status string, payment_method string,
    source_system string, source_id string, load_timestamp timestamp_ntz, batch_id bigint"""
STG_ORDER_REJECTS = Table("stg_order_rejects", f"{_STAGED_ORDER_DDL}, reason string")
STG_ORDERS = Table(
    "stg_orders",
    _STAGED_ORDER_DDL,
    key=("batch_id", "stg_order_id"),
    quarantine=STG_ORDER_REJECTS,
    sections="batch",
)
STAGING = (STG_CUSTOMERS, STG_PRODUCTS, STG_ORDERS)

# Intermediate tables: each batch with its text and numeric columns normalized.

INT_CUSTOMERS = Table(
    "int_customers",
    """int_customer_id bigint, customer_name string, email string, phone string, address string, city string,
    state string, zip_code string, country string, customer_type string, source_system string,
    source_id string, batch_id bigint""",
)
INT_PRODUCTS = Table(
    "int_products",
    """int_product_id bigint, product_id string, product_name string, category string, subcategory string,
    unit_cost decimal(12,2), unit_price decimal(12,2), supplier_id string, is_discontinued string,
    source_system string, source_id string, batch_id bigint""",
)
INT_ORDERS = Table(
    "int_orders",
    """batch_id bigint, order_id string, int_order_id bigint, customer_id string, product_id string,
    order_date date, order_quantity decimal(10,0), unit_price decimal(12,2), total_amount decimal(12,2),
    discount_percent decimal(5,2), tax_amount decimal(12,2), status string, payment_method string,
    source_system string, source_id string""",
    key=("batch_id", "order_id"),
)

# Clean layer: one current row per customer and product, and every version of every order line.

CLEAN_CUSTOMERS = Table(
    "clean_customers",
    """clean_customer_id bigint, source_customer_id string, customer_name string, email string,
    email_valid string, phone string, phone_valid string, address string, city string, state string,
    zip_code string, country string, customer_type string, customer_type_standardized string,
    source_system string, is_active string, data_quality_score int, batch_id bigint""",
    key=("source_customer_id",),
)
CLEAN_PRODUCTS = Table(
    "clean_products",
    """clean_product_id bigint, source_product_id string, product_name string, category string,
    category_standardized string, subcategory string, unit_cost decimal(12,2), unit_price decimal(12,2),
    cost_valid string, price_valid string, margin_percent decimal(5,2), supplier_id string,
    is_discontinued string, batch_id bigint""",
    key=("source_product_id",),
)
_CLEAN_ORDER_DDL = """batch_id bigint, stg_order_id bigint, order_id string, customer_id string, customer_known string,
    product_id string, order_date date, order_month int, order_year int, order_quantity decimal(10,0),
    unit_price decimal(12,2), total_amount decimal(12,2), discount_percent decimal(5,2),
    discount_amount decimal(12,2), net_amount decimal(12,2), tax_amount decimal(12,2),
    final_amount decimal(12,2), status_code string, payment_method string, is_duplicate string,
    clean_order_id bigint"""
CLEAN_ORDER_REJECTS = Table("clean_order_rejects", f"{_CLEAN_ORDER_DDL}, reason string")
CLEAN_ORDERS = Table(
    "clean_orders",
    _CLEAN_ORDER_DDL,
    key=("batch_id", "stg_order_id"),
    ranged_by="order_date",
    quarantine=CLEAN_ORDER_REJECTS,
    sections="month",
    final_when="is_duplicate = 'Y' AND customer_known = 'Y'",
    identity="clean_order_id",
)

# Star schema.

LINE_KEY = ("order_id", "product_id")
_VALIDITY_DDL = "effective_date date, end_date date, is_current string"
# When the dimension member was first inserted, and the batch that last wrote it.
_AUDIT_COLUMNS_DDL = "created_date timestamp_ntz, changed_batch_id bigint"
_CURRENT_VERSION_DEFAULTS = {"end_date": "'9999-12-31'", "is_current": "'Y'"}

DIM_DATE = Table(
    "dim_date",
    """date_id bigint, date_value date, day_of_week string, day_of_month int, month_num int, month_name string,
    quarter_num int, year_num int, fiscal_quarter string, fiscal_year int, is_weekend string,
    is_holiday string, holiday_name string""",
    key=("date_id",),
    defaults={"is_holiday": "'N'", "holiday_name": "NULL"},
)
DIM_CUSTOMER = Table(
    "dim_customer",
    f"""customer_sk bigint, customer_id string, customer_name string, email string, phone string, city string,
    state string, country string, customer_type string, first_order_date date, last_order_date date,
    total_lifetime_value decimal(38,2), order_count bigint, active_flag string, source_system string,
    {_VALIDITY_DDL}, {_AUDIT_COLUMNS_DDL}""",
    key=("customer_id",),
    defaults={"active_flag": "'Y'", **_CURRENT_VERSION_DEFAULTS},
)
DIM_PRODUCT = Table(
    "dim_product",
    f"""product_sk bigint, product_id string, product_name string, category string, subcategory string,
    unit_cost decimal(12,2), unit_price decimal(12,2), margin_percent decimal(5,2), supplier_id string,
    is_discontinued string, {_VALIDITY_DDL}, {_AUDIT_COLUMNS_DDL}""",
    key=("product_id",),
    defaults=_CURRENT_VERSION_DEFAULTS,
)
FACT_REJECTS = Table(
    "fact_rejects",
    """order_id string, product_id string, batch_id bigint, stg_order_id bigint, customer_id string,
    load_date date, order_quantity decimal(10,0), unit_price decimal(12,2), discount_percent decimal(5,2),
    tax_amount decimal(12,2), order_status string, payment_method string, reason string""",
    key=LINE_KEY,
)
TRIAL_REJECTS = FACT_REJECTS.variant("fact_trial_rejects")
FACT_SALES = Table(
    "fact_sales",
    """order_id string, product_id string, customer_id string, customer_sk bigint, product_sk bigint,
    date_sk bigint, order_quantity decimal(10,0), unit_price decimal(12,2), discount_percent decimal(5,2),
    discount_amount decimal(12,2), subtotal_amount decimal(12,2), tax_amount decimal(12,2),
    total_amount decimal(12,2), cost_amount decimal(12,2), profit_amount decimal(12,2),
    profit_percent decimal(5,2), order_status string, payment_method string, load_date date,
    batch_id bigint, stg_order_id bigint, posted_batch_id bigint, sales_id bigint""",
    key=LINE_KEY,
    ranged_by="load_date",
    quarantine=FACT_REJECTS,
    sections="month",
    identity="sales_id",
)
SALES_KEYS = Table(
    "sales_keys",
    "order_id string, product_id string, sales_id bigint, load_number int",
    key=LINE_KEY,
)

# SCD Type 2 history tables, and the daily snapshots they are built from.

_CUSTOMER_STATE_DDL = "email string, phone string, city string, customer_type string"
_PRODUCT_STATE_DDL = (
    "unit_cost decimal(12,2), unit_price decimal(12,2), is_discontinued string"
)
CUSTOMER_STATES = Table(
    "customer_states",
    f"""customer_id string, load_day date, {_CUSTOMER_STATE_DDL},
    batch_id bigint, source_system string, stg_customer_id bigint""",
)
PRODUCT_STATES = Table(
    "product_states",
    f"product_id string, load_day date, {_PRODUCT_STATE_DDL}, batch_id bigint, stg_product_id bigint",
)
CUSTOMER_HISTORY = Table(
    "customer_history",
    f"customer_id string, version_number int, {_CUSTOMER_STATE_DDL}, {_VALIDITY_DDL}",
    key=("customer_id", "version_number"),
)
PRODUCT_HISTORY = Table(
    "product_history",
    f"product_id string, version_number int, {_PRODUCT_STATE_DDL}, {_VALIDITY_DDL}",
    key=("product_id", "version_number"),
)

# Aggregates of the fact table.

AGG_DAILY_SALES = Table(
    "agg_daily_sales",
    """agg_date date, total_orders bigint, total_quantity decimal(38,0), total_revenue decimal(38,2),
    total_cost decimal(38,2), total_profit decimal(38,2), average_order_value decimal(12,2)""",
    key=("agg_date",),
)
AGG_CUSTOMER_METRICS = Table(
    "agg_customer_metrics",
    """customer_id string, metric_date date, daily_revenue decimal(38,2), daily_orders bigint,
    month_to_date_revenue decimal(38,2), month_to_date_orders bigint""",
    key=("customer_id", "metric_date"),
)
AGG_PRODUCT_PERFORMANCE = Table(
    "agg_product_performance",
    """product_id string, metric_date date, units_sold decimal(38,0), total_revenue decimal(38,2),
    total_profit decimal(38,2), profit_margin decimal(5,2)""",
    key=("product_id", "metric_date"),
)

# Staged order lines archived beyond the staging retention period: by order date, and by load month.

ORDER_ARCHIVE = Table("order_archive", _STAGED_ORDER_DDL, ranged_by="order_date")
PUBLISHED_LINES = Table(
    "published_lines", f"{_STAGED_ORDER_DDL}, attempt int", key=("batch_id", *LINE_KEY)
)
PUBLISH_ATTEMPTS = Table(
    "publish_attempts", "attempt int, started timestamp_ntz", key=("attempt",)
)

# Log tables. Each is keyed by an ID that increases in write order.

ERROR_LOG = Table(
    "error_log",
    """error_id bigint, procedure_name string, error_code string, error_message string, error_context string,
    record_count bigint, error_timestamp timestamp_ntz, status string, notes string, created_by string""",
    key=("error_id",),
    defaults={"created_by": "current_user()"},
)
AUDIT_LOG = Table(
    "audit_log",
    """audit_id bigint, procedure_name string, action string, table_name string, records_affected bigint,
    execution_start timestamp_ntz, execution_end timestamp_ntz, duration_seconds bigint, status string,
    created_by string""",
    key=("audit_id",),
)
QUALITY_METRICS = Table(
    "data_quality_metrics",
    """quality_id bigint, check_date date, table_name string, check_name string, records_checked bigint,
    records_passed bigint, records_failed bigint, pass_percentage decimal(5,2), status string, notes string""",
    key=("quality_id",),
    defaults={"records_failed": "records_checked - records_passed"},
)
RUN_STATISTICS = Table(
    "run_statistics",
    """run_id bigint, run_date date, run_time timestamp_ntz, run_type string, stg_customers_loaded bigint,
    stg_orders_loaded bigint, stg_products_loaded bigint, clean_customers_transformed bigint,
    clean_orders_transformed bigint, clean_products_transformed bigint, fact_sales_records bigint,
    dim_customer_records bigint, dim_product_records bigint, total_errors bigint, total_warnings bigint,
    total_duration_minutes decimal(14,2), next_run_date timestamp_ntz, run_status string, notes string,
    batch_id bigint, fact_revenue decimal(38,2), agg_daily_records bigint""",
    key=("run_id",),
)
LOG_TABLES = (ERROR_LOG, AUDIT_LOG, QUALITY_METRICS, RUN_STATISTICS)

# All tables maintained by the batch jobs.
WAREHOUSE_TABLES = (
    *STAGING,
    *(INT_CUSTOMERS, INT_PRODUCTS, INT_ORDERS),
    *(CLEAN_CUSTOMERS, CLEAN_PRODUCTS, CLEAN_ORDERS),
    *(DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, TRIAL_REJECTS, SALES_KEYS),
    *(CUSTOMER_STATES, PRODUCT_STATES, CUSTOMER_HISTORY, PRODUCT_HISTORY),
    *(AGG_DAILY_SALES, AGG_CUSTOMER_METRICS, AGG_PRODUCT_PERFORMANCE),
    *(ORDER_ARCHIVE, PUBLISHED_LINES, PUBLISH_ATTEMPTS),
    *LOG_TABLES,
)
