"""Definitions of the tables maintained by the streaming jobs."""

from __future__ import annotations

from tallyhouse.sources.table import Table
from tallyhouse.tables import LINE_KEY, STG_CUSTOMERS, STG_ORDER_REJECTS, STG_ORDERS

LIVE_ORDERS = STG_ORDERS.variant(
    "live_stg_orders",
    quarantine=STG_ORDER_REJECTS.variant("live_stg_order_rejects"),
    sections=None,
)
ORDER_DELIVERIES = Table(
    "order_deliveries",
    "order_id bigint, order_number string, cust_id string, order_date timestamp_ntz, order_status string",
)
ORDER_COMPLETENESS = Table(
    "order_completeness",
    """order_id bigint, header_rows bigint, line_rows bigint, order_date timestamp_ntz,
    gross_amount decimal(38,2), order_state string, micro_batch bigint""",
    key=("order_id",),
)
BATCH_QUALITY = Table(
    "batch_quality",
    """batch_id bigint, records_checked bigint, records_passed bigint, records_failed bigint,
    pass_percentage decimal(5,2), status string, micro_batch bigint""",
    key=("batch_id",),
)

LIVE_LINES = Table(
    "live_lines",
    """order_id string, product_id string, batch_id bigint, stg_order_id bigint, sale_date date,
    quantity decimal(10,0), revenue decimal(13,2), micro_batch bigint""",
    key=LINE_KEY,
)
LIVE_DAILY_SALES = Table(
    "live_daily_sales",
    """agg_date date, total_orders bigint, total_quantity decimal(38,0), total_revenue decimal(38,2),
    average_order_value decimal(13,2), micro_batch bigint""",
    key=("agg_date",),
)

LIVE_CUSTOMERS = Table(
    "live_customers",
    """customer_id string, customer_name string, email string, phone string, city string, country string,
    source_system string, batch_id bigint, first_loaded timestamp_ntz, stg_customer_id bigint, micro_batch bigint""",
    key=("customer_id",),
)
LIVE_CUSTOMER_REJECTS = Table(
    "live_customer_rejects", f"{STG_CUSTOMERS.ddl}, reason string"
)

PENDING_ERRORS = Table(
    "pending_errors",
    """period_start timestamp_ntz, procedure_name string, period_end timestamp_ntz, pending_errors bigint,
    records_hit decimal(38,0), last_error timestamp_ntz, micro_batch bigint""",
    key=("period_start", "procedure_name"),
)
ERROR_INCIDENTS = Table(
    "error_incidents",
    """procedure_name string, error_code string, started timestamp_ntz, ended timestamp_ntz, errors bigint,
    pending bigint, first_error_id bigint, micro_batch bigint""",
    key=("procedure_name", "error_code", "started"),
)

LIVE_TABLES = (
    LIVE_ORDERS,
    ORDER_DELIVERIES,
    ORDER_COMPLETENESS,
    BATCH_QUALITY,
    LIVE_LINES,
    LIVE_DAILY_SALES,
    LIVE_CUSTOMERS,
    LIVE_CUSTOMER_REJECTS,
    PENDING_ERRORS,
    ERROR_INCIDENTS,
)
