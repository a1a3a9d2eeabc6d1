"""DuckDB reference SQL for the monitoring reports, used for comparison in tests. Alert messages are omitted."""

from tallyhouse.functions.sql import count_if, not_blank, money_sum, safe_divide
from tallyhouse.quality.sql import (
    COMPLETENESS_GRADES,
    COUNT_VARIANCES,
    REVENUE_VARIANCE,
)

HEALTH_REPORT = f"""
SELECT last_run_time, last_status,
       {safe_divide("epoch_us(TIMESTAMP '2025-03-01 02:00:00') - epoch_us(last_run_time)", "3600000000", places=1)}
           ::DECIMAL(12,1) AS hours_since_run,
       coalesce(hours_since_run > 25, false) AS stale, pending_errors, quality_warnings,
       pending_errors + quality_warnings = 0 AS healthy
FROM (SELECT (SELECT max(run_time) FROM run_statistics) AS last_run_time,
             (SELECT run_status FROM run_statistics ORDER BY run_time DESC, run_id DESC LIMIT 1) AS last_status,
             (SELECT count(*) FROM error_log
              WHERE status = 'PENDING' AND error_timestamp >= TIMESTAMP '2025-02-28 02:00:00') AS pending_errors,
             (SELECT count(*) FROM data_quality_metrics
              WHERE status = 'FAIL'
                AND quality_id IN (SELECT max(quality_id) FROM data_quality_metrics GROUP BY table_name))
                 AS quality_warnings)
"""

ALERTS = f"""
SELECT * REPLACE (observed::DECIMAL(38,2) AS observed), 'ALERT_' || severity AS procedure_name,
       'ALERT' AS error_code, 'ACTIVE' AS status
FROM (SELECT 'check_data_quality' AS check_name, table_name AS subject, 'HIGH' AS severity, pass_percentage AS observed
      FROM ({COMPLETENESS_GRADES}) WHERE status = 'FAIL'
      UNION ALL
      SELECT 'reconcile_staging_clean', batch_id::VARCHAR, 'MEDIUM', variance_percent
      FROM ({COUNT_VARIANCES}) WHERE alert
      UNION ALL
      SELECT 'reconcile_clean_reporting', 'REVENUE', 'CRITICAL', revenue_variance FROM ({REVENUE_VARIANCE}) WHERE alert
      UNION ALL
      SELECT 'health_check', 'LAST_RUN', 'MEDIUM', hours_since_run FROM ({HEALTH_REPORT}) WHERE stale)
"""

QUALITY_STATUS_SUMMARY = """
SELECT quality_id, table_name, check_date, check_name, pass_percentage, status,
       count(*) OVER checks AS check_count,
       coalesce(min(age) FILTER (WHERE status IS DISTINCT FROM 'FAIL') OVER checks, count(*) OVER checks)
           AS failing_streak
FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY quality_id DESC) - 1 AS age
      FROM data_quality_metrics)
WINDOW checks AS (PARTITION BY table_name)
QUALIFY age = 0
"""

LOGGED_ERRORS = """
SELECT error_id, nullif(left(e.procedure_name, 100), '') AS procedure_name,
       nullif(left(e.error_code, 20), '') AS error_code, nullif(left(e.error_message, 1000), '') AS error_message,
       nullif(left(e.error_context, 500), '') AS error_context, record_count, error_timestamp,
       if(e.status <> '', e.status, 'PENDING') AS status,
       if(e.status <> '', notes, 'Auto-logged error - ' || upper(strftime(error_timestamp, '%d-%b-%Y %H:%M:%S')))
           AS notes,
       coalesce(length(e.procedure_name) > 100 OR length(e.error_code) > 20 OR length(e.error_message) > 1000
                OR length(e.error_context) > 500, false) AS was_cut
FROM error_log e
"""

ERROR_SIGNATURES = f"""
SELECT coalesce(error_code, '') AS error_code,
       coalesce(trim(regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '#', 'g'), ' '), '') AS signature,
       count(*) AS errors, {count_if("status = 'PENDING'")} AS pending, count(DISTINCT procedure_name) AS procedures,
       min(error_timestamp) AS first_seen, max(error_timestamp) AS last_seen,
       last(error_id ORDER BY error_timestamp, error_id) AS latest_error_id
FROM error_log GROUP BY 1, 2
"""

CLOSED_RUNS = f"""
WITH main_runs AS (SELECT * FROM run_statistics WHERE run_type IN ('FULL', 'INCREMENTAL', 'BACKFILL')),
spans AS (
    SELECT r.run_id, r.run_time AS since, min(n.run_time) AS until
    FROM main_runs r JOIN main_runs n ON n.run_time > r.run_time WHERE r.run_status = 'RUNNING' GROUP BY ALL
), dead AS (
    SELECT run_id,
           (SELECT count(*) FROM error_log WHERE error_timestamp >= since AND error_timestamp < until) AS errors,
           (SELECT epoch_us(max(execution_end)) - epoch_us(since) FROM audit_log
            WHERE execution_end >= since AND execution_end < until) AS lasted
    FROM spans
)
SELECT run_id, run_type, run_time, if(errors IS NULL, run_status, 'FAILURE') AS run_status,
       coalesce(errors, total_errors) AS total_errors,
       if(errors IS NULL, total_duration_minutes, {safe_divide("lasted", "60000000")})::DECIMAL(14,2)
           AS total_duration_minutes,
       if(errors IS NULL, next_run_date, run_time::DATE + INTERVAL 26 HOUR) AS next_run_date,
       errors IS NOT NULL AS closed
FROM run_statistics LEFT JOIN dead USING (run_id)
"""

DAILY_WORKLOAD = f"""
SELECT procedure_name, execution_start::DATE AS run_day, count(*) AS executions,
       {count_if("status IN ('FAILURE', 'PARTIAL')")} AS failures, count(took) AS timed_executions,
       coalesce(sum(records_affected), 0)::DECIMAL(38,0) AS records_affected, sum(took)::BIGINT AS total_seconds,
       max(took) AS max_seconds
FROM (SELECT *, if(execution_end >= execution_start,
                   (epoch_us(execution_end) - epoch_us(execution_start)) // 1000000, NULL) AS took
      FROM audit_log WHERE procedure_name IS NOT NULL AND execution_start IS NOT NULL)
GROUP BY ALL
"""

_STAGED_ROWS = """
SELECT 'STG_CUSTOMERS' AS table_name, stg_customer_id AS id, batch_id, source_system, load_timestamp FROM stg_customers
UNION ALL SELECT 'STG_PRODUCTS', stg_product_id, batch_id, source_system, load_timestamp FROM stg_products
UNION ALL SELECT 'STG_ORDERS', stg_order_id, batch_id, source_system, load_timestamp FROM stg_orders
"""

BATCH_COUNTS = f"""
SELECT table_name, batch_id, source_system, count(*) AS row_count, count(*) - count(DISTINCT id) AS repeated_rows,
       min(load_timestamp) AS first_loaded, max(load_timestamp) AS last_loaded
FROM ({_STAGED_ROWS}) GROUP BY ALL
"""

VOLUME_ANOMALIES = f"""
WITH loads AS (SELECT table_name, load_timestamp::DATE AS load_day, count(*) AS n FROM ({_STAGED_ROWS}) GROUP BY ALL),
every_day AS (
    SELECT table_name, unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
    FROM loads GROUP BY table_name
)
SELECT *, CASE WHEN baseline IS NULL THEN 'NO_BASELINE' WHEN row_count < 0.5 * baseline THEN 'LOW'
               WHEN row_count > 2 * baseline THEN 'HIGH' ELSE 'NORMAL' END AS flag
FROM (SELECT table_name, load_day, coalesce(n, 0) AS row_count,
             if(count(*) OVER earlier = 28, median(coalesce(n, 0)) OVER earlier, NULL)::DECIMAL(20,1) AS baseline
      FROM every_day LEFT JOIN loads USING (table_name, load_day)
      WINDOW earlier AS (PARTITION BY table_name ORDER BY load_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
"""

LATE_CUSTOMERS = f"""
SELECT customer_id, if(customer_loaded IS NULL, 'MISSING', 'LATE') AS arrival,
       min(load_timestamp) AS first_order_loaded, customer_loaded,
       (customer_loaded::DATE - min(load_timestamp)::DATE)::INT AS days_late, count(*) AS waiting_rows,
       {money_sum("total_amount")} AS waiting_amount
FROM (SELECT DISTINCT * FROM stg_orders WHERE {not_blank("customer_id")})
LEFT JOIN (SELECT source_id AS customer_id, min(load_timestamp) AS customer_loaded FROM stg_customers GROUP BY ALL)
     USING (customer_id)
WHERE customer_loaded IS NULL OR load_timestamp < customer_loaded
GROUP BY customer_id, customer_loaded
"""
