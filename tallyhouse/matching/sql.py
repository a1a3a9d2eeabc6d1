"""DuckDB reference SQL for customer identity resolution, used for comparison in tests."""

from tallyhouse.functions.sql import not_blank

CUSTOMER_IDENTITIES = f"""
WITH RECURSIVE customers AS (SELECT * FROM stg_customers WHERE {not_blank("source_id")}),
holdings AS (
    SELECT source_id, lower(trim(email, ' ')) AS contact FROM customers WHERE contains(email, '@')
    UNION
    SELECT source_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM customers WHERE length(contact) = 10
), telling AS (SELECT * FROM holdings QUALIFY count(*) OVER (PARTITION BY contact) <= 20),
links AS (SELECT DISTINCT a.source_id AS near, b.source_id AS far FROM telling a JOIN telling b USING (contact)),
reached(source_id, other) AS (
    SELECT DISTINCT source_id, source_id FROM customers
    UNION
    SELECT source_id, far FROM reached JOIN links ON near = other
)
SELECT source_id, min(other) AS master_id, count(*) AS group_size FROM reached GROUP BY source_id
"""
