"""DuckDB reference queries that give each stream's expected final output for the tests."""

from shopledger.operators.sql import (
    ALL_ORDER_FACTS,
    CALL_COLUMNS,
    CALL_KEY,
    CALL_RECORDS,
    CURRENT_DAYS,
    DISTINCT_ORDERS,
    IS_CUSTOMER,
    attribution_rows,
    union_marketing_sql,
    explode_costs_sql,
    normalize_phone_sql,
    build_summaries_sql,
)

_INCOMING_CALLS = f"""
    SELECT *, {normalize_phone_sql("from_number")} AS phone FROM ({CALL_RECORDS}) WHERE call_type = 'in'"""

CALLS_STREAM = f"SELECT DISTINCT {CALL_COLUMNS} FROM ({CALL_RECORDS})"

MARKETING_STREAM = union_marketing_sql(
    explode_costs_sql(CURRENT_DAYS), attribution_rows(CURRENT_DAYS)
)

ORDER_SALES_STREAM = ALL_ORDER_FACTS

ORDER_ROLLUPS_STREAM = build_summaries_sql(DISTINCT_ORDERS)

CALL_LOAD_STREAM = f"""
    SELECT line_number, window_start, count(*) AS calls, count(*) FILTER (answer > 0) AS answered
    FROM (SELECT *, (floor(start / 900)::BIGINT - unnest([0, 1, 2, 3])) * 900 AS window_start
          FROM (SELECT {CALL_KEY}, line_number, max(answer) AS answer
                FROM ({_INCOMING_CALLS}) GROUP BY ALL))
    GROUP BY 1, 2"""

MISSED_CALL_ALERTS_STREAM = f"""
    WITH missed AS (SELECT DISTINCT phone, start FROM ({_INCOMING_CALLS}) WHERE coalesce(answer, 0) <= 0)
    SELECT m.phone, m.start, count(*) AS misses, min(e.start) AS first_start
    FROM missed m JOIN missed e ON e.phone = m.phone AND e.start BETWEEN m.start - 3600 AND m.start
    GROUP BY 1, 2 HAVING count(*) >= 3"""

CALL_ORDER_MATCH_STREAM = f"""
    SELECT id AS order_id, entry_id, start, phone_key,
           epoch(created_at)::BIGINT - start AS lead_seconds
    FROM crm_orders
    JOIN (SELECT DISTINCT entry_id, start, phone FROM ({_INCOMING_CALLS})) ON phone = phone_key
    WHERE {IS_CUSTOMER} AND lead_seconds BETWEEN 0 AND 3600"""
