"""DuckDB SQL reference implementations of the audits, used to verify results in tests."""

from shopledger.operators.sql import (
    CALL_ELEMENTS,
    CALL_KEY,
    CALL_RECORDS,
    CALL_REQUESTS,
    DAY_RECORDS,
    FIRST_ORDER_TIME,
    explode_costs_sql,
    sum_money,
    truncate_to_month,
    order_facts,
    epoch_to_timestamp,
)
from shopledger.schemas import CALLS, ORDER_SALES

CRM_INTEGRITY_AUDIT = """
    SELECT 'line_without_order' AS problem, l.id AS row_id
    FROM crm_item_order l ANTI JOIN crm_orders o ON o.id = l.order_id
    UNION ALL SELECT 'line_without_variant', l.id
    FROM crm_item_order l ANTI JOIN crm_item_modification v ON v.id = l.item_modification_id
    UNION ALL SELECT 'line_without_cost', l.id
    FROM crm_item_order l JOIN crm_item_modification v ON v.id = l.item_modification_id
    WHERE v.prime_cost IS NULL
    UNION ALL SELECT 'line_without_status', l.id
    FROM crm_item_order l ANTI JOIN crm_item_order_status s ON s.id = l.status_id
    UNION ALL SELECT 'order_without_lines', o.id
    FROM crm_orders o ANTI JOIN crm_item_order l ON l.order_id = o.id
    UNION ALL SELECT 'order_without_number', id FROM crm_orders WHERE order_number IS NULL
    UNION ALL SELECT 'order_without_time', id FROM crm_orders WHERE created_at IS NULL
    UNION ALL SELECT 'order_without_shop', o.id
    FROM crm_orders o ANTI JOIN crm_shops s ON s.id = o.shop_id
    UNION ALL SELECT 'order_without_status', o.id
    FROM crm_orders o ANTI JOIN crm_order_status s ON s.id = o.status_id"""

DUPLICATE_ORDER_NUMBERS = f"""
    SELECT number_key, count(*) AS order_count, count(DISTINCT order_number) AS spellings,
           min(id) AS first_order_id, min(created_at) AS first_created_at,
           max(created_at) AS last_created_at,
           {sum_money("if(id = first_id, 0, order_sum)")} AS hidden_sum
    FROM (SELECT *, min(id) OVER (PARTITION BY number_key) AS first_id
          FROM (SELECT *, translate(rtrim(order_number, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz') AS number_key
                FROM crm_orders WHERE order_number IS NOT NULL))
    GROUP BY 1 HAVING count(*) >= 2"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN bool_or(s.{name} IS DISTINCT FROM f.{name}) THEN '{name}' END"
    for name in sorted(ORDER_SALES)
)

ORDER_SALES_DRIFT = f"""
    SELECT order_number,
           CASE WHEN stored_rows = 0 THEN 'crm_only' WHEN fresh_rows = 0 THEN 'stored_only'
                WHEN changed != '' THEN 'changed' ELSE 'same' END AS verdict,
           stored_rows, CASE WHEN verdict = 'changed' THEN changed END AS changed_columns
    FROM (SELECT coalesce(s.order_number, f.order_number) AS order_number,
                 count(s.created_at) AS stored_rows, count(f.created_at) AS fresh_rows,
                 concat_ws(',', {_CHANGED_COLUMNS}) AS changed
          FROM stored_order_sales s
          FULL JOIN (
              {order_facts(FIRST_ORDER_TIME, "(SELECT max(created_at) FROM stored_order_sales)")}
          ) f ON s.order_number IS NOT DISTINCT FROM f.order_number
          GROUP BY 1)"""

RESTATEMENT_LOOKBACK = f"""
    WITH times AS (
        SELECT order_number, min(created_at) AS first
        FROM (FROM stored_order_sales UNION ALL
              {order_facts(FIRST_ORDER_TIME, "(SELECT max(created_at) FROM stored_order_sales)")})
        GROUP BY 1),
    numbers AS (
        SELECT verdict, string_split(changed_columns, ',') AS changed,
               (SELECT min(m) FROM generate_series(1, 1 + 12 * greatest(2021 - year(first), 0)) g(m)
                WHERE first > TIMESTAMP '2020-08-31 12:00:00' - to_months(m::INT))::INT
                   AS reach_months
        FROM ({ORDER_SALES_DRIFT}) d
        JOIN times t ON d.order_number IS NOT DISTINCT FROM t.order_number)
    SELECT *, sum(stale_orders) OVER (ORDER BY reach_months)
              / nullif(sum(stale_orders) OVER (), 0) AS covered_share
    FROM (SELECT reach_months, count(*) AS order_count,
                 count(*) FILTER (verdict = 'crm_only') AS late_orders,
                 count(*) FILTER (verdict = 'stored_only') AS vanished_orders,
                 count(*) FILTER (list_contains(changed, 'order_status')) AS status_changes,
                 count(*) FILTER (list_contains(changed, 'order_sum')) AS sum_changes,
                 count(*) FILTER (verdict = 'crm_only'
                                  OR list_has_any(changed, ['order_status', 'order_sum']))
                     AS stale_orders
          FROM numbers GROUP BY 1)"""

LINE_STATUS_COST_GAP = f"""
    SELECT {truncate_to_month("o.created_at")} AS month, s.title_eng AS project_name,
           count(DISTINCT o.id) AS all_orders,
           count(DISTINCT o.id) FILTER (l.status_id IN (4, 5)) AS kept_orders,
           count(*) AS all_lines, count(*) FILTER (l.status_id IN (4, 5)) AS kept_lines,
           {sum_money("v.prime_cost")} AS all_cost,
           {sum_money("if(l.status_id IN (4, 5), v.prime_cost, 0)")} AS kept_cost
    FROM crm_item_order l
    JOIN crm_orders o ON o.id = l.order_id AND o.created_at IS NOT NULL
    LEFT JOIN crm_item_modification v ON v.id = l.item_modification_id
    LEFT JOIN crm_shops s ON s.id = o.shop_id
    GROUP BY 1, 2"""

CALL_FIELD_PROFILE = f"""
    WITH objects AS (
        SELECT {truncate_to_month("fetched_at")} AS month, element FROM ({CALL_ELEMENTS})
        WHERE json_type(element) = 'OBJECT'),
    fields AS (
        SELECT DISTINCT month, unnest(json_keys(element) || {list(CALLS)}) AS field FROM objects)
    SELECT month, field, field IN {tuple(CALLS)} AS expected,
           count(*) FILTER (kind IS NULL) AS missing_count,
           count(*) FILTER (kind = 'NULL') AS null_count,
           count(*) FILTER (kind = 'VARCHAR') AS string_count,
           count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
           count(*) FILTER (kind IN ('ARRAY', 'OBJECT', 'BOOLEAN')) AS other_count
    FROM (SELECT month, field,
                 json_type(element, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind
          FROM objects JOIN fields USING (month))
    GROUP BY 1, 2"""

CALLS_RECONCILE = f"""
    WITH kept AS (SELECT {CALL_KEY} FROM stored_calls WHERE start IS NOT NULL),
         feed AS (SELECT {CALL_KEY} FROM ({CALL_RECORDS}))
    SELECT {epoch_to_timestamp("start")}::DATE AS day, count(*) FILTER (side = 'both') AS in_both,
           count(*) FILTER (side = 'feed') AS feed_only,
           count(*) FILTER (side = 'stored') AS stored_only,
           count(*) FILTER (side = 'row') - in_both - stored_only AS surplus_rows
    FROM (SELECT start, 'both' AS side FROM (FROM kept INTERSECT FROM feed)
          UNION ALL SELECT start, 'feed' FROM (FROM feed EXCEPT FROM kept)
          UNION ALL SELECT start, 'stored' FROM (FROM kept EXCEPT FROM feed)
          UNION ALL SELECT start, 'row' FROM kept)
    GROUP BY 1"""

CALL_FETCH_GAPS = f"""
    WITH requests AS ({CALL_REQUESTS}),
    gaps AS (
        SELECT gap_from,
               coalesce((SELECT min(date_from) - 1 FROM requests
                         WHERE succeeded AND date_from > gap_from),
                        (SELECT max(date_to) FROM requests)) AS gap_to
        FROM (SELECT min(date_from) AS gap_from FROM requests
              UNION SELECT date_to + 1 FROM requests WHERE succeeded)
        WHERE NOT EXISTS (FROM requests WHERE succeeded AND gap_from BETWEEN date_from AND date_to))
    SELECT gap_from, gap_to, gap_to - gap_from + 1 AS missing_seconds,
           (SELECT count(*) FROM requests
            WHERE NOT succeeded AND date_from <= gap_to AND date_to >= gap_from) AS failed_requests
    FROM gaps WHERE gap_from <= gap_to"""

MARKETING_GAPS = """
    WITH missing AS (
        SELECT shop, date, date - (row_number() OVER (PARTITION BY shop ORDER BY date))::INT AS run
        FROM (SELECT shop,
                     unnest(generate_series(min(date), DATE '2020-08-30', INTERVAL 1 DAY))::DATE
                         AS date
              FROM stored_cost_per_day GROUP BY shop)
        ANTI JOIN stored_cost_per_day USING (shop, date))
    SELECT shop, min(date) AS gap_from, max(date) AS gap_to, count(*) AS missing_days,
           coalesce(sum(entries), 0)::BIGINT AS attribution_rows
    FROM missing
    LEFT JOIN (SELECT shop, date, count(*) AS entries FROM stored_order_source GROUP BY ALL)
    USING (shop, date)
    GROUP BY shop, run"""

COST_REVISIONS = f"""
    WITH days AS (
        SELECT *, row_number() OVER w AS n, lead(fetched_at) OVER w AS next_fetch
        FROM ({DAY_RECORDS})
        WINDOW w AS (PARTITION BY shop, date ORDER BY fetched_at, response_id, position))
    SELECT shop, date, source,
           (row_number() OVER (PARTITION BY shop, date, source ORDER BY min(n)))::INT AS version,
           cost, min(fetched_at) AS valid_from, last(next_fetch ORDER BY n) AS valid_to
    FROM (SELECT *,
                 n - row_number() OVER (PARTITION BY shop, date, source, cost ORDER BY n) AS run
          FROM ({explode_costs_sql("FROM days")}))
    GROUP BY shop, date, source, cost, run"""
