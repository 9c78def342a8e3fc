"""DuckDB reference queries that the tests use to verify the exact (non-approximate) reports."""

from shopledger.operators.sql import (
    ALL_ORDER_FACTS,
    CURRENT_DAYS,
    DATED_COSTS,
    DISTINCT_CALLS,
    DISTINCT_ORDERS,
    IS_CUSTOMER,
    explode_costs_sql,
    sum_money,
    truncate_to_month,
    normalize_phone_sql,
    epoch_to_timestamp,
)

_EXTERNAL_PHONE_EXPR = normalize_phone_sql(
    "CASE call_type WHEN 'in' THEN from_number WHEN 'out' THEN to_number END"
)

SALES_TO_DATE = f"""
    SELECT project_name, span, count(*) FILTER (is_now) AS order_count,
           {sum_money("if(is_now, order_sum, 0)")} AS revenue,
           count(*) FILTER (is_prior) AS prior_order_count,
           {sum_money("if(is_prior, order_sum, 0)")} AS prior_revenue,
           CASE WHEN prior_revenue > 0 THEN (revenue - prior_revenue)::DOUBLE / prior_revenue END
               AS growth
    FROM (SELECT *,
                 day BETWEEN date_trunc(span, DATE '2020-08-29') AND DATE '2020-08-29' AS is_now,
                 day BETWEEN date_trunc(span, DATE '2019-08-29') AND DATE '2019-08-29' AS is_prior
          FROM (SELECT *, created_at::DATE AS day, unnest(['day', 'month', 'year']) AS span
                FROM ({DISTINCT_ORDERS})))
    GROUP BY 1, 2"""

SALES_MOVING_TOTALS = f"""
    WITH calendar AS (
        SELECT project_name, unnest(generate_series(
            min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS day
        FROM stored_order_sales GROUP BY 1),
    days AS (
        SELECT c.project_name, day, count(created_at) AS order_count,
               {sum_money("order_sum")} AS revenue
        FROM calendar c
        LEFT JOIN ({DISTINCT_ORDERS}) o
          ON o.project_name IS NOT DISTINCT FROM c.project_name AND created_at::DATE = day
        GROUP BY 1, 2)
    SELECT *, (sum(revenue) OVER (w ROWS 6 PRECEDING))::DECIMAL(28, 2) AS revenue_7d,
           (sum(revenue) OVER (w ROWS 27 PRECEDING))::DECIMAL(28, 2) AS revenue_28d,
           (sum(revenue) OVER (PARTITION BY project_name, year(day) ORDER BY day))::DECIMAL(28, 2)
               AS revenue_ytd
    FROM days WINDOW w AS (PARTITION BY project_name ORDER BY day)"""

ORDER_STATUS_MIX = f"""
    SELECT *, order_count / sum(order_count) OVER (PARTITION BY month, project_name) AS order_share
    FROM (SELECT {truncate_to_month("created_at")} AS month, project_name, order_status,
                 count(*) AS order_count, {sum_money("order_sum")} AS revenue,
                 sum(order_sum - net_price - coalesce(extra_expence, 0))::DECIMAL(38, 2) AS margin
          FROM ({DISTINCT_ORDERS}) GROUP BY ALL)"""

TOP_VARIANTS = f"""
    SELECT shop_id, month,
           (row_number() OVER (PARTITION BY shop_id, month
                               ORDER BY units DESC, item_modification_id))::INT AS rank,
           item_modification_id, units, order_count
    FROM (SELECT shop_id, {truncate_to_month("created_at")} AS month, item_modification_id,
                 count(*) AS units, count(DISTINCT o.id) AS order_count
          FROM crm_item_order l JOIN crm_orders o ON o.id = l.order_id
          WHERE item_modification_id IS NOT NULL AND created_at IS NOT NULL AND shop_id IS NOT NULL
          GROUP BY ALL)
    QUALIFY rank <= 10"""

VARIANT_COST_CLASSES = """
    SELECT item_modification_id, units, total_cost, row_number() OVER w AS rank,
           (sum(total_cost) OVER w)::DOUBLE / sum(total_cost) OVER () AS cumulative_share,
           CASE WHEN sum(total_cost) OVER w - total_cost < 0.80 * sum(total_cost) OVER () THEN 'A'
                WHEN sum(total_cost) OVER w - total_cost < 0.95 * sum(total_cost) OVER () THEN 'B'
                ELSE 'C' END AS cost_class
    FROM (SELECT item_modification_id, count(*) AS units, sum(prime_cost) AS total_cost
          FROM crm_item_order l JOIN crm_item_modification v ON v.id = l.item_modification_id
          WHERE prime_cost > 0 GROUP BY 1)
    WINDOW w AS (ORDER BY total_cost DESC, item_modification_id)"""

VARIANT_PAIRS = """
    WITH baskets AS (
        SELECT *, count(*) OVER (PARTITION BY variant) AS n
        FROM (SELECT DISTINCT order_id, item_modification_id AS variant FROM crm_item_order
              WHERE order_id IS NOT NULL AND item_modification_id IS NOT NULL))
    SELECT a.variant AS variant_a, b.variant AS variant_b, count(*) AS together,
           a.n AS baskets_a, b.n AS baskets_b, count(*) / a.n AS confidence,
           count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.variant < b.variant
    GROUP BY a.variant, b.variant, a.n, b.n HAVING count(*) >= 3"""

CUSTOMER_VALUE_SCORES = f"""
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
               AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
               AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
    FROM (SELECT phone_key, (DATE '2020-08-31' - max(created_at)::DATE)::INT AS recency_days,
                 count(*) AS order_count, {sum_money("order_sum")} AS revenue
          FROM ({DISTINCT_ORDERS}) WHERE {IS_CUSTOMER} GROUP BY 1)"""

CUSTOMER_COHORTS = f"""
    WITH orders AS (
        SELECT *, {truncate_to_month("min(created_at) OVER (PARTITION BY phone_key)")} AS cohort
        FROM ({DISTINCT_ORDERS}) WHERE {IS_CUSTOMER})
    SELECT cohort, month_offset, cohort_size, active_customers,
           active_customers / cohort_size AS retention, revenue,
           (sum(revenue) OVER (PARTITION BY cohort ORDER BY month_offset))::DECIMAL(28, 2)
               AS cumulative_revenue
    FROM (SELECT cohort, date_diff('month', cohort, created_at::DATE)::INT AS month_offset,
                 count(DISTINCT phone_key) AS active_customers, {sum_money("order_sum")} AS revenue
          FROM orders GROUP BY ALL)
    JOIN (SELECT cohort, count(DISTINCT phone_key) AS cohort_size FROM orders GROUP BY 1)
    USING (cohort)"""

SHOP_CUSTOMER_OVERLAP = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY shop) AS n
        FROM (SELECT DISTINCT phone_key, project_name AS shop FROM stored_order_sales
              WHERE {IS_CUSTOMER}))
    SELECT a.shop AS shop_a, b.shop AS shop_b, count(*) AS shared_customers, a.n AS customers_a,
           b.n AS customers_b, count(*) / (a.n + b.n - count(*)) AS overlap
    FROM members a JOIN members b ON a.phone_key = b.phone_key AND a.shop < b.shop
    GROUP BY a.shop, b.shop, a.n, b.n"""

CUSTOMER_IDENTITY_GROUPS = f"""
    WITH RECURSIVE contacts AS (
        SELECT DISTINCT {_EXTERNAL_PHONE_EXPR} AS phone, nullif(client, '') AS client
        FROM stored_calls WHERE phone IS NOT NULL),
    labels(phone, label) USING KEY (phone) AS (
        SELECT DISTINCT phone, phone FROM contacts
        UNION ALL
        SELECT b.phone, min(l.label)
        FROM labels l JOIN contacts a USING (phone) JOIN contacts b USING (client)
        JOIN recurring.labels known ON known.phone = b.phone AND l.label < known.label
        GROUP BY b.phone)
    SELECT phone, label AS group_phone, group_size, group_orders, group_revenue
    FROM labels
    JOIN (SELECT label, count(DISTINCT phone) AS group_size, count(phone_key) AS group_orders,
                 {sum_money("order_sum")} AS group_revenue
          FROM labels LEFT JOIN ({DISTINCT_ORDERS}) ON phone_key = phone GROUP BY 1) USING (label)
    """

SHOP_DAILY_PROFIT = f"""
    SELECT shop, day, count(item_count) AS order_count, {sum_money("order_sum")} AS revenue,
           coalesce(sum(net_price), 0)::BIGINT AS goods_cost,
           {sum_money("extra")} AS extra_expence, coalesce(sum(cost), 0)::BIGINT AS ad_cost,
           (revenue - goods_cost - extra_expence - ad_cost)::DECIMAL(38, 2) AS profit
    FROM (SELECT project_name AS shop, created_at::DATE AS day, item_count, order_sum, net_price,
                 extra_expence AS extra
          FROM ({ALL_ORDER_FACTS})
          WHERE coalesce(order_status, '') NOT IN ('cancelled', 'returned')
          UNION ALL BY NAME
          SELECT shop, date AS day, cost FROM ({explode_costs_sql(CURRENT_DAYS)}))
    GROUP BY 1, 2"""

ORDER_ATTRIBUTION = """
    SELECT project_name, order_number, first(source ORDER BY date, source) AS first_source,
           min(date) AS first_date, last(source ORDER BY date, source) AS last_source,
           max(date) AS last_date, count(DISTINCT source) AS source_count
    FROM (SELECT DISTINCT project_name, order_number FROM stored_order_sales)
    LEFT JOIN stored_order_source
      ON shop = project_name AND order_id = order_number
     AND date IS NOT NULL AND source IS NOT NULL
    WHERE project_name IS NOT NULL AND order_number IS NOT NULL
    GROUP BY 1, 2"""

SOURCE_RETURN_ON_SPEND = f"""
    SELECT shop, month, source, count(created_at) AS order_count,
           {sum_money("order_sum")} AS revenue, coalesce(sum(cost), 0)::BIGINT AS spend,
           CASE WHEN spend > 0 THEN revenue::DOUBLE / spend END AS return_on_spend,
           spend / nullif(order_count, 0) AS cost_per_order
    FROM (SELECT project_name AS shop, {truncate_to_month("created_at")} AS month, last_source AS source,
                 created_at, order_sum
          FROM ({DISTINCT_ORDERS})
          LEFT JOIN ({ORDER_ATTRIBUTION}) USING (project_name, order_number)
          WHERE project_name IS NOT NULL
          UNION ALL BY NAME
          SELECT shop, {truncate_to_month("date")} AS month, source, cost FROM ({DATED_COSTS}))
    GROUP BY 1, 2, 3"""

CUSTOMER_ACQUISITION_COST = f"""
    SELECT shop, month, count(DISTINCT phone_key) AS new_customers,
           coalesce(sum(cost), 0)::BIGINT AS spend, {sum_money("order_sum")} AS revenue_90d,
           spend / nullif(new_customers, 0) AS cost_per_customer
    FROM (SELECT project_name AS shop, {truncate_to_month("min(created_at) OVER w")} AS month, phone_key,
                 order_sum
          FROM ({DISTINCT_ORDERS}) WHERE project_name IS NOT NULL AND {IS_CUSTOMER}
          WINDOW w AS (PARTITION BY project_name, phone_key)
          QUALIFY created_at < min(created_at) OVER w + INTERVAL 90 DAY
          UNION ALL BY NAME
          SELECT shop, {truncate_to_month("date")} AS month, cost FROM ({DATED_COSTS}))
    GROUP BY 1, 2"""

SPEND_ANOMALIES = f"""
    WITH costs AS (FROM ({DATED_COSTS}) WHERE cost IS NOT NULL)
    SELECT c.shop, c.source, c.date, c.cost, count(*) AS history_days, median(h.cost) AS usual_cost
    FROM costs c JOIN costs h
      ON h.shop = c.shop AND h.source = c.source AND h.date BETWEEN c.date - 28 AND c.date - 1
    GROUP BY 1, 2, 3, 4 HAVING history_days >= 7 AND usual_cost > 0 AND c.cost > 3 * usual_cost"""

CALL_LINE_SERVICE = f"""
    SELECT line_number, {epoch_to_timestamp("start")}::DATE AS day, count(*) AS calls,
           count(*) FILTER (answer > 0) AS answered,
           count(*) FILTER (answer > 0 AND answer - start <= 20) AS answered_in_20s,
           avg(greatest(answer - start, 0)) FILTER (answer > 0) AS mean_wait,
           coalesce(sum(call_duration) FILTER (answer > 0), 0)::BIGINT AS talk_seconds
    FROM ({DISTINCT_CALLS}) WHERE call_type = 'in' GROUP BY 1, 2"""

AGENT_PERFORMANCE = f"""
    SELECT *, rank() OVER (PARTITION BY month ORDER BY talk_seconds DESC) AS talk_rank
    FROM (SELECT person, {truncate_to_month(epoch_to_timestamp("start"))} AS month, count(*) AS calls,
                 count(*) FILTER (call_type = 'in') AS incoming,
                 count(*) FILTER (call_type = 'out') AS outgoing,
                 count(*) FILTER (answer > 0) AS answered,
                 coalesce(sum(call_duration) FILTER (answer > 0), 0)::BIGINT AS talk_seconds,
                 median(call_duration) FILTER (answer > 0) AS median_talk
          FROM ({DISTINCT_CALLS}) WHERE person IS NOT NULL GROUP BY 1, 2)"""

MISSED_CALL_CALLBACKS = f"""
    WITH calls AS (
        SELECT *, {_EXTERNAL_PHONE_EXPR} AS phone FROM ({DISTINCT_CALLS}) WHERE phone IS NOT NULL)
    SELECT m.id AS call_id, m.phone, m.start,
           min(c.start - m.start) FILTER (c.call_type = 'out') AS callback_seconds,
           min(c.start - m.start) FILTER (c.answer > 0) AS contact_seconds
    FROM calls m
    LEFT JOIN calls c ON c.phone = m.phone AND c.start > m.start AND c.start <= m.start + 86400
    WHERE m.call_type = 'in' AND coalesce(m.answer, 0) <= 0
    GROUP BY 1, 2, 3"""

CALL_PEAK_CONCURRENCY = f"""
    SELECT line_number, {epoch_to_timestamp("moment")}::DATE AS day, max(level) AS peak_calls,
           arg_max(moment, (level, -moment)) AS peak_at, count(*) AS busy_seconds
    FROM (SELECT line_number, moment, count(*) AS level
          FROM (SELECT line_number, unnest(range(start, finish)) AS moment
                FROM ({DISTINCT_CALLS}) WHERE line_number IS NOT NULL AND finish > start)
          GROUP BY 1, 2)
    GROUP BY 1, 2"""

CALLER_SESSIONS = f"""
    WITH calls AS (
        SELECT *, {normalize_phone_sql("from_number")} AS phone FROM ({DISTINCT_CALLS})
        WHERE call_type = 'in' AND phone IS NOT NULL),
    pauses AS (
        SELECT *, start - lag(start) OVER (PARTITION BY phone ORDER BY start, id) AS pause
        FROM calls),
    sessions AS (
        SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY phone ORDER BY start, id) AS n
        FROM pauses)
    SELECT phone, min(start) AS first_start, max(start) AS last_start, count(*) AS attempts,
           count(*) FILTER (answer > 0) AS answered,
           min(attempt) FILTER (answer > 0) AS first_answered_attempt
    FROM (SELECT *, row_number() OVER (PARTITION BY phone, n ORDER BY start, id) AS attempt
          FROM sessions)
    GROUP BY phone, n"""

ORDER_PRECEDING_CALL = f"""
    SELECT order_number, created_at, phone_key, count(id) OVER w AS call_count, id AS call_id,
           line_number, person, epoch(created_at)::BIGINT - start AS lead_seconds
    FROM (SELECT DISTINCT order_number, created_at, phone_key FROM stored_order_sales
          WHERE {IS_CUSTOMER})
    LEFT JOIN (SELECT *, {normalize_phone_sql("from_number")} AS phone FROM ({DISTINCT_CALLS})
               WHERE call_type = 'in' AND answer > 0)
      ON phone = phone_key AND start BETWEEN epoch(created_at) - 86400 AND epoch(created_at)
    WINDOW w AS (PARTITION BY order_number, created_at, phone_key)
    QUALIFY row_number() OVER (w ORDER BY start DESC, id DESC) = 1"""
