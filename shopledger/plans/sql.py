"""DuckDB reference queries that define the expected output of each batch job for the tests."""

from shopledger.operators.sql import (
    ALL_ORDER_FACTS,
    CALL_COLUMNS,
    CALL_KEY,
    CALL_RECORDS,
    CALL_REQUESTS,
    CURRENT_DAYS,
    DAY_RECORDS,
    EXTRACTED_AT,
    FIRST_ORDER_TIME,
    ORDER_COLUMNS,
    attribution_rows,
    union_marketing_sql,
    explode_costs_sql,
    documents,
    truncate_to_month,
    order_facts,
    build_summaries_sql,
    epoch_to_timestamp,
)

_DAY_AFTER_STOP = "TIMESTAMP '2020-08-31 12:00:00'"
_FIRST_CALL_TIME = "TIMESTAMP '2018-01-02 00:00:00'"
_LEGACY_COLUMNS = "order_number, created_at, net_price, order_sum"


def _resume_time_sql(table: str, condition: str = "true") -> str:
    return f"""(SELECT coalesce(max(created_at) + INTERVAL 1 SECOND, {FIRST_ORDER_TIME})
                FROM {table} WHERE {condition})"""


def _lag_days_sql(resume_time: str, as_of: str) -> str:
    return f"date_sub('day', {resume_time}, {as_of})"


def _retention_predicate(as_of: str) -> str:
    return f"created_at <= {as_of} - INTERVAL 6 MONTH"


def _order_sync_sql(
    table: str, as_of: str, columns: str, line_filter: str = "true"
) -> str:
    lag_days = _lag_days_sql(_resume_time_sql(table), as_of)
    is_retained = f"({lag_days} != 1 OR {_retention_predicate(as_of)})"
    return f"""
    SELECT {columns} FROM {table} WHERE {is_retained}
    UNION ALL
    SELECT {columns} FROM ({order_facts(_resume_time_sql(table, is_retained), as_of, line_filter)})
    WHERE {lag_days} >= 1"""


def _order_poll_sql(day: str) -> str:
    as_of = f"TIMESTAMP '{day} 12:00:00'"
    resume_time = _resume_time_sql("stored_order_sales")
    lag_days = _lag_days_sql(resume_time, as_of)
    range_from = f"if({lag_days} = 1, {_resume_time_sql('stored_order_sales', _retention_predicate(as_of))}, {resume_time})"
    range_to = f"if({lag_days} > 30, {resume_time} + INTERVAL 30 DAY, {as_of})"
    return f"""
    SELECT {as_of} AS as_of,
           CASE WHEN {lag_days} > 30 THEN 'slice' WHEN {lag_days} > 1 THEN 'load' ELSE 'restate' END
               AS action, *
    FROM ({order_facts(range_from, range_to)}) WHERE {lag_days} >= 1"""


def _call_backfill_sql(start_date: str, end_date: str) -> str:
    is_covered = f"""coalesce({epoch_to_timestamp("c.start")}::DATE BETWEEN '{start_date}' AND '{end_date}', false)
        AND EXISTS (FROM requests WHERE succeeded AND c.start BETWEEN date_from AND date_to)"""
    return f"""
    WITH requests AS ({CALL_REQUESTS})
    SELECT {CALL_COLUMNS} FROM stored_calls c WHERE NOT ({is_covered})
    UNION ALL
    SELECT DISTINCT {CALL_COLUMNS} FROM ({CALL_RECORDS}) c WHERE {is_covered}"""


def _replace_marketing_days_sql(condition: str) -> str:
    return (
        f"WITH days AS (FROM ({CURRENT_DAYS}) d WHERE {condition})"
        + union_marketing_sql(
            f"""SELECT shop, date, source, cost FROM stored_cost_per_day
            ANTI JOIN days USING (shop, date)
            UNION ALL SELECT shop, date, source, cost FROM ({explode_costs_sql("FROM days")})""",
            f"""SELECT shop, date, source, order_id FROM stored_order_source
            ANTI JOIN days USING (shop, date)
            UNION ALL
            SELECT shop, date, source, order_id FROM ({attribution_rows("FROM days")})""",
        )
    )


def _response_statuses_sql(
    feed: str, responses_table: str, records_sql: str, items_path: str, error_cases: str
) -> str:
    return rf"""
    SELECT '{feed}' AS feed, response_id,
           CASE WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'no_body'
                WHEN doc IS NULL THEN 'malformed' {error_cases}
                WHEN json_array_length(doc, '{items_path}') = 0 THEN 'empty' ELSE 'ok' END AS verdict,
           coalesce(n, 0) AS usable,
           if(verdict = 'ok', json_array_length(doc, '{items_path}')::BIGINT - usable, 0) AS rejected
    FROM ({documents(responses_table)})
    LEFT JOIN (SELECT response_id, count(*) AS n FROM ({records_sql}) GROUP BY 1) USING (response_id)"""


ORDER_SALES = f"{ALL_ORDER_FACTS} ORDER BY h.created_at, h.order_number NULLS FIRST"

ORDER_SALES_LOAD = ALL_ORDER_FACTS

ORDER_LINES_ENRICHED = f"""
    SELECT l.id AS line_id, l.order_id, o.order_number, o.created_at, l.item_modification_id,
           l.status_id AS line_status_id, v.prime_cost, s.title_eng AS project_name,
           t.slug AS order_status
    FROM crm_item_order l
    JOIN crm_orders o ON o.id = l.order_id
    LEFT JOIN crm_item_modification v ON v.id = l.item_modification_id
    LEFT JOIN crm_shops s ON s.id = o.shop_id
    LEFT JOIN crm_order_status t ON t.id = o.status_id
    WHERE o.created_at BETWEEN {FIRST_ORDER_TIME} AND {EXTRACTED_AT}"""

ORDER_SALES_SYNC = _order_sync_sql("stored_order_sales", EXTRACTED_AT, ORDER_COLUMNS)

ORDER_SALES_RESTATE = f"""
    SELECT * FROM stored_order_sales WHERE {_retention_predicate(_DAY_AFTER_STOP)}
    UNION ALL
    {order_facts(_resume_time_sql("stored_order_sales", _retention_predicate(_DAY_AFTER_STOP)), _DAY_AFTER_STOP)}"""

_LINE_STATUS_FILTER = "l.status_id IN (4, 5)"

ORDER_SALES_BY_LINE_STATUS = f"""
    WITH first_run AS MATERIALIZED (
        {_order_sync_sql("stored_order_sales", _DAY_AFTER_STOP, _LEGACY_COLUMNS, _LINE_STATUS_FILTER)})
    {_order_sync_sql("first_run", EXTRACTED_AT, _LEGACY_COLUMNS, _LINE_STATUS_FILTER)}"""

ORDER_SALES_PURGE = (
    "SELECT * FROM stored_order_sales WHERE created_at <= '2020-02-29 12:00:00'"
)

ORDER_SALES_UPSERT = f"""
    WITH fresh AS ({ALL_ORDER_FACTS})
    SELECT *, if(EXISTS (FROM stored_order_sales s
                         WHERE s.order_number IS NOT DISTINCT FROM f.order_number),
                 'replaced', 'inserted') AS outcome
    FROM fresh f
    UNION ALL
    SELECT s.*, 'kept' FROM stored_order_sales s
    ANTI JOIN fresh f ON s.order_number IS NOT DISTINCT FROM f.order_number"""

ORDERS_INCREMENTAL = " UNION ALL ".join(
    map(_order_poll_sql, ("2020-08-30", "2020-08-31", "2020-09-15", "2021-03-31"))
)

_POLL_END = f"if({_lag_days_sql('resume', EXTRACTED_AT)} > 30, resume + INTERVAL 30 DAY, {EXTRACTED_AT})"

ORDERS_CATCH_UP_POLLS = f"""
    WITH RECURSIVE resumptions(poll, resume) AS (
        SELECT 1, {_resume_time_sql("stored_order_sales")}
        UNION ALL
        SELECT poll + 1, INTERVAL 1 SECOND + coalesce(
            (SELECT max(created_at) FROM ({order_facts("resume", _POLL_END)})), {_POLL_END})
        FROM resumptions WHERE {_lag_days_sql("resume", EXTRACTED_AT)} > 30)
    SELECT *
    FROM (SELECT poll, resume AS range_from, {_POLL_END} AS range_to
          FROM resumptions WHERE {_lag_days_sql("resume", EXTRACTED_AT)} >= 2),
         LATERAL ({order_facts("range_from", "range_to")})"""

ORDER_ROLLUPS_REFRESH = build_summaries_sql("FROM stored_order_sales")

ORDER_ROLLUPS_RESTATED = f"""
    SELECT coalesce(a.grain, b.grain) AS grain, coalesce(a.period, b.period) AS period,
           coalesce(a.project_name, b.project_name) AS project_name,
           CASE WHEN b.grain IS NULL THEN 'added' WHEN a.grain IS NULL THEN 'removed'
                ELSE 'changed' END AS outcome,
           a.order_count, a.order_sum, a.net_price, a.extra_expence, a.item_count,
           b.order_count AS old_order_count, b.order_sum AS old_order_sum
    FROM ({ORDER_ROLLUPS_REFRESH}) b
    FULL JOIN ({build_summaries_sql(ORDER_SALES_RESTATE)}) a
      ON a.grain = b.grain AND a.period = b.period
     AND a.project_name IS NOT DISTINCT FROM b.project_name
    WHERE (a.order_count, a.order_sum, a.net_price, a.extra_expence, a.item_count)
          IS DISTINCT FROM
          (b.order_count, b.order_sum, b.net_price, b.extra_expence, b.item_count)"""

CALLS_INGEST = f"SELECT {CALL_COLUMNS} FROM ({CALL_RECORDS})"

CALLS_SYNC = f"""
    SELECT {CALL_COLUMNS} FROM stored_calls
    UNION ALL
    SELECT DISTINCT * FROM ({CALLS_INGEST})
    WHERE start >= (SELECT coalesce(max(start) + 1, epoch({_FIRST_CALL_TIME})) FROM stored_calls)
      AND start <= epoch({EXTRACTED_AT})"""

CALLS_BACKFILL_DAY = _call_backfill_sql("2020-08-14", "2020-08-14")

CALLS_BACKFILL_MONTH = _call_backfill_sql("2020-07-01", "2020-07-31")

CALLS_UPSERT = f"""
    SELECT {CALL_COLUMNS},
           CASE WHEN id IS NOT NULL THEN 'kept'
                WHEN count(id) OVER (PARTITION BY {CALL_KEY}) > 0 THEN 'replaced'
                ELSE 'inserted' END AS outcome
    FROM (FROM stored_calls UNION ALL BY NAME FROM ({CALL_RECORDS}))
    QUALIFY row_number() OVER (PARTITION BY {CALL_KEY} ORDER BY fetched_at DESC NULLS LAST,
                               response_id DESC, position DESC, id DESC) = 1"""

CALLS_INCREMENTAL = f"""
    SELECT DISTINCT as_of, r.*
    FROM (SELECT unnest([TIMESTAMP '2020-09-27 12:00:00', {EXTRACTED_AT}]) AS as_of,
                 coalesce((SELECT start FROM stored_calls WHERE start IS NOT NULL
                           ORDER BY id DESC LIMIT 1), epoch({_FIRST_CALL_TIME}) - 1) AS reached)
    JOIN ({CALLS_INGEST}) r
      ON start > reached
     AND start <= if(epoch(as_of) - reached > 2629743, reached + 864000, epoch(as_of))"""

MARKETING_DAYS = f"""
    SELECT response_id, position, shop, date, cost_entries, order_entries, is_current
    FROM ({DAY_RECORDS})"""

COST_PER_DAY = (
    f"SELECT date, source, cost, shop FROM ({explode_costs_sql(CURRENT_DAYS)})"
)

ORDER_SOURCE = (
    f"SELECT date, order_id, source, shop FROM ({attribution_rows(CURRENT_DAYS)})"
)

MARKETING_FIRST_DAY = f"""
    WITH days AS (FROM ({DAY_RECORDS}) WHERE position = 0)
    SELECT response_id, * EXCLUDE (response_id) FROM (
    {union_marketing_sql(explode_costs_sql("FROM days"), attribution_rows("FROM days"), "response_id")})
    """

MARKETING_SYNC = _replace_marketing_days_sql(
    """date <= '2021-03-30' AND date >= coalesce(
        (SELECT max(date) + 1 FROM stored_cost_per_day s WHERE s.shop = d.shop), '2017-03-01')"""
)

MARKETING_BACKFILL_DAY = _replace_marketing_days_sql("date = '2020-08-14'")

MARKETING_INCREMENTAL = f"""
    SELECT shop, date, source, cost, coalesce(reached + 1, '2017-03-01') AS range_from,
           least(range_from + 10, '2020-08-30') AS range_to
    FROM ({COST_PER_DAY})
    LEFT JOIN (SELECT shop, arg_max(date, id) AS reached FROM stored_cost_per_day
               WHERE date IS NOT NULL GROUP BY 1) USING (shop)
    WHERE date BETWEEN range_from AND range_to"""

MARKETING_DEDUPLICATE = union_marketing_sql(
    """SELECT shop, date, source, last(cost ORDER BY id) AS cost, count(*) AS copies
       FROM stored_cost_per_day GROUP BY ALL""",
    "SELECT *, count(*) AS copies FROM stored_order_source GROUP BY ALL",
    "copies",
)

_MARKETING_ERROR_CASES = """
    WHEN json_type(doc) != 'OBJECT' THEN 'wrong_shape'
    WHEN json_extract_string(doc, '$.status') IS DISTINCT FROM 'success' THEN 'refused'
    WHEN json_type(doc, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'"""
_CALL_ERROR_CASES = "WHEN json_type(doc) != 'ARRAY' THEN 'wrong_shape'"

RESPONSE_QUARANTINE = f"""
    {_response_statuses_sql("marketing", "marketing_responses", DAY_RECORDS, "$.data", _MARKETING_ERROR_CASES)}
    UNION ALL
    {_response_statuses_sql("calls", "call_responses", CALL_RECORDS, "$", _CALL_ERROR_CASES)}"""

MARKETING_REFETCH_REQUESTS = f"""
    WITH asked AS (
        SELECT shop, verdict, unnest(generate_series(
            date_from, least(date_to, fetched_at::DATE - 1), INTERVAL 1 DAY))::DATE AS date
        FROM marketing_responses JOIN ({RESPONSE_QUARANTINE}) USING (response_id)
        WHERE feed = 'marketing'),
    runs AS (
        SELECT *, date - (row_number() OVER (PARTITION BY shop ORDER BY date))::INT AS run
        FROM (SELECT shop, date FROM asked
              EXCEPT SELECT shop, date FROM asked WHERE verdict IN ('ok', 'empty')))
    SELECT shop, min(date) AS date_from, max(date) AS date_to
    FROM (SELECT *, (date - min(date) OVER (PARTITION BY shop, run)) // 11 AS request FROM runs)
    GROUP BY shop, run, request"""

LOAD_CURSORS = f"""
    SELECT 'orders' AS feed, NULL::VARCHAR AS shop, max(created_at) AS newest,
           NULL::TIMESTAMP AS last_inserted, {_resume_time_sql("stored_order_sales")} AS resume_from
    FROM stored_order_sales
    UNION ALL
    SELECT 'calls', NULL, {epoch_to_timestamp("max(start)")}, {epoch_to_timestamp("arg_max(start, id)")},
           coalesce({epoch_to_timestamp("max(start) + 1")}, {_FIRST_CALL_TIME})
    FROM stored_calls WHERE start IS NOT NULL
    UNION ALL
    SELECT 'marketing', shop, max(date), arg_max(date, id) FILTER (date IS NOT NULL),
           coalesce(max(date) + 1, '2017-03-01')
    FROM (FROM stored_cost_per_day UNION ALL BY NAME SELECT shop FROM marketing_responses)
    GROUP BY shop"""


def _sync_stats_sql(target: str, day: str, synced_sql: str) -> str:
    return f"""
    SELECT '{target}' AS target,
           (SELECT count(*) FROM stored_{target}) AS rows_before, count(*) AS rows_after,
           (SELECT max({day})::DATE FROM stored_{target}) AS newest_before,
           max({day})::DATE AS newest_after
    FROM ({synced_sql})"""


WAREHOUSE_SYNC_ALL = f"""
    WITH marketing AS ({MARKETING_SYNC})
    {_sync_stats_sql("order_sales", "created_at", ORDER_SALES_SYNC)} UNION ALL
    {_sync_stats_sql("cost_per_day", "date", "FROM marketing WHERE target = 'cost_per_day'")} UNION ALL
    {_sync_stats_sql("order_source", "date", "FROM marketing WHERE target = 'order_source'")} UNION ALL
    {_sync_stats_sql("calls", epoch_to_timestamp("start"), CALLS_SYNC)}"""

WAREHOUSE_BULK_APPEND = f"""
    SELECT target, {truncate_to_month("moment")} AS month, count(*) AS row_count,
           sum(amount)::DECIMAL(38, 2) AS control_total
    FROM (SELECT 'order_sales', created_at, order_sum FROM stored_order_sales
          UNION ALL SELECT 'calls', {epoch_to_timestamp("start")}, call_duration FROM stored_calls
          UNION ALL SELECT 'cost_per_day', date, cost FROM stored_cost_per_day
          UNION ALL SELECT 'order_source', date, NULL FROM stored_order_source
         ) t(target, moment, amount)
    GROUP BY ALL"""
