"""Shared DuckDB SQL fragments for the reference queries.

Each package has a ``sql`` module with reference implementations of its queries, written for
clarity rather than scale. The tests compare the Spark results against them.
"""

from shopledger.operators.marketing_feed import ATTRIBUTION_FIELD
from shopledger.schemas import CALLS, ORDER_SALES

ORDER_COLUMNS = ", ".join(ORDER_SALES)
CALL_COLUMNS = ", ".join(CALLS)
CALL_KEY = "entry_id, start, from_number, to_number"

FIRST_ORDER_TIME = "TIMESTAMP '2017-01-01 00:00:01'"
EXTRACTED_AT = "TIMESTAMP '2021-03-31 12:00:00'"

IS_CUSTOMER = "phone_key NOT IN ('', '0000000000')"


def order_facts(start_time: str, end_time: str, line_filter: str = "true") -> str:
    """Build SQL returning one row per order number for orders created in the inclusive range."""
    return f"""
    SELECT h.order_number, h.created_at, h.phone_key, h.client_name, g.net_price, h.order_sum,
           s.title_eng AS project_name, t.slug AS order_status, h.dop_trata AS extra_expence,
           g.item_count
    FROM (SELECT min(o.id) AS id, round(sum(v.prime_cost))::BIGINT AS net_price,
                 count(*) AS item_count
          FROM crm_item_order l
          LEFT JOIN crm_item_modification v ON v.id = l.item_modification_id
          LEFT JOIN crm_item_order_status ls ON ls.id = l.status_id
          LEFT JOIN crm_orders o ON o.id = l.order_id
          WHERE o.created_at BETWEEN {start_time} AND {end_time} AND {line_filter}
          GROUP BY o.order_number) g
    JOIN crm_orders h ON h.id = g.id
    LEFT JOIN crm_shops s ON s.id = h.shop_id
    LEFT JOIN crm_order_status t ON t.id = h.status_id"""


def build_summaries_sql(facts_sql: str) -> str:
    """Build SQL that aggregates an order facts query by day, month and year."""
    return f"""
    SELECT grain, date_trunc(grain, created_at)::DATE AS period, project_name,
           count(*) AS order_count, sum(order_sum)::DECIMAL(28, 2) AS order_sum,
           sum(net_price)::BIGINT AS net_price,
           sum(extra_expence)::DECIMAL(28, 2) AS extra_expence,
           sum(item_count)::BIGINT AS item_count
    FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM ({facts_sql}))
    GROUP BY 1, 2, 3"""


def epoch_to_timestamp(seconds: str) -> str:
    return f"make_timestamp(({seconds}) * 1000000)"


def truncate_to_month(timestamp: str) -> str:
    return f"date_trunc('month', {timestamp})::DATE"


def normalize_phone_sql(phone_number: str) -> str:
    digits = f"regexp_replace({phone_number}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({digits}) >= 10 THEN right({digits}, 10) END"


def sum_money(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(28, 2)"


def documents(responses_table: str) -> str:
    """Build SQL that parses each response body into the JSON column ``doc``, null if invalid."""
    return f"SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc FROM {responses_table}"


def _extract_call_field(name: str) -> str:
    expr = f"json_extract_string(element, '$.{name}')"
    if CALLS[name] == "bigint":
        expr = f"if(regexp_full_match({expr}, '-?[0-9]+'), try_cast({expr} AS BIGINT), NULL)"
    return f'{expr} AS "{name}"'


def explode_costs_sql(days_sql: str) -> str:
    """Build SQL that explodes day records into one row per ``source`` with its ``cost``."""
    return rf"""
    SELECT * EXCLUDE (entry, amount, x), entry.key AS source,
           CASE WHEN coalesce(amount, '') = '' THEN 0
                WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(floor(x) + (x - floor(x) >= 0.5)::INT AS BIGINT) END AS cost
    FROM (SELECT *, entry.value AS amount, try_cast(entry.value AS DOUBLE) AS x
          FROM (SELECT *, unnest(map_entries(from_json(costs, '"MAP(VARCHAR, VARCHAR)"'))) AS entry
                FROM ({days_sql}) WHERE json_type(costs) = 'OBJECT'))"""


def attribution_rows(days_sql: str) -> str:
    """Build SQL that explodes day records into one row per ``order_id`` and ``source`` entry."""
    return f"""
    SELECT *, json_extract_string(entry, '$.id') AS order_id,
           json_extract_string(entry, '$.source') AS source
    FROM (SELECT *, unnest(entries) AS entry FROM ({days_sql}))"""


def union_marketing_sql(
    costs_sql: str, attribution_sql: str, extra_cols: str = ""
) -> str:
    return f"""
    SELECT 'cost_per_day' AS target, shop, date, source, cost, NULL::VARCHAR AS order_id, {extra_cols}
    FROM ({costs_sql})
    UNION ALL
    SELECT 'order_source', shop, date, source, NULL, order_id, {extra_cols} FROM ({attribution_sql})"""


ALL_ORDER_FACTS = order_facts(FIRST_ORDER_TIME, EXTRACTED_AT)

DISTINCT_ORDERS = "SELECT DISTINCT * FROM stored_order_sales"

DISTINCT_CALLS = f"""
    SELECT * FROM stored_calls WHERE start IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY {CALL_KEY})"""

DATED_COSTS = """
    SELECT * FROM stored_cost_per_day WHERE date IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY shop, date, source)"""

CALL_REQUESTS = f"""
    SELECT date_from, date_to, coalesce(json_type(doc) = 'ARRAY', false) AS succeeded
    FROM ({documents("call_responses")}) WHERE date_from <= date_to"""

CALL_ELEMENTS = f"""
    SELECT response_id, fetched_at, unnest(items) AS element,
           generate_subscripts(items, 1) - 1 AS position
    FROM (SELECT *, json_extract(doc, '$[*]') AS items FROM ({documents("call_responses")}))"""

CALL_RECORDS = f"""
    SELECT * FROM (
        SELECT response_id, fetched_at, position, {", ".join(map(_extract_call_field, CALLS))}
        FROM ({CALL_ELEMENTS}))
    WHERE start IS NOT NULL"""

DAY_RECORDS = rf"""
    SELECT response_id, position::INT AS position, fetched_at, shop,
           try_cast(written AS DATE) AS date, json_extract(element, '$.costs') AS costs,
           list_filter(json_extract(element, '$.{ATTRIBUTION_FIELD}[*]'),
                       lambda entry: json_type(entry) = 'OBJECT') AS entries,
           coalesce(len(json_keys(costs)), 0)::BIGINT AS cost_entries,
           len(entries)::BIGINT AS order_entries,
           row_number() OVER (PARTITION BY shop, written ORDER BY fetched_at DESC,
                              response_id DESC, position DESC) = 1 AS is_current
    FROM (SELECT *, json_extract_string(element, '$.date') AS written
          FROM (SELECT response_id, fetched_at, shop, unnest(items) AS element,
                       generate_subscripts(items, 1) - 1 AS position
                FROM (SELECT *, json_extract(doc, '$.data[*]') AS items
                      FROM ({documents("marketing_responses")})
                      WHERE json_extract_string(doc, '$.status') = 'success')))
    WHERE regexp_full_match(written, '\d\d\d\d-\d\d-\d\d')
      AND try_cast(written AS DATE) >= DATE '0001-01-01'"""

CURRENT_DAYS = f"SELECT * FROM ({DAY_RECORDS}) WHERE is_current"
