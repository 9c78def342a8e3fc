"""Input and fact table schemas, as ordered mappings of column name to Spark SQL type.

Timestamps are timezone-naive. Both timestamps and epoch seconds are interpreted as UTC.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

ORDER_HEADER = {
    "order_number": "string",
    "created_at": "timestamp_ntz",
    "phone_key": "string",
    "client_name": "string",
    "order_sum": "decimal(18,2)",
    "dop_trata": "decimal(18,2)",  # extra expense
    "shop_id": "bigint",
    "status_id": "bigint",
}

ORDER_SALES = {
    "order_number": "string",
    "created_at": "timestamp_ntz",
    "phone_key": "string",
    "client_name": "string",
    "net_price": "bigint",  # cost of goods, not revenue
    "order_sum": "decimal(18,2)",
    "project_name": "string",  # shop name
    "order_status": "string",
    "extra_expence": "decimal(18,2)",  # misspelling kept to match existing warehouses
    "item_count": "bigint",
}

LEGACY_ORDER_SALES = {
    name: ORDER_SALES[name]
    for name in ("order_number", "created_at", "net_price", "order_sum")
}

ORDER_SUMMARY = {
    "period": "date",
    "project_name": "string",
    "order_count": "bigint",
    "order_sum": "decimal(28,2)",
    "net_price": "bigint",
    "extra_expence": "decimal(28,2)",
    "item_count": "bigint",
}

CALLS = {
    "start": "bigint",
    "start_day": "string",
    "start_time": "string",
    "answer_time": "string",
    "answer": "bigint",
    "finish": "bigint",
    "from_number": "string",
    "to_number": "string",
    "disconnect_reason": "string",
    "line_number": "string",
    "records": "string",
    "entry_id": "string",
    "location": "string",
    "person": "string",
    "client": "string",
    "call_type": "string",
    "call_duration": "bigint",
}

COST_PER_DAY = {"date": "date", "source": "string", "cost": "bigint", "shop": "string"}

ORDER_SOURCE = {
    "date": "date",
    "order_id": "string",
    "source": "string",
    "shop": "string",
}

CALL_RESPONSES = {
    "response_id": "bigint",
    "date_from": "bigint",
    "date_to": "bigint",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

MARKETING_RESPONSES = {
    "response_id": "bigint",
    "shop": "string",
    "date_from": "date",
    "date_to": "date",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

INPUTS: Mapping[str, Columns] = {
    "crm_item_order": {
        "id": "bigint",
        "order_id": "bigint",
        "item_modification_id": "bigint",
        "status_id": "bigint",
    },
    "crm_orders": {"id": "bigint", **ORDER_HEADER},
    "crm_item_modification": {"id": "bigint", "prime_cost": "decimal(18,2)"},
    "crm_shops": {"id": "bigint", "title_eng": "string"},
    "crm_order_status": {"id": "bigint", "slug": "string"},
    "crm_item_order_status": {"id": "bigint"},
    "marketing_responses": MARKETING_RESPONSES,
    "call_responses": CALL_RESPONSES,
    "stored_order_sales": ORDER_SALES,
    "stored_calls": {"id": "bigint", **CALLS},
    "stored_cost_per_day": {"id": "bigint", **COST_PER_DAY},
    "stored_order_source": ORDER_SOURCE,
}


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing from a table or batch, or has the wrong type."""


def to_ddl(columns: Columns) -> str:
    """Convert ``columns`` to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_columns(source_name: str, actual: Columns, expected: Columns) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed."""
    mismatches = [
        f"{name} should be {dtype} but is {actual.get(name, 'missing')}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{source_name}: {'; '.join(mismatches)}")
