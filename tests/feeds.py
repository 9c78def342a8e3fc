"""Builders for raw API response rows. All calls, costs and malformed bodies are synthetic."""

import json

from shopledger.operators.marketing_feed import ATTRIBUTION_FIELD


def call_response(response_id, calls, date_from=0, date_to=0, fetched_at="2021-01-01"):
    """Build a call response row, JSON-encoding ``calls`` if it is a list and not a raw body."""
    body = json.dumps(calls) if isinstance(calls, list) else calls
    return response_id, date_from, date_to, fetched_at, body


def marketing_response(response_id, shop, days, fetched_at="2021-01-01"):
    """Build a success response row from a list of ``days``; a non-list is used as the raw body."""
    body = (
        json.dumps({"status": "success", "data": days})
        if isinstance(days, list)
        else days
    )
    return response_id, shop, "2020-01-01", "2020-01-11", fetched_at, body


def day(date, costs=None, orders=()):
    attributions = [{"id": order_id, "source": "search"} for order_id in orders]
    return {"date": date, "costs": costs, ATTRIBUTION_FIELD: attributions}
