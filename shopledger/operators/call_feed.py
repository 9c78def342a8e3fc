"""Decode call records from API responses and deduplicate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.documents import with_elements
from shopledger.functions.numbers import parse_strict_integer
from shopledger.operators.keys import get_latest_per_key
from shopledger.operators.responses import get_body_error, explode_elements
from shopledger.schemas import CALLS, to_ddl

# The legs of a transferred call share an entry_id, so it is not a unique key by itself.
CALL_KEY = ("entry_id", "start", "from_number", "to_number")


def decode_calls(responses: DataFrame) -> DataFrame:
    """Decode JSON arrays of calls; see ``operators.responses`` for the output schema.

    Unknown fields are dropped, and missing or malformed ones are null. An element is ``usable``
    if its ``start`` can be parsed. Fields that are neither numbers nor strings stay as raw JSON.
    """
    elements = explode_elements(
        with_elements(
            responses,
            f"struct<{to_ddl(dict.fromkeys(CALLS, 'string'))}>",
            verbatim=CALLS,
        ),
        fault=get_body_error("["),
        is_usable=lambda call: parse_strict_integer(call["start"]).isNotNull(),
    )
    integer_cols = [name for name, dtype in CALLS.items() if dtype == "bigint"]
    return elements.withColumns(
        {name: parse_strict_integer(F.col(name)) for name in integer_cols}
    )


def extract_call_records(decoded: DataFrame) -> DataFrame:
    """Return the usable elements in the call table's schema, including duplicates."""
    return decoded.filter("usable").selectExpr(*CALLS)


def get_latest_call_records(decoded: DataFrame) -> DataFrame:
    """Return the most recently fetched record of each call, superseding any in-progress ones."""
    fetch_order = ("fetched_at", "response_id", "position")
    records = decoded.filter("usable").selectExpr(*CALLS, *fetch_order)
    return get_latest_per_key(records, CALL_KEY, fetch_order).selectExpr(*CALLS)


def extract_call_requests(responses: DataFrame) -> DataFrame:
    """Return each request's range in epoch seconds and whether it ``succeeded`` with an array."""
    parsed = with_elements(responses.filter("date_from <= date_to"), "string")
    return parsed.select(
        "date_from", "date_to", get_body_error("[").isNull().alias("succeeded")
    )


def deduplicate_calls(stored_calls: DataFrame, *columns: str) -> DataFrame:
    """Return the key, ``id`` and ``columns`` of the last inserted row of each call.

    Rows with a null ``start`` are dropped.
    """
    valid_calls = stored_calls.filter("start IS NOT NULL").selectExpr(
        *CALL_KEY, "id", *columns
    )
    return get_latest_per_key(valid_calls, CALL_KEY, ["id"])
