"""Streaming jobs over call responses: the call table, line load, alerts and order matches."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopledger.functions.phones import is_customer, normalize_phone
from shopledger.functions.times import HOUR_SECONDS, epoch_seconds
from shopledger.operators.call_feed import CALL_KEY, extract_call_records, decode_calls
from shopledger.operators.cursors import CallRules
from shopledger.operators.intervals import with_overlapping_buckets
from shopledger.plans.polling import poll_calls
from shopledger.plans.quarantine import CALL_FEED, screened
from shopledger.session import checkpointed
from shopledger.sources.services import RangeService
from shopledger.sources.warehouse import (
    CALL_ORDER_MATCHES,
    LINE_LOAD,
    MISSED_CALL_ALERTS,
    SEEN_CONTACTS,
    SEEN_INCOMING,
    SEEN_MISSES,
    Warehouse,
)
from shopledger.streaming.history import update_event_history
from shopledger.streaming.runner import Arrivals

WINDOW_SECONDS = HOUR_SECONDS
SLIDE_SECONDS = 900
MISSED_CALL_ALERT_THRESHOLD = 3

_CALL_LINE_KEY = (*CALL_KEY, "line_number")


def poll_call_service(
    warehouse: Warehouse,
    arrivals: Arrivals,
    service: RangeService,
    delay_seconds: int = 0,
    rules: CallRules = CallRules(),
) -> StreamingQuery:
    """Poll ``service`` to update the call table, retrying failed requests.

    Responses are written to the landing folder that the other streams read. Run this instead of
    ``stream_calls``, since a table supports only one writer.
    """
    landing_path = arrivals.path(CALL_FEED.responses)
    poll = partial(
        poll_calls,
        warehouse,
        service,
        landing_path,
        delay_seconds=delay_seconds,
        rules=rules,
    )
    return arrivals.repeat("call_polls", poll)


def stream_calls(warehouse: Warehouse, arrivals: Arrivals) -> StreamingQuery:
    """Load deduplicated call records into the call table and quarantine invalid input."""
    responses = arrivals.responses("call_responses")
    return arrivals.start("calls", responses, partial(add_calls, warehouse))


def stream_line_load(warehouse: Warehouse, arrivals: Arrivals) -> StreamingQuery:
    """Count incoming and answered calls per line over sliding one-hour windows."""
    calls = _read_incoming_calls(arrivals).selectExpr(
        *_CALL_LINE_KEY, "(answer > 0) IS TRUE AS answered"
    )
    return arrivals.start("line_load", calls, partial(update_line_load, warehouse))


def stream_missed_call_alerts(
    warehouse: Warehouse, arrivals: Arrivals
) -> StreamingQuery:
    """Upsert an alert for each missed call that is at least the caller's third within an hour."""
    misses = (
        _read_incoming_calls(arrivals)
        .filter("coalesce(answer, 0) <= 0")
        .select("phone", "start")
        .dropna()
    )
    return arrivals.start(
        "missed_call_alerts", misses, partial(update_alerts, warehouse)
    )


def stream_call_order_matches(
    warehouse: Warehouse, arrivals: Arrivals
) -> StreamingQuery:
    """Join orders to the customer's calls in the preceding hour, regardless of arrival order."""
    calls = _read_incoming_calls(arrivals).selectExpr(
        "phone AS phone_key", "start AS second", "entry_id"
    )
    orders = arrivals.read("crm_orders").select(
        "phone_key",
        epoch_seconds("created_at").alias("second"),
        F.col("id").alias("order_id"),
    )
    contacts = calls.unionByName(orders, allowMissingColumns=True)
    contacts = contacts.filter(is_customer() & F.isnotnull("second"))
    return arrivals.start(
        "call_order_matches", contacts, partial(add_matches, warehouse)
    )


def add_calls(warehouse: Warehouse, responses: DataFrame) -> None:
    with screened(warehouse, CALL_FEED, responses) as decoded:
        update_event_history(warehouse.calls, extract_call_records(decoded))


def update_line_load(warehouse: Warehouse, calls: DataFrame) -> None:
    """Recompute and upsert the windows affected by a batch of incoming calls."""
    context = update_event_history(
        warehouse.table(SEEN_INCOMING), calls, WINDOW_SECONDS, "line_number"
    )
    if context is None:
        return
    window_starts = (
        f"sequence(slide - {WINDOW_SECONDS - SLIDE_SECONDS}, slide, {SLIDE_SECONDS})"
    )
    windows = checkpointed(
        context.events.groupBy(*_CALL_LINE_KEY)
        .agg(F.bool_or("answered").alias("answered"), F.bool_or("fresh").alias("fresh"))
        .selectExpr("*", f"start - pmod(start, {SLIDE_SECONDS}) AS slide")
        .selectExpr("*", f"explode({window_starts}) AS window_start")
        .groupBy("line_number", "window_start")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(answered) AS answered"),
            F.expr("bool_or(fresh) AS fresh"),
        )
        .filter("fresh")
    )
    keys = windows.select("line_number", "window_start")
    table = warehouse.table(LINE_LOAD)
    table.replace_keys(keys, windows, context.partitions_in(table))


def update_alerts(warehouse: Warehouse, misses: DataFrame) -> None:
    """Recompute alerts for the batch's missed calls and any later ones whose window they affect."""
    context = update_event_history(
        warehouse.table(SEEN_MISSES), misses, WINDOW_SECONDS, "phone"
    )
    if context is None:
        return
    # Sorted descending, both frames only expand, so even an autodialer burst takes linear time.
    newest_first = Window.partitionBy("phone", "bucket").orderBy(F.desc("start"))
    since_window_start = newest_first.rangeBetween(
        Window.unboundedPreceding, WINDOW_SECONDS
    )
    after_current_call = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    rolling_counts = {
        name: count.over(since_window_start) - count.over(after_current_call)
        for name, count in (("misses", F.count("*")), ("news", F.count_if("fresh")))
    }
    alerts = checkpointed(
        with_overlapping_buckets(context.events, "start", -WINDOW_SECONDS)
        .withColumns(
            {**rolling_counts, "first_start": F.min("start").over(since_window_start)}
        )
        .filter(f"own AND news > 0 AND misses >= {MISSED_CALL_ALERT_THRESHOLD}")
    )
    table = warehouse.table(MISSED_CALL_ALERTS)
    table.replace_keys(
        alerts.select("phone", "start"), alerts, context.partitions_in(table)
    )


def add_matches(warehouse: Warehouse, contacts: DataFrame) -> None:
    """Append new call-order matches where at least one side is in the current batch."""
    context = update_event_history(
        warehouse.table(SEEN_CONTACTS), contacts, WINDOW_SECONDS, "phone_key"
    )
    if context is None:
        return
    bucketed = with_overlapping_buckets(context.events, "second", -WINDOW_SECONDS)
    orders = bucketed.filter("order_id IS NOT NULL AND own").drop("entry_id")
    calls = bucketed.filter("order_id IS NULL").selectExpr(
        "phone_key", "bucket", "entry_id", "second AS start", "fresh AS fresh_call"
    )
    matches = (
        orders.join(calls, ["phone_key", "bucket"])
        .selectExpr("*", "second - start AS lead_seconds")
        .filter(
            f"(fresh OR fresh_call) AND lead_seconds BETWEEN 0 AND {WINDOW_SECONDS}"
        )
    )
    table = warehouse.table(CALL_ORDER_MATCHES)
    table.append_new(matches, table.read(context.partitions_in(table)))


def _read_incoming_calls(arrivals: Arrivals) -> DataFrame:
    records = extract_call_records(decode_calls(arrivals.responses("call_responses")))
    return records.filter("call_type = 'in'").withColumn(
        "phone", normalize_phone("from_number")
    )
