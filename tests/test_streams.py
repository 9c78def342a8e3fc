"""Streaming tests for late data, failures and replayed batches. Phone numbers are synthetic."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from shopledger.sources.datasets import Dataset
from shopledger.sources.warehouse import (
    CALL_ORDER_MATCHES,
    CALL_QUARANTINE,
    LINE_LOAD,
    MISSED_CALL_ALERTS,
    SEEN_INCOMING,
    SUMMARY_LAYOUTS,
    Warehouse,
)
from shopledger.streaming import calls, marketing, orders
from shopledger.streaming.history import update_event_history
from shopledger.streaming.runner import Arrivals
from tests.awkward import write_tables
from tests.feeds import call_response, day, marketing_response
from tests.support import make_crm_source, make_df, rows_of, collect_values

PHONE = "0000000042"
# 1 August 2020, 00:00 UTC. Timestamps on either side fall into different partitions.
MONTH_BOUNDARY_EPOCH = 1_596_240_000


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def arrivals(spark, tmp_path):
    return Arrivals(spark, str(tmp_path / "arrivals"), str(tmp_path / "progress"))


@pytest.fixture
def deliver(spark, warehouse, arrivals):
    """Append input rows, then run a stream from its checkpoint until all input is processed."""

    def write_and_process(start_stream, **tables):
        for table, rows in tables.items():
            make_df(spark, table, rows).write.parquet(arrivals.path(table), "append")
        start_stream(warehouse, arrivals).awaitTermination()

    return write_and_process


def build_call_responses(*offsets, answer=0):
    call = {"call_type": "in", "from_number": f"+9 {PHONE}", "answer": answer}
    return [
        call_response(
            1, [{**call, "start": MONTH_BOUNDARY_EPOCH + offset} for offset in offsets]
        )
    ]


def test_calls_are_stored_exactly_once_after_failure_and_redelivery(
    warehouse, deliver, stop_before_writing
):
    responses = [
        call_response(
            1, [{"start": MONTH_BOUNDARY_EPOCH}, {"start": MONTH_BOUNDARY_EPOCH}, {}]
        )
    ]
    stop_before_writing("calls")
    with pytest.raises(StreamingQueryException):
        deliver(calls.stream_calls, call_responses=responses)
    deliver(
        calls.stream_calls,
        call_responses=[*responses, call_response(2, [{"start": 5}])],
    )
    assert collect_values(warehouse.calls.read(), "start") == [5, MONTH_BOUNDARY_EPOCH]
    assert warehouse.table(CALL_QUARANTINE).read().count() == 1


def test_late_order_lines_are_summed_before_rounding_and_can_replace_header(
    spark, warehouse, deliver, stop_before_writing
):
    source = make_crm_source(
        spark,
        orders=[(1, "A", "2020-01-01"), (2, "A", "2020-06-01")],
        variants=[(7, "0.25")],
    )
    start_stream = partial(orders.stream_order_facts, source=source)
    columns = ("month(created_at)", "net_price", "item_count")
    deliver(start_stream, crm_item_order=[(10, 2, 7)])
    assert rows_of(warehouse.order_sales.read(), *columns) == [(6, 0, 1)]
    stop_before_writing("order_sales")
    with pytest.raises(StreamingQueryException):
        deliver(start_stream, crm_item_order=[(11, 1, 7), (12, 99, 7)])
    deliver(start_stream)
    assert rows_of(warehouse.order_sales.read(), *columns) == [(1, 1, 2)]


def test_summaries_ignore_redelivered_facts(warehouse, deliver, stop_before_writing):
    fact = ("A", "2020-01-01")
    stop_before_writing("orders_by_day")
    with pytest.raises(StreamingQueryException):
        deliver(orders.stream_order_summaries, stored_order_sales=[fact])
    deliver(
        orders.stream_order_summaries, stored_order_sales=[fact, ("a", "2020-02-01")]
    )
    yearly_df = warehouse.table(SUMMARY_LAYOUTS["year"]).read()
    assert rows_of(yearly_df, "period", "order_count", "order_sum") == [
        (date(2020, 1, 1), 2, None)
    ]


def test_line_load_counts_call_once_when_answer_arrives_late(
    warehouse, deliver, stop_before_writing
):
    deliver(calls.stream_line_load, call_responses=build_call_responses(-1, 0))
    stop_before_writing("line_load")
    with pytest.raises(StreamingQueryException):
        deliver(
            calls.stream_line_load,
            call_responses=build_call_responses(0, answer=MONTH_BOUNDARY_EPOCH),
        )
    deliver(calls.stream_line_load)
    line_load_df = warehouse.table(LINE_LOAD).read()
    assert rows_of(
        line_load_df, f"window_start - {MONTH_BOUNDARY_EPOCH}", "calls", "answered"
    ) == [
        (-3600, 1, 0),
        (-2700, 2, 1),
        (-1800, 2, 1),
        (-900, 2, 1),
        (0, 1, 1),
    ]


def test_late_missed_call_creates_and_updates_subsequent_alerts(warehouse, deliver):
    columns = (
        f"start - {MONTH_BOUNDARY_EPOCH}",
        "misses",
        f"first_start - {MONTH_BOUNDARY_EPOCH}",
    )
    deliver(
        calls.stream_missed_call_alerts,
        call_responses=build_call_responses(0, 10, 10, 3000, 3001),
    )
    deliver(calls.stream_missed_call_alerts, call_responses=build_call_responses(-600))
    assert rows_of(warehouse.table(MISSED_CALL_ALERTS).read(), *columns) == [
        (10, 3, -600),
        (3000, 4, -600),
        (3001, 4, 0),
    ]


def test_orders_and_calls_match_whichever_arrives_first(
    warehouse, deliver, stop_before_writing
):
    start_stream = calls.stream_call_order_matches
    deliver(
        start_stream,
        crm_orders=[(1, "A", "2020-08-01", PHONE)],
        call_responses=build_call_responses(1),
    )
    stop_before_writing("call_order_matches")
    with pytest.raises(StreamingQueryException):
        deliver(start_stream, call_responses=build_call_responses(-3601, -3600, 0))
    deliver(
        start_stream,
        crm_orders=[(2, "B", "2020-08-01 01:00:01", PHONE)],
        call_responses=build_call_responses(0),
    )
    matches_df = warehouse.table(CALL_ORDER_MATCHES).read()
    assert rows_of(matches_df, "order_id", "lead_seconds") == [
        (1, 0),
        (1, 3600),
        (2, 3600),
    ]


def get_last_commit_changes(table):
    return table.changed_since(table.version().number - 1)


def test_late_order_line_rewrites_one_partition_without_reading_source_lines(
    spark, warehouse, deliver, tmp_path
):
    headers = [(n, f"N{n}", date(2020, 1, n)) for n in (1, 2, 3)]
    crm_dir = write_tables(tmp_path / "crm", {"crm_orders": headers})
    Path(crm_dir, "crm_item_order.parquet").write_text("deliberately unreadable")
    start_stream = partial(
        orders.stream_order_facts, source=Dataset(spark, crm_dir).crm
    )
    deliver(start_stream, crm_item_order=[(n, n) for n in (1, 2, 3)])
    deliver(start_stream, crm_item_order=[(4, 2)])
    assert get_last_commit_changes(warehouse.order_sales) == ["2020-01-02"]
    assert collect_values(warehouse.order_sales.read(), "item_count") == [1, 1, 2]


def test_single_day_update_rewrites_one_partition_per_table(spark, warehouse):
    for batch_id, days in enumerate([(1, 2, 3), (2,)]):
        records = [day(f"2020-08-0{n}", {"s": batch_id}) for n in days]
        responses_df = make_df(
            spark, "marketing_responses", [marketing_response(batch_id, "a", records)]
        )
        marketing.apply_responses(warehouse, responses_df)
        facts = [(batch_id, date(2020, 8, n)) for n in days] + [(0, "2020-01-01")]
        orders.add_facts(warehouse, make_df(spark, "stored_order_sales", facts))
        start_times = [
            MONTH_BOUNDARY_EPOCH + n * 86_400 - 40_000 + 2 * k + batch_id
            for n in days
            for k in range(3)
        ]
        events_df = make_df(
            spark, SEEN_INCOMING.columns, [(None, start) for start in start_times]
        )
        calls.update_line_load(warehouse, events_df)
        calls.update_alerts(
            warehouse, events_df.selectExpr(f"'{PHONE}' AS phone", "start")
        )
    line_load_table, alerts_table = map(
        warehouse.table, (LINE_LOAD, MISSED_CALL_ALERTS)
    )
    for table in (
        warehouse.cost_per_day,
        warehouse.order_sales,
        line_load_table,
        alerts_table,
    ):
        assert get_last_commit_changes(table) == ["2020-08-02"]
    assert get_last_commit_changes(warehouse.table(SUMMARY_LAYOUTS["day"])) == [
        "2020-08-01"
    ]


def test_late_event_loads_only_history_within_its_time_window(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), daily=False).table(SEEN_INCOMING)

    def make_events_df(line_numbers, days, offset_seconds):
        start_times = [MONTH_BOUNDARY_EPOCH + n * 86_400 + offset_seconds for n in days]
        rows = [
            {"line_number": line, "start": start}
            for line in line_numbers
            for start in start_times
        ]
        return make_df(spark, SEEN_INCOMING.columns, rows)

    update_event_history(
        table, make_events_df("ab", (1, 10, 20), 0), 3_600, "line_number"
    )
    history = update_event_history(
        table, make_events_df("a", (1, 20), 5), 3_600, "line_number"
    )
    existing_rows = rows_of(
        history.events.filter("NOT fresh"),
        "line_number",
        f"start - {MONTH_BOUNDARY_EPOCH}",
    )
    assert existing_rows == [("a", 86_400), ("a", 20 * 86_400)]


def test_stream_writes_to_existing_monthly_partitioned_table(spark, warehouse):
    monthly_warehouse = Warehouse(spark, warehouse.root, daily=False)
    monthly_warehouse.order_sales.append(
        make_df(spark, "stored_order_sales", [("old", "2020-01-09")])
    )
    source = make_crm_source(spark, orders=[(1, "A", "2020-01-15")])
    for line_id in (1, 2):
        orders.ingest_order_lines(
            warehouse, source(lines=make_df(spark, "crm_item_order", [(line_id, 1)]))
        )
    assert collect_values(warehouse.order_sales.read(), "item_count") == [2, None]


def test_processing_time_trigger_picks_up_new_files(spark, warehouse, arrivals):
    def write_call_response(start):
        responses_df = make_df(
            spark, "call_responses", [call_response(start, [{"start": start}])]
        )
        responses_df.write.parquet(arrivals.path("call_responses"), "append")

    write_call_response(1)
    polling_source = Arrivals(
        spark, arrivals.folder, arrivals.progress_folder, every="200 milliseconds"
    )
    query = calls.stream_calls(warehouse, polling_source)
    try:
        query.processAllAvailable()
        write_call_response(2)
        # The first call may return after a trigger that listed files just before the write.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(warehouse.calls.read(), "start") == [1, 2]
