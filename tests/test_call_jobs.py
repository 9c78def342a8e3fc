"""Tests for the call ingestion jobs. All calls and malformed response bodies are synthetic."""

from datetime import date, datetime, timedelta

from shopledger.functions.times import to_epoch
from shopledger.operators.cursors import CallRules
from shopledger.plans import calls
from shopledger.sources.warehouse import CALL_QUARANTINE
from tests.feeds import call_response
from tests.support import make_df, rows_of, collect_values

AS_OF = datetime(2020, 8, 31, 12)
NOW = to_epoch(AS_OF)
MIDNIGHT = to_epoch(datetime(2020, 8, 1))


def append_calls(warehouse, *start_times):
    rows = [{"start": start, "person": "stored"} for start in start_times]
    warehouse.calls.append(make_df(warehouse.spark, "stored_calls", rows))


def fetched(*start_times):
    return [{"start": start, "person": "fetched"} for start in start_times]


def test_poll_range_is_capped_only_when_cursor_lags_over_a_month():
    config = CallRules()
    assert config.poll_range(NOW - 2_629_743, AS_OF) == (NOW - 2_629_742, NOW)
    assert config.poll_range(NOW - 2_629_744, AS_OF) == (
        NOW - 2_629_743,
        NOW - 2_629_744 + 864_000,
    )
    assert config.poll_range(None, AS_OF)[0] == to_epoch(datetime(2018, 1, 2))


def test_insertion_order_can_rewind_the_cursor(spark):
    stored = make_df(spark, "stored_calls", [(1, NOW - 10), (2, NOW - 50), (3, None)])
    responses = make_df(
        spark, "call_responses", [call_response(1, fetched(NOW - 20, NOW))]
    )
    by_time = calls.preview_call_polls(stored, responses, AS_OF)
    by_id = calls.preview_call_polls(stored, responses, AS_OF, order_by="id")
    assert (collect_values(by_time, "start"), collect_values(by_id, "start")) == (
        [NOW],
        [NOW - 20, NOW],
    )


def test_sync_appends_idempotently_and_quarantines_invalid_records(spark, warehouse):
    append_calls(warehouse, MIDNIGHT, MIDNIGHT, None)
    body = fetched(MIDNIGHT, MIDNIGHT + 1, MIDNIGHT + 1, NOW, NOW + 1, "soon")
    responses = make_df(
        spark, "call_responses", [call_response(1, body), call_response(2, None)]
    )
    for _ in range(2):
        calls.sync_calls(warehouse, responses, AS_OF)
        start_times = collect_values(warehouse.calls.read(), "start")
        assert start_times == [MIDNIGHT, MIDNIGHT, MIDNIGHT + 1, NOW, None]
        quarantined = warehouse.table(CALL_QUARANTINE).read()
        assert rows_of(quarantined, "response_id", "position") == [(1, 5), (2, None)]


def test_lookback_loads_late_arriving_calls_without_duplicates(spark, warehouse):
    for body in (fetched(NOW), fetched(NOW - 7_200, NOW - 60, NOW)):
        responses = make_df(spark, "call_responses", [call_response(1, body)])
        calls.sync_calls(warehouse, responses, AS_OF, lookback=timedelta(hours=1))
    assert collect_values(warehouse.calls.read(), "start") == [NOW - 60, NOW]


def test_backfill_overwrites_only_ranges_with_valid_responses(spark, warehouse):
    append_calls(
        warehouse, *(MIDNIGHT + offset for offset in (-1, 0, 99, 100, 250)), None
    )
    body = fetched(
        MIDNIGHT - 2, MIDNIGHT + 5, MIDNIGHT + 5, MIDNIGHT + 150, MIDNIGHT + 200
    )
    responses = make_df(
        spark,
        "call_responses",
        [
            call_response(1, body, MIDNIGHT - 50, MIDNIGHT + 99),
            call_response(2, "<html>", MIDNIGHT + 100, MIDNIGHT + 199),
            call_response(3, [], MIDNIGHT + 200, MIDNIGHT + 10**9),
        ],
    )
    for _ in range(2):
        calls.backfill_calls(warehouse, responses, date(2020, 8, 1))
        assert rows_of(warehouse.calls.read(), f"start - {MIDNIGHT}", "person") == [
            (-1, "stored"),
            (5, "fetched"),
            (100, "stored"),
            (200, "fetched"),
            (None, "stored"),
        ]


def test_backfill_of_local_day_can_span_two_partitions(spark, warehouse):
    day_start = MIDNIGHT - 3 * 3_600
    append_calls(
        warehouse, day_start - 1, day_start, day_start + 86_399, day_start + 86_400
    )
    responses = make_df(spark, "call_responses", [call_response(1, [], 0, NOW)])
    calls.backfill_calls(warehouse, responses, date(2020, 8, 1), zone="Europe/Istanbul")
    assert collect_values(warehouse.calls.read(), "start") == [
        day_start - 1,
        day_start + 86_400,
    ]


def test_merge_upserts_latest_call_records(spark, warehouse):
    append_calls(warehouse, 1, 2, 2)
    responses = make_df(
        spark,
        "call_responses",
        [
            call_response(
                1, [{"start": 2, "finish": 9}, {"start": 3}], fetched_at="2021-01-02"
            ),
            call_response(2, [{"start": 2, "finish": 0}], fetched_at="2021-01-01"),
        ],
    )
    for new_call_outcome in ("inserted", "replaced"):
        merged = calls.merge_calls(warehouse, responses)
        assert rows_of(merged, "start", "finish", "person", "outcome") == [
            (1, None, "stored", "kept"),
            (2, 9, None, "replaced"),
            (3, None, None, new_call_outcome),
        ]
