"""Tests for fetching from range services, stubbed with local files so no server is needed."""

import json
import time
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from shopledger.functions.times import from_epoch
from shopledger.operators.cursors import CallRules, MarketingLoadConfig
from shopledger.plans import fetching
from shopledger.plans.polling import poll_calls, poll_marketing
from shopledger.plans.quarantine import CALL_FEED
from shopledger.sources.datasets import Dataset
from shopledger.sources.services import FetchError, RangeService
from shopledger.sources.warehouse import CALL_QUARANTINE
from shopledger.streaming.calls import poll_call_service
from shopledger.streaming.runner import Arrivals
from tests.feeds import call_response, day
from tests.support import make_df, get_query_plan, rows_of, collect_values

NOW = datetime(2021, 1, 1)
# Dummy token, not a real credential.
TOKEN = "made-up-token-123"


def requests_for(spark, start, end):
    epoch_range = fetching.build_epoch_range(spark, start, end)
    return fetching.build_call_requests(epoch_range, CallRules(slice_seconds=10))


def test_call_requests_cover_the_range_without_overlap(spark):
    assert rows_of(requests_for(spark, 5, 25)) == [(5, 14), (15, 24), (25, 25)]
    assert rows_of(requests_for(spark, 5, 4)) == []


def test_marketing_requests_span_eleven_dates(spark):
    schema = {"shop": "string", "range_from": "date", "range_to": "date"}
    ranges = make_df(spark, schema, [("a", "2020-03-01", "2020-03-12")])
    assert rows_of(fetching.build_marketing_requests(ranges)) == [
        ("a", date(2020, 3, 1), date(2020, 3, 11)),
        ("a", date(2020, 3, 12), date(2020, 3, 12)),
    ]


def test_responses_land_unchanged_with_increasing_ids(spark, tmp_path):
    bodies = {"0-9": '[{"start":3,"call_duration":7,"person":"Ким"}]', "10-12": "[]"}
    for name, body in bodies.items():
        (tmp_path / name).write_text(body, encoding="utf-8")
    service = RangeService(tmp_path.as_uri() + "/{date_from}-{date_to}")
    dataset = Dataset(spark, str(tmp_path))
    requests = requests_for(spark, 0, 12)
    first, second = (
        fetching.land_answers(
            CALL_FEED, service, requests, dataset.path("call_responses"), NOW
        )
        for _ in range(2)
    )
    summary = rows_of(fetching.summarize_call_landing(first))
    assert summary == [(0, 9, 1, 3, 3, 7), (10, 12, 0, None, None, 0)]
    first_ids, second_ids = (
        collect_values(landing.responses, "response_id") for landing in (first, second)
    )
    assert max(first_ids) < min(second_ids)
    assert collect_values(dataset.read("call_responses"), "body") == sorted(
        [*bodies.values()] * 2
    )


def test_request_params_are_url_encoded_and_token_is_not_leaked(spark):
    echo_service = RangeService(
        "s://ads?shop={shop}&token={token}", TOKEN, transport=str
    )
    responses = echo_service.fetch(make_df(spark, {"shop": "string"}, [("a&b /ю",)]))
    assert collect_values(responses, "body") == [
        f"s://ads?shop=a%26b%20%2F%D1%8E&token={TOKEN}"
    ]
    assert TOKEN not in get_query_plan(responses) + repr(echo_service)


def test_small_responses_are_batched_and_large_response_flushes_batch(spark):
    def fake_transport(url):
        if url == "7":
            raise ConnectionError
        return url * (1 << 20 if url in ("40", "41") else 1)

    service = RangeService(
        "{id}", parallel_requests=1, attempts=1, transport=fake_transport
    )
    requests = pa.record_batch({"id": range(100)})
    assert [len(batch) for batch in service._answered(requests, tolerant=True)] == [
        41,
        1,
        58,
    ]
    bodies = dict(service.fetch(spark.range(100), tolerant=True).collect())
    assert bodies == {n: None if n == 7 else fake_transport(str(n)) for n in range(100)}


def test_transient_failures_are_retried(spark):
    failures = [ConnectionResetError(), TimeoutError()]

    def flaky_transport(url):
        if failures:
            raise failures.pop()
        return "[]"

    service = RangeService(
        "s://calls", first_pause_seconds=0, transport=flaky_transport
    )
    assert collect_values(service.fetch(requests_for(spark, 0, 0)), "body") == ["[]"]


def test_failed_fetch_raises_without_writing_output_or_leaking_token(spark, tmp_path):
    (tmp_path / f"{TOKEN}-0").write_text("[]")
    service = RangeService(
        tmp_path.as_uri() + "/{token}-{date_from}", TOKEN, attempts=1
    )
    requests = requests_for(spark, 0, 12)
    landing_path = str(tmp_path / "landed")
    with pytest.raises(
        Exception, match="no answer for date_from=10, date_to=12"
    ) as exc_info:
        fetching.land_answers(CALL_FEED, service, requests, landing_path, NOW)
    assert TOKEN not in str(exc_info.value)
    assert not Path(landing_path).exists()


def test_error_page_is_not_treated_as_empty_response(spark, tmp_path):
    # The stub service returns a fake error page for every request.
    service = RangeService("<html>busy</html>", transport=str)
    landing_path = str(tmp_path / "landed")
    job = partial(
        fetching.land_answers,
        CALL_FEED,
        service,
        requests_for(spark, 0, 0),
        landing_path,
        NOW,
    )
    with pytest.raises(FetchError, match="malformed"):
        job()
    assert not Path(landing_path).exists()
    assert collect_values(job(keep_bad_answers=True).responses, "body") == [
        "<html>busy</html>"
    ]


def test_only_ranges_without_successful_response_are_retried(spark):
    call_rows = [call_response(1, "<html>", 0, 99), call_response(2, [], 10, 19)]
    assert rows_of(
        fetching.find_call_retry_ranges(make_df(spark, "call_responses", call_rows))
    ) == [
        (0, 9),
        (20, 99),
    ]
    marketing_rows = [
        (1, "a", "2020-01-01", "2020-01-11", "2020-01-10", None),
        (
            2,
            "a",
            "2020-01-03",
            "2020-01-13",
            "2020-01-05",
            '{"status":"success","data":[]}',
        ),
    ]
    responses = make_df(spark, "marketing_responses", marketing_rows)
    assert rows_of(fetching.find_marketing_retry_ranges(responses)) == [
        ("a", date(2020, 1, 1), date(2020, 1, 2)),
        ("a", date(2020, 1, 5), date(2020, 1, 9)),
    ]


def test_decode_parallelism_is_not_limited_by_fetch_concurrency(spark, tmp_path):
    service = RangeService("[]", parallel_requests=1, transport=str)
    requests = requests_for(spark, 0, 9_999)
    landing = fetching.land_answers(CALL_FEED, service, requests, str(tmp_path), NOW)
    assert len(landing.decoded.inputFiles()) == spark.sparkContext.defaultParallelism


def test_call_poll_stops_at_failure_and_next_poll_retries(warehouse, tmp_path):
    service = RangeService(tmp_path.as_uri() + "/{date_from}", attempts=1)
    config = CallRules(history_start=from_epoch(0), slice_seconds=10)
    poll = partial(
        poll_calls, warehouse, service, str(tmp_path / "in"), from_epoch(34), 5, config
    )
    for start in (0, 20):
        (tmp_path / str(start)).write_text(json.dumps([{"start": start + 9}] * 2))
    assert rows_of(poll().failed, "date_from", "date_to", "verdict") == [
        (10, 19, "no_body")
    ]
    assert collect_values(warehouse.calls.read(), "start") == [9]
    assert collect_values(warehouse.table(CALL_QUARANTINE).read(), "date_from") == [10]
    (tmp_path / "10").write_text('[{"start":15}]')
    for _ in range(2):
        assert poll().failed.isEmpty()
    assert collect_values(warehouse.calls.read(), "start") == [9, 15, 29]


def test_shop_failure_is_isolated_and_restart_loads_each_day_exactly_once(
    spark, warehouse, tmp_path, stop_before_writing
):
    def write_response(shop, day_of_month):
        days = [
            day(f"2020-12-{day_of_month}", {"search": day_of_month}, [day_of_month])
        ]
        body = json.dumps({"status": "success", "data": days})
        (tmp_path / f"{shop}-2020-12-{day_of_month}").write_text(body)

    service = RangeService(tmp_path.as_uri() + "/{shop}-{date_from}", attempts=1)
    config = MarketingLoadConfig(history_start=date(2020, 12, 29), request_days=1)
    shops = make_df(spark, {"shop": "string"}, ["a", "b"])
    poll = partial(
        poll_marketing, warehouse, service, str(tmp_path / "in"), NOW, shops, config
    )
    for shop, day_of_month in [("a", 29), ("a", 31), ("b", 29), ("b", 30), ("b", 31)]:
        write_response(shop, day_of_month)
    loaded = rows_of(poll().loaded, "shop", "day(date)")
    assert loaded == [("a", 29), ("b", 29), ("b", 30), ("b", 31)]
    write_response("a", 30)
    stop_before_writing("cost_per_day")
    with pytest.raises(InterruptedError):
        poll()
    assert rows_of(poll().loaded, "shop", "day(date)") == [("a", 30), ("a", 31)]
    for table in (warehouse.cost_per_day, warehouse.order_source):
        assert collect_values(table.read(), "day(date)") == [29, 29, 30, 30, 31, 31]


def test_restarted_poller_retries_failed_ranges(spark, warehouse, tmp_path):
    source = Arrivals(spark, str(tmp_path), str(tmp_path / "progress"))
    # The stub service returns a fake error page for every request.
    service = RangeService("<html>busy</html>", transport=str)
    start_epoch = int(time.time()) - 9_000
    config = CallRules(history_start=from_epoch(start_epoch))
    for _ in range(2):
        poll_call_service(warehouse, source, service, 600, config).awaitTermination()
        time.sleep(1)
    requested_ranges = rows_of(
        Dataset(spark, source.folder).read("call_responses"), "date_from", "date_to"
    )
    assert [start for start, _ in requested_ranges] == [start_epoch, start_epoch]
    assert requested_ranges[0][1] < requested_ranges[1][1] <= time.time() - 600
