"""Tests for response decoding. The bodies are synthetic, and many are deliberately malformed."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopledger.functions import documents
from shopledger.operators import marketing_feed
from shopledger.operators.call_feed import extract_call_records, decode_calls
from shopledger.operators.marketing_feed import (
    ATTRIBUTION_FIELD,
    extract_day_records,
    decode_marketing,
)
from shopledger.operators.responses import rejects, summarize_response_statuses
from shopledger.plans.quarantine import CALL_FEED, MARKETING_FEED
from shopledger.sources.datasets import Dataset
from tests.feeds import call_response, day, marketing_response
from tests.support import make_df, rows_of, collect_values


def decode_call_bodies(spark, *bodies):
    responses = [call_response(n, body) for n, body in enumerate(bodies)]
    return decode_calls(make_df(spark, "call_responses", responses))


def decode_marketing_bodies(spark, *bodies):
    responses = [marketing_response(n, "shop", body) for n, body in enumerate(bodies)]
    return decode_marketing(make_df(spark, "marketing_responses", responses))


def collect_response_statuses(decoded):
    return [status for _, status, *_ in rows_of(summarize_response_statuses(decoded))]


def test_call_body_must_be_a_single_valid_json_array(spark):
    malformed = [
        *[
            "<html>",
            "[1",
            "[1,]",
            "['a']",
            "[NaN]",
            "[01]",
            '["a\tb"]',
            "\ufeff[]",
            "\x0b",
        ],
        *[
            "[1 2]",
            "[,]",
            "[}",
            '{"a"}',
            '{"a":}',
            '{"a":1,}',
            "{1:2}",
            "[" * 50_000,
            "[1],",
        ],
        *[
            "[1] x",
            "[1][2]",
            "[1]]",
            "[1],[2]",
            "[1],2]",
            '[{"records":[1, ]}]',
            '[{"start":1.}]',
        ],
    ]
    expected = {
        **dict.fromkeys([None, "", " \t\r\n"], "no_body"),
        **dict.fromkeys(malformed, "malformed"),
        **dict.fromkeys(['{"start":1}', "null", '"[]"', "12"], "wrong_shape"),
        **{" [ ]\n": "empty", "[null]": "ok"},
    }
    assert (
        dict(
            zip(
                expected,
                collect_response_statuses(decode_call_bodies(spark, *expected)),
            )
        )
        == expected
    )


def test_marketing_body_requires_success_status_and_data_array(spark):
    expected = {
        "[]": "wrong_shape",
        '{"data":[1]}': "refused",
        '{"status":"Success","data":[1]}': "refused",
        '{"Status":"success","data":[1]}': "refused",
        '{"status":"success"}': "no_data",
        '{"status":"success","data":"[]"}': "no_data",
        '{"status":"success","data":[]}': "empty",
        '{"status":"success","data":[1]}': "ok",
    }
    assert (
        dict(
            zip(
                expected,
                collect_response_statuses(decode_marketing_bodies(spark, *expected)),
            )
        )
        == expected
    )


def test_invalid_elements_and_fields_do_not_affect_valid_data(spark):
    body = [
        None,
        {"start": "5", "answer": "n/a", "extra": 1},
        '{"start":6}',
        {"Start": 7},
    ]
    decoded = decode_call_bodies(spark, body, "<html>", [])
    assert rows_of(extract_call_records(decoded), "start", "answer", "person") == [
        (5, None, None)
    ]
    assert rows_of(rejects(decoded), "response_id", "position", "verdict", "body") == [
        (0, 0, "unusable_element", "null"),
        (0, 2, "unusable_element", r'"{\"start\":6}"'),
        (0, 3, "unusable_element", '{"Start":7}'),
        (1, None, "malformed", "<html>"),
    ]


def test_non_string_values_are_preserved_as_raw_json(spark):
    raw_json = [
        *[
            "1.50",
            "1E2",
            "-0",
            "1" * 50,
            "true",
            "[ ]",
            r'["\u0431"]',
            "[" * 30 + " " + "]" * 30,
        ],
        *("[" * depth + " 1.50" + "]" * depth for depth in (33, 1_100, 50_000)),
        r'{"b": "]\"", "a": [1.0, {"records": 2.0}], "c": "\\"}',
    ]
    calls = ", ".join(
        f'{{"start": {n}, "records" : {text} }}' for n, text in enumerate(raw_json)
    )
    records = extract_call_records(decode_call_bodies(spark, f"[{calls}]"))
    assert rows_of(records, "start", "records") == list(enumerate(raw_json))


def test_integer_fields_reject_float_notation(spark):
    body = r'[{"start":1.0},{"st\u0061rt":2.0},{"start":3,"answer":4e0}]'
    assert rows_of(
        extract_call_records(decode_call_bodies(spark, body)), "start", "answer"
    ) == [(3, None)]


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | st.text(),
    lambda inner: st.lists(inner)
    | st.dictionaries(st.text() | st.just("client"), inner),
    max_leaves=8,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(values=st.lists(JSON_VALUES, min_size=10), indent=st.sampled_from([None, 1]))
def test_any_json_value_is_preserved_as_text(spark, values, indent):
    raw_json = [
        json.dumps(v, indent=indent, ensure_ascii=n % 2 == 0)
        for n, v in enumerate(values)
    ]
    calls = ",".join(
        f'{{"client":{text},"start":{n}}}' for n, text in enumerate(raw_json)
    )
    expected = [
        v if isinstance(v, str | None) else text for v, text in zip(values, raw_json)
    ]
    records = extract_call_records(decode_call_bodies(spark, f"[{calls}]"))
    assert rows_of(records, "start", "client") == list(enumerate(expected))


def test_multi_megabyte_body_is_fully_parsed(spark):
    calls = [
        {"start": n, "records": ["a", "b"], "client": "\\x" * 400}
        for n in range(25_000)
    ]
    # Add an equal number of invalid elements: the cost of each must not grow with body size.
    records = extract_call_records(decode_call_bodies(spark, calls + [None] * 25_000))
    assert rows_of(
        records, "count(*)", "max(start)", "max(records)", "min(length(client))"
    ) == [(25_000, 24_999, '["a", "b"]', 800)]


def test_body_exceeding_variant_size_limit_is_fully_parsed(spark):
    call = """concat('{"start":', n, ',"person":"x","padding":"', repeat('y', 100000), '"}')"""
    body = f"concat('[', array_join(transform(sequence(id, 1399), n -> {call}), ','), ']') AS body"
    records = extract_call_records(
        decode_calls(spark.range(0, 1, 1, 1).selectExpr(body))
    )
    assert rows_of(records, "start", "person") == [(n, "x") for n in range(1_400)]


def test_oversized_field_does_not_affect_other_data(spark):
    fields = [f'"{"x" * 21_000_000}"', "9" * 1_200, "[" * 1_100 + "]" * 1_100]
    bodies = [f'[{{"start":1}},{{"start":2,"unknown":{field}}}]' for field in fields]
    decoded = decode_call_bodies(
        spark, *bodies, f'[{{"start":3,"client":{fields[0]}}}]'
    )
    assert rows_of(extract_call_records(decoded), "start", "length(client)") == [
        *[(1, None)] * 3,
        *[(2, None)] * 3,
        (3, 21_000_000),
    ]


def test_fallback_parser_is_used_only_when_jvm_would_reject_or_alter_body(spark):
    bodies = [[{"start": 1, "records": ["a"], "other": 1.5}], [{"records": 1.5}]]
    responses = make_df(
        spark, "call_responses", [call_response(*body) for body in enumerate(bodies)]
    )
    parsed = documents.with_elements(responses, "string", verbatim=["records"])
    assert collect_values(parsed.filter("texts IS NOT NULL"), "response_id") == [1]


@pytest.mark.parametrize(
    "feed", [CALL_FEED, MARKETING_FEED], ids=lambda feed: feed.name
)
def test_variant_and_fallback_parsers_return_same_rows(
    spark, awkward_dir, monkeypatch, feed
):
    def collect_decoded_rows():
        decoded = feed.decode(Dataset(spark, awkward_dir).read(feed.responses))
        if feed is CALL_FEED:
            return rows_of(decoded.drop("rejected"))
        days = extract_day_records(decoded)
        outputs = marketing_feed.explode_costs(days), marketing_feed.attribution_rows(
            days
        )
        return list(map(rows_of, [summarize_response_statuses(decoded), *outputs]))

    baseline = collect_decoded_rows()
    monkeypatch.setattr(documents, "_VARIANT_BODY_BYTES", 0)
    assert collect_decoded_rows() == baseline


def test_day_records_require_valid_date_and_preserve_position(spark):
    dates = ["2020-02-30", "2020-2-3", "2020-02-03 ", "0000-01-01", None, "2020-02-29"]
    days = extract_day_records(
        decode_marketing_bodies(spark, [day(text) for text in dates])
    )
    assert rows_of(days, "position", "date") == [(5, date(2020, 2, 29))]
    assert rows_of(marketing_feed.get_first_day_records(days), "date") == []


def test_costs_and_attribution_are_parsed_independently(spark):
    entries = [{"id": 101}, {"id": "101"}, None, {"id": 1.0, "source": ""}, {}]
    body = [
        {"date": "2020-01-01", "costs": [], ATTRIBUTION_FIELD: entries},
        {
            "date": "2020-01-02",
            "costs": {"a": 2.5, "A": "x", "б": None},
            ATTRIBUTION_FIELD: {},
        },
    ]
    days = extract_day_records(decode_marketing_bodies(spark, body))
    costs = marketing_feed.explode_costs(days)
    attribution = marketing_feed.attribution_rows(days)
    assert rows_of(costs, "source", "cost") == [("A", None), ("a", 3), ("б", 0)]
    assert rows_of(attribution, "order_id", "source") == [
        ("1.0", ""),
        ("101", None),
        ("101", None),
        (None, None),
    ]
