"""Tests for column expressions and date arithmetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shopledger.functions import times
from shopledger.functions.names import tokenize_name
from shopledger.functions.numbers import (
    parse_advertising_cost,
    round_half_away,
    parse_strict_integer,
)
from shopledger.functions.phones import is_customer, normalize_phone
from tests.support import make_df


def assert_expression_results(spark, dtype, expression, expected):
    """Check an expression over the column ``x`` against a map of inputs to expected results."""
    inputs = make_df(spark, {"x": dtype}, [(value,) for value in expected])
    assert (
        dict(zip(expected, (row[0] for row in inputs.select(expression).collect())))
        == expected
    )


def test_cost_of_goods_rounds_half_away_from_zero(spark):
    expected = {"2.50": 3, "-1.50": -2, "-2.50": -3, "0.49": 0, None: None}
    assert_expression_results(spark, "decimal(18,2)", round_half_away("x"), expected)


def test_advertising_cost_rounds_half_toward_positive_infinity(spark):
    expected = {
        **{"2.5": 3, "-1.5": -1, "-2.5": -2, "0.49999999999999994": 0, "-0.5": 0},
        **{
            " 12.5 ": 13,
            "1.25E2": 125,
            "4503599627370497": 4503599627370497,
            "": 0,
            None: 0,
        },
        **dict.fromkeys(
            ["abc", "NaN", "Infinity", "12,50", "1d", "0x10", "1e19", "1e999", "1\n"]
        ),
    }
    assert_expression_results(
        spark, "string", parse_advertising_cost(F.col("x")), expected
    )


def test_strict_integer_requires_ascii_digits_within_int64_range(spark):
    expected = {
        **{"007": 7, "-1": -1, str(2**63 - 1): 2**63 - 1},
        **dict.fromkeys(
            [str(2**63), "+1", " 1", "1\n", "1.0", "1e3", "١", "", "-", None]
        ),
    }
    assert_expression_results(
        spark, "string", parse_strict_integer(F.col("x")), expected
    )


def test_normalize_phone_keeps_last_ten_digits(spark):
    # Synthetic phone numbers.
    expected = {
        "+999 (000) 011-1508": "0000111508",
        "123456789": None,
        "١" * 10: None,
        None: None,
    }
    assert_expression_results(spark, "string", normalize_phone("x"), expected)


def test_placeholder_phones_are_not_customers(spark):
    expected = {"0000000001": True, "0000000000": False, "": False, None: False}
    assert_expression_results(spark, "string", is_customer("x"), expected)


def test_tokenize_name_normalizes_case_order_and_script_and_strips_notes(spark):
    # Synthetic names.
    variants = [
        "Alexey Zhukov",
        "ЖУКОВ  Алексей, gate 4",
        "Zhúkov,\nAleksei (ring twice)",
    ]
    expected = {**dict.fromkeys(variants, ["aleksei", "zhukov"]), "42": [], None: None}
    assert_expression_results(spark, "string", tokenize_name("x"), expected)


def test_epoch_seconds_ignore_the_session_time_zone(spark):
    dst_gap_time = datetime(2020, 3, 8, 2, 30)
    assert_expression_results(
        spark, "timestamp_ntz", times.epoch_seconds("x"), {dst_gap_time: 1583634600}
    )
    assert_expression_results(
        spark,
        "bigint",
        times.utc_timestamp("x"),
        {1583634600: dst_gap_time, 2**63 - 1: None},
    )
    assert_expression_results(
        spark,
        "bigint",
        times.utc_date("x"),
        {-1: date(1969, 12, 31), 0: date(1970, 1, 1)},
    )


def test_months_before_clamps_to_month_end():
    assert times.months_before(datetime(2020, 8, 31, 12), 6) == datetime(
        2020, 2, 29, 12
    )
    assert times.months_before(datetime(2021, 3, 31, 1), 6) == datetime(2020, 9, 30, 1)


def test_period_bounds_respect_time_zone():
    assert times.period_epoch_bounds(date(2020, 2, 10), "month") == (
        1580515200,
        1583020799,
    )
    start, end = times.period_epoch_bounds(date(2020, 3, 29), "day", "Europe/Berlin")
    assert (times.from_epoch(start), end - start + 1) == (
        datetime(2020, 3, 28, 23),
        23 * 3600,
    )
    with pytest.raises(ValueError, match="week"):
        times.period_epoch_bounds(date(2020, 1, 1), "week")


def test_parse_timestamp_converts_offset_to_utc():
    assert times.parse_timestamp("2020-01-01T03:00:00+03:00") == datetime(2020, 1, 1)
