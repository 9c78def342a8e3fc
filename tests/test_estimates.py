"""Tests for sketch-based reports against exact results."""

import math
from collections import Counter

import pytest

from shopledger.operators.sql import (
    DISTINCT_CALLS,
    DISTINCT_ORDERS,
    IS_CUSTOMER,
    normalize_phone_sql,
    epoch_to_timestamp,
)
from shopledger.reports import queries
from shopledger.reports.calls import find_frequent_callers
from shopledger.reports.customers import estimate_distinct_customers
from tests.support import data_dir, connect_duckdb, sort_rows, rows_of, collect_values


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir(request.param)


def exact(input_dir, query):
    with connect_duckdb(input_dir) as connection:
        return sort_rows(connection.sql(query).fetchall())


def assert_quantiles(result, groups, quantiles, rank_error):
    for (*key, values), row in zip(groups, rows_of(result), strict=True):
        assert row[:3] == (*key, len(values))
        for quantile, estimate in zip(quantiles, row[3:], strict=True):
            min_rank = max(math.floor((quantile - rank_error) * len(values)), 1)
            assert (
                estimate
                in values[
                    min_rank - 1 : math.ceil((quantile + rank_error) * len(values))
                ]
            )


def test_order_value_quantiles_are_within_rank_error(spark, folder):
    groups = exact(
        folder,
        f"""SELECT project_name, year(created_at), list(order_sum ORDER BY order_sum)
            FROM ({DISTINCT_ORDERS}) WHERE order_sum IS NOT NULL GROUP BY 1, 2""",
    )
    result = queries.order_value_quantiles_approx(spark, folder)
    assert_quantiles(result, groups, [0.5, 0.9, 0.99], rank_error=0.005)


def test_wait_quantiles_are_within_rank_error(spark, folder):
    groups = exact(
        folder,
        f"""SELECT isodow({epoch_to_timestamp("start")}), hour({epoch_to_timestamp("start")}),
                   list_sort(list(greatest(answer - start, 0)))
            FROM ({DISTINCT_CALLS}) WHERE call_type = 'in' AND answer > 0 GROUP BY 1, 2""",
    )
    result = queries.call_wait_quantiles_approx(spark, folder)
    assert_quantiles(result, groups, [0.5, 0.95], rank_error=0.01)


def test_distinct_customer_estimates_are_within_tolerance(spark, folder):
    groups = exact(
        folder,
        f"""SELECT grain, date_trunc(grain, created_at)::DATE, project_name,
                   count(DISTINCT phone_key)
            FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM stored_order_sales)
            WHERE {IS_CUSTOMER} GROUP BY ALL""",
    )
    estimates = rows_of(queries.distinct_customers_approx(spark, folder))
    for (*key, customer_count), row in zip(groups, estimates, strict=True):
        assert row == (*key, pytest.approx(customer_count, rel=0.05))


def test_merged_sketches_count_returning_customers_once(spark):
    facts = spark.range(300_000).selectExpr(
        "'shop' AS project_name",
        "string(id % 100000) AS phone_key",
        "TIMESTAMP_NTZ '2020-01-01' + id * INTERVAL 1 MINUTE AS created_at",
    )
    yearly_estimates = estimate_distinct_customers(facts).filter("grain = 'year'")
    assert collect_values(yearly_estimates, "customers") == [
        pytest.approx(100_000, rel=0.03)
    ]


def test_finds_all_frequent_callers_with_exact_counts(spark, folder):
    query = f"SELECT {normalize_phone_sql('from_number')} FROM stored_calls WHERE call_type = 'in'"
    call_counts = Counter(phone for (phone,) in exact(folder, query) if phone)
    expected = sorted(
        item for item in call_counts.items() if item[1] > 0.002 * call_counts.total()
    )
    assert (
        expected and rows_of(queries.frequent_callers_approx(spark, folder)) == expected
    )


def test_finds_caller_just_above_frequency_threshold_in_long_tail(spark):
    calls = spark.range(200_000, numPartitions=16).selectExpr(
        "'in' AS call_type", "lpad(IF(id % 499 = 0, 0, id), 10, '0') AS from_number"
    )
    assert rows_of(find_frequent_callers(calls, 0.002)) == [("0000000000", 401)]
