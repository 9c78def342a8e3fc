"""Tests for the order jobs and their summary tables, using synthetic orders."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from shopledger.operators.cursors import OrderRules
from shopledger.operators.order_facts import order_facts
from shopledger.plans import queries
from shopledger.plans.merges import upsert
from shopledger.sources.warehouse import SUMMARY_LAYOUTS
from tests.support import make_crm_source, make_df, rows_of, collect_values

AS_OF = datetime(2020, 8, 31, 12)


def make_crm_with_orders(spark, **order_times):
    """Build a CRM source with a single-line order for each ``order_number=created_at`` argument."""
    headers = [
        (n, number, created_at)
        for n, (number, created_at) in enumerate(order_times.items())
    ]
    return make_crm_source(
        spark, orders=headers, lines=[(n, n) for n in range(len(order_times))]
    )


def append_orders(warehouse, **order_times):
    warehouse.order_sales.append(
        make_df(warehouse.spark, "stored_order_sales", order_times.items())
    )


def collect_order_numbers(warehouse):
    return collect_values(warehouse.order_sales.read(), "order_number")


def collect_summary_counts(warehouse, grain):
    return rows_of(
        warehouse.table(SUMMARY_LAYOUTS[grain]).read(), "period", "order_count"
    )


def test_order_facts_group_by_order_number_and_round_once(spark):
    crm = make_crm_source(
        spark,
        orders=[
            {
                "id": 1,
                "order_number": "A",
                "created_at": "2020-01-01",
                "order_sum": 100,
            },
            {
                "id": 5,
                "order_number": "A",
                "created_at": "2020-01-02",
                "order_sum": 999,
            },
            {"id": 2, "order_number": "B", "created_at": "2020-01-31", "order_sum": 50},
            {"id": 0, "order_number": "B", "created_at": "2020-01-15", "order_sum": 70},
            {"id": 4, "order_number": "D", "created_at": "2020-01-31 00:00:01"},
        ],
        lines=[
            (1, 1, 10, 4),
            (2, 1, 11, 6),
            (3, 5, 12, 5),
            (4, 2, 99, 5),
            (5, 4, 10, 4),
            (6, 77, 10, 4),
        ],
        variants=[(10, "10.25"), (11, "0.25"), (12, "2.00")],
    )(datetime(2020, 1, 1), datetime(2020, 1, 31))
    columns = ("order_number", "order_sum", "net_price", "item_count")
    assert rows_of(order_facts(crm), *columns) == [
        ("A", 100, 13, 3),
        ("B", 50, None, 1),
    ]
    filtered_facts = order_facts(crm.with_line_statuses([4, 5]))
    assert rows_of(filtered_facts, *columns) == [("A", 100, 12, 2), ("B", 50, None, 1)]


@pytest.mark.parametrize(
    ("newest", "action", "poll_end"),
    [
        (None, "slice", datetime(2017, 1, 31, 0, 0, 1)),
        (datetime(2020, 7, 31, 11, 59, 59), "slice", datetime(2020, 8, 30, 12)),
        (datetime(2020, 7, 31, 12), "load", AS_OF),
        (datetime(2020, 8, 29, 11, 59, 59), "load", AS_OF),
        (datetime(2020, 8, 29, 12), "restate", AS_OF),
        (datetime(2020, 8, 30, 11, 59, 59), "restate", AS_OF),
        (datetime(2020, 8, 30, 12), None, AS_OF),
        (datetime(2020, 9, 2, 12), None, AS_OF),
    ],
)
def test_lag_determines_load_action(newest, action, poll_end):
    config = OrderRules()
    resume_at = config.resume_time(newest)
    assert (config.action(resume_at, AS_OF), config.poll_end(resume_at, AS_OF)) == (
        action,
        poll_end,
    )


def test_upsert_removes_stale_rows_when_order_changes_month(spark, warehouse):
    existing_rows = [("moved", "2019-01-01")] * 2 + [
        ("archived", "2019-01-02"),
        (None, "2019-03-01"),
    ]
    warehouse.order_sales.append(make_df(spark, "stored_order_sales", existing_rows))
    updates = make_df(
        spark, "stored_order_sales", [(n, "2020-06-01") for n in ("moved", "new", None)]
    )
    for new_order_outcome in ("inserted", "replaced"):
        merged = upsert(warehouse.order_sales, updates, ["order_number"])
        assert rows_of(merged, "order_number", "year(created_at)", "outcome") == [
            ("archived", 2019, "kept"),
            ("moved", 2020, "replaced"),
            ("new", 2020, new_order_outcome),
            (None, 2020, "replaced"),
        ]
