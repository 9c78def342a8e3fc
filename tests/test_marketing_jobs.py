"""Tests for the marketing jobs. All shops, costs and orders are synthetic."""

from datetime import date

import pytest

from shopledger.operators.cursors import get_pending_shop_ranges
from shopledger.schemas import COST_PER_DAY, ORDER_SOURCE
from tests.feeds import day, marketing_response
from tests.support import make_df, rows_of

TODAY = date(2020, 8, 31)


@pytest.fixture
def loaded(spark, warehouse):
    """Seed the warehouse with 10 August costs for two shops and 11 August attribution for "a"."""
    costs = [("2020-08-10", "search", 1, shop) for shop in "ab"]
    warehouse.cost_per_day.append(make_df(spark, COST_PER_DAY, costs))
    warehouse.order_source.append(
        make_df(spark, ORDER_SOURCE, [("2020-08-11", "old", "", "a")])
    )
    return warehouse


def test_pending_ranges_exclude_up_to_date_shops(spark):
    cursors = {
        "behind": "2020-08-01",
        "current": "2020-08-30",
        "ahead": "2020-08-31",
        "new": None,
    }
    costs = make_df(
        spark, COST_PER_DAY, [{"shop": shop, "date": cursors[shop]} for shop in cursors]
    )
    assert rows_of(
        get_pending_shop_ranges(costs, costs, TODAY, single_request=True)
    ) == [
        ("behind", date(2020, 8, 2), date(2020, 8, 12)),
        ("new", date(2017, 3, 1), date(2017, 3, 11)),
    ]
