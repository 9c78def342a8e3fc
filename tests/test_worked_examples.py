"""Test every audit and exact report against hand-calculated results on small synthetic inputs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from shopledger.cli import QUERIES
from shopledger.schemas import CALLS
from tests.awkward import write_tables
from tests.feeds import call_response, day, marketing_response
from tests.support import assert_same_rows

PHONE = "0000000042"
JAN, FEB, MAR = (date(2020, month, 1) for month in (1, 2, 3))
FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)


def fact(
    order_number, created_at, order_sum=None, shop="a", phone=None, **extra_fields
):
    base_fields = {
        "order_number": order_number,
        "created_at": created_at,
        "order_sum": order_sum,
    }
    return {**base_fields, "project_name": shop, "phone_key": phone, **extra_fields}


def calls(*overrides):
    """Build stored calls with sequential IDs, by default incoming from ``PHONE`` and unanswered."""
    defaults = {"call_type": "in", "from_number": f"+9 ({PHONE})", "line_number": "L"}
    return [{"id": n, **defaults, **fields} for n, fields in enumerate(overrides)]


def callback(start, answer=0):
    return {"start": start, "call_type": "out", "to_number": PHONE, "answer": answer}


def lines(*line_values):
    return [(n, *values) for n, values in enumerate(line_values)]


DRIFTED_TABLES = {
    "crm_orders": [
        (1, "same", "2020-08-30"),
        (2, "edited", "2020-07-31 12:00:01", None, None, 5),
        (3, "late", "2020-07-31 12:00:00"),
        (4, None, "2020-06-30 12:00:01", None, None, None, None, None, 1),
        (5, "too new", "2020-08-30 00:00:01"),
    ],
    "crm_order_status": [(1, "new")],
    "crm_item_order": lines(*((order_id,) for order_id in range(1, 6))),
    "stored_order_sales": [
        fact(order_number, created_at, shop=None, item_count=item_count)
        for order_number, created_at, item_count in [
            ("same", "2020-08-30", 1),
            ("edited", "2020-07-31 12:00:01", 1),
            ("edited", "2020-07-31 12:00:01", 2),
            (None, "2020-06-30 12:00:01", 1),
            ("gone", "2020-02-29 12:00:00", 1),
        ]
    ],
}

# Maps each query name to its input tables and expected rows.
EXAMPLES = {
    "crm_integrity_audit": (
        {
            "crm_orders": [(1, "A", "2020-01-01", None, None, None, None, 1, 1), (2,)],
            "crm_item_order": [(10, 1, 1, 1), (11, 1, 2, 9), (12, None, 9, 1)],
            "crm_item_modification": [(1, 0), (2, None)],
            **dict.fromkeys(
                ["crm_shops", "crm_order_status", "crm_item_order_status"], [(1,)]
            ),
        },
        [
            *((f"line_without_{field}", 11) for field in ("cost", "status")),
            *((f"line_without_{field}", 12) for field in ("order", "variant")),
            *(
                (f"order_without_{x}", 2)
                for x in ("lines", "number", "time", "shop", "status")
            ),
        ],
    ),
    "shared_order_numbers": (
        {
            "crm_orders": [
                (1, "A1", None, None, None, 100),
                (2, "a1  ", FEB, None, None, 7),
                (3, "A1", JAN),
                *[(4, " a1"), (5, "É"), (6, "é"), (7, None), (8, None)],
            ]
        },
        [("a1", 3, 2, 1, datetime(2020, 1, 1), datetime(2020, 2, 1), 7)],
    ),
    "order_sales_drift": (
        DRIFTED_TABLES,
        [
            ("same", "same", 1, None),
            ("edited", "changed", 2, "item_count,order_sum"),
            ("late", "crm_only", 0, None),
            ("gone", "stored_only", 1, None),
            (None, "changed", 1, "order_status"),
        ],
    ),
    "restatement_reach": (
        DRIFTED_TABLES,
        [
            (1, 2, 0, 0, 0, 1, 1, 1 / 3),
            (2, 2, 1, 0, 1, 0, 2, 1.0),
            (7, 1, 0, 1, 0, 0, 0, 1.0),
        ],
    ),
    "line_status_cost_gap": (
        {
            "crm_orders": [
                (1, "A", "2020-01-31 23:59:59"),
                (2, "A", JAN),
                (3, "undated"),
            ],
            "crm_item_order": lines(
                (1, 1, 4), (1, 9, 5), (1, 1, None), (2, 1, 3), (3, 1, 4)
            ),
            "crm_item_modification": [(1, "0.25")],
        },
        [(JAN, None, 2, 1, 4, 2, Decimal("0.75"), Decimal("0.25"))],
    ),
    "call_field_profile": (
        {
            "call_responses": [
                call_response(
                    1, [{"start": 1.5, "x": {"y": 1}}, {"start": "1"}, 7], 0, 0, JAN
                ),
                call_response(
                    2, f'[{{"start":null,"x":{"9" * 1200}}}, {{}}]', fetched_at=JAN
                ),
                call_response(3, '[{"start":1}', fetched_at=FEB),
            ]
        },
        [
            (JAN, "start", True, 1, 1, 1, 1, 0),
            (JAN, "x", False, 2, 0, 0, 1, 1),
            *((JAN, name, True, 4, 0, 0, 0, 0) for name in CALLS if name != "start"),
        ],
    ),
    "calls_reconcile": (
        {
            "stored_calls": [(1, 86_399), (2, 86_399), (3, 86_400), (4, None)],
            "call_responses": [
                call_response(1, [{"start": 86_399, "person": "x"}, {"start": 5}])
            ],
        },
        [(FIRST_DAY, 1, 1, 0, 1), (SECOND_DAY, 0, 0, 1, 0)],
    ),
    "call_fetch_gaps": (
        {
            "call_responses": [
                call_response(n, *request)
                for n, request in enumerate(
                    [
                        ([], 0, 9),
                        ([], 10, 19),
                        ([], 21, 29),
                        ("{}", 29, 34),
                        (None, 99, 50),
                    ]
                )
            ]
        },
        [(20, 20, 1, 0), (30, 34, 5, 1)],
    ),
    "marketing_gaps": (
        {
            "stored_cost_per_day": [
                (1, "2020-08-25", "s", 1, "a"),
                (2, "2020-08-27", "s", None, "a"),
                (3, None, "s", 1, "b"),
            ],
            "stored_order_source": [
                (f"2020-08-{n}", "1", "s", "a") for n in (27, 30, 30, 31)
            ],
        },
        [
            ("a", date(2020, 8, 26), date(2020, 8, 26), 1, 0),
            ("a", date(2020, 8, 28), date(2020, 8, 30), 3, 2),
        ],
    ),
    # The cost is unchanged after rounding, then deleted, reinserted and finally updated.
    "cost_revisions": (
        {
            "marketing_responses": [
                marketing_response(n, "a", [day("2020-01-01", costs)], date(2021, 1, n))
                for n, costs in enumerate(
                    [{"s": 4.5}, {"s": 5.4}, {}, {"s": 5}, {"s": 6}], 1
                )
            ]
        },
        [
            ("a", JAN, "s", 1, 5, datetime(2021, 1, 1), datetime(2021, 1, 3)),
            ("a", JAN, "s", 2, 5, datetime(2021, 1, 4), datetime(2021, 1, 5)),
            ("a", JAN, "s", 3, 6, datetime(2021, 1, 5), None),
        ],
    ),
    "sales_to_date": (
        {
            "stored_order_sales": [
                *[fact("A", "2020-08-29 23:59:59", 10)] * 2,
                *[
                    fact("B", "2020-08-01", 20),
                    fact("C", JAN),
                    fact("D", "2020-08-30", 99),
                ],
                *[fact("E", "2019-08-28", 20), fact("F", "2019-08-30", 99)],
            ]
        },
        [
            ("a", "day", 1, 10, 0, 0, None),
            ("a", "month", 2, 30, 1, 20, 0.5),
            ("a", "year", 3, 30, 1, 20, 0.5),
        ],
    ),
    "sales_moving_totals": (
        {
            "stored_order_sales": [
                fact("A", "2019-12-31", 5),
                *[fact("B", "2020-01-07", 2)] * 2,
            ]
        },
        [
            ("a", date(2019, 12, 31), 1, 5, 5, 5, 5),
            *(("a", date(2020, 1, n), 0, 0, 5, 5, 0) for n in range(1, 7)),
            ("a", date(2020, 1, 7), 1, 2, 2, 7, 2),
        ],
    ),
    "order_status_mix": (
        {
            "stored_order_sales": [
                fact("A", JAN, 10, order_status="new", net_price=3, extra_expence=1),
                fact("B", JAN, 5, order_status="new", net_price=1),
                fact("C", JAN, 9, order_status="new"),
                *[fact("D", JAN, net_price=4)] * 2,
            ]
        },
        [(JAN, "a", "new", 3, 24, 10, 0.75), (JAN, "a", None, 1, 0, None, 0.25)],
    ),
    "order_value_quantiles_approx": (
        {
            "stored_order_sales": [
                fact("A", JAN, "1234567890123456.78"),
                fact("B", JAN, "9999999999999999.99", None),
            ]
        },
        [
            ("a", 2020, 1, *[Decimal("1234567890123456.78")] * 3),
            (None, 2020, 1, *[Decimal("9999999999999999.99")] * 3),
        ],
    ),
    "top_variants": (
        {
            "crm_orders": [
                {"id": n, "created_at": JAN, "shop_id": n or None} for n in (0, 7)
            ],
            "crm_item_order": lines(*((7, n) for n in [*range(12), 11, None]), (0, 5)),
        },
        [(7, JAN, 1, 11, 2, 1), *((7, JAN, n + 2, n, 1, 1) for n in range(9))],
    ),
    "variant_cost_classes": (
        {
            "crm_item_modification": [
                (1, 40),
                (2, 15),
                (3, "2.5"),
                (4, "2.5"),
                (5, 0),
                (6, 99),
            ],
            "crm_item_order": lines(
                *((None, variant_id) for variant_id in (1, 1, 2, 4, 3, 5))
            ),
        },
        [
            (1, 2, 80, 1, 0.8, "A"),
            (2, 1, 15, 2, 0.95, "B"),
            (3, 1, Decimal("2.5"), 3, 0.975, "C"),
            (4, 1, Decimal("2.5"), 4, 1.0, "C"),
        ],
    ),
    "variant_pairs": (
        {
            "crm_item_order": lines(
                *(
                    (order_id, variant_id)
                    for order_id in (1, 2, 3)
                    for variant_id in (1, 2)
                ),
                *[(1, 3), (1, 3), (2, 3), (None, 3), (4, 1), (5, 9), (6, None)],
            )
        },
        [(1, 2, 3, 4, 3, 0.75, 1.25)],
    ),
    "customer_value_scores": (
        {
            "stored_order_sales": [
                *[
                    fact("A", "2020-08-30 23:59:59", 5, phone="1"),
                    fact("B", JAN, phone="1"),
                ],
                *[fact("C", "2020-08-21", 5, phone="2")] * 2,
                *[
                    fact("D", "2020-08-21", -1, phone=phone)
                    for phone in ("3", "", "0" * 10, None)
                ],
            ]
        },
        [("1", 1, 2, 5, 4, 4, 2), ("2", 10, 1, 5, 1, 1, 2), ("3", 10, 1, -1, 1, 1, 1)],
    ),
    "customer_cohorts": (
        {
            "stored_order_sales": [
                *[fact("A", "2020-01-31", 1, phone="1"), fact("B", JAN, phone="2")],
                *[fact(order_number, MAR, 2, phone="1") for order_number in "CCD"],
                *[fact("E", MAR, 8, phone=phone) for phone in ("3", None)],
            ]
        },
        [
            (JAN, 0, 2, 2, 1.0, 1, 1),
            (JAN, 2, 2, 1, 0.5, 4, 5),
            (MAR, 0, 1, 1, 1.0, 8, 8),
        ],
    ),
    "shop_customer_overlap": (
        {
            "stored_order_sales": [
                fact("A", JAN, None, shop, phone)
                for shop, phones in {
                    "a": "1123",
                    "B": "14",
                    "c": "5",
                    None: "1",
                }.items()
                for phone in [*phones, ""]
            ]
        },
        [("B", "a", 1, 2, 3, 0.25)],
    ),
    "shop_daily_profit": (
        {
            "crm_orders": [
                (1, "A", JAN, None, None, 100, 5, 1, None),
                (2, "B", JAN, None, None, 50, 0, 1, 6),
                (3, "C", FEB),
            ],
            "crm_item_order": lines((1, 1), (1, 1), (2, 1), (3, None)),
            "crm_item_modification": [(1, "10.25")],
            "crm_shops": [(1, "a")],
            "crm_order_status": [(6, "cancelled")],
            "marketing_responses": [
                marketing_response(
                    1, "a", [day(str(dt), {"s": 3, "t": 4}) for dt in (JAN, FEB)]
                )
            ],
        },
        [
            ("a", JAN, 1, 100, 21, 5, 7, 67),
            ("a", FEB, 0, 0, 0, 0, 7, -7),
            (None, FEB, 1, 0, 0, 0, 0, 0),
        ],
    ),
    "order_attribution": (
        {
            "stored_order_sales": [
                fact(order_number, JAN) for order_number in ("A", "A", "B", None)
            ],
            "stored_order_source": [
                *(
                    (dt, "A", source, "a")
                    for dt in (JAN, FEB)
                    for source in ("", "Z", "b", None)
                ),
                *[(None, "B", "s", "a"), (JAN, "B", "s", "other")],
            ],
        },
        [("a", "A", "", JAN, "b", FEB, 3), ("a", "B", None, None, None, None, 0)],
    ),
    "source_return_on_spend": (
        {
            "stored_order_sales": [*[fact("A", JAN, 30)] * 2, fact(None, JAN, 4)],
            "stored_order_source": [
                (JAN, "A", "first", "a"),
                *[(FEB, "A", "last", "a")] * 2,
            ],
            "stored_cost_per_day": [
                (2, JAN, "last", 10, "a"),
                (1, JAN, "last", 99, "a"),
                (3, JAN, "first", -5, "a"),
            ],
        },
        [
            ("a", JAN, "first", 0, 0, -5, None, None),
            ("a", JAN, "last", 1, 30, 10, 3.0, 10.0),
            ("a", JAN, None, 1, 4, 0, None, 0.0),
        ],
    ),
    # Ninety days after 1 January 2020 is 31 March.
    "customer_acquisition_cost": (
        {
            "stored_order_sales": [
                fact("A", JAN, 1, phone="1"),
                fact("B", "2020-03-30 23:59:59", 2, phone="1"),
                fact("C", "2020-03-31", 4, phone="1"),
                fact("D", MAR, 8, "b", "1"),
            ],
            "stored_cost_per_day": [(1, JAN, "s", 6, "a"), (2, FEB, "s", 5, "a")],
        },
        [("a", JAN, 1, 6, 3, 6.0), ("a", FEB, 0, 5, 0, None), ("b", MAR, 1, 0, 8, 0.0)],
    ),
    "spend_anomalies": (
        {
            "stored_cost_per_day": [
                (0, date(2020, 1, n), source, spike_cost if n > 7 else 10, "a")
                for source, spike_day, spike_cost in [
                    ("high", 29, 31),
                    ("triple", 29, 30),
                    ("late", 30, 99),
                ]
                for n in [*range(1, 8), spike_day]
            ]
        },
        [("a", "high", date(2020, 1, 29), 31, 7, 10.0)],
    ),
    "call_line_service": (
        {
            "stored_calls": calls(
                {"start": 100},
                {"start": 100, "answer": 120, "call_duration": 7},
                {"start": 200, "answer": 221},
                {"start": 300, "answer": 1, "call_duration": 2},
                {"start": 400, "call_type": "IN"},
                {"start": 86_400, "line_number": None, "call_duration": 9},
            )
        },
        [("L", FIRST_DAY, 3, 3, 2, 41 / 3, 9), (None, SECOND_DAY, 1, 0, 0, None, 0)],
    ),
    "agent_performance": (
        {
            "stored_calls": calls(
                {"start": 1, "person": "x", "answer": 1, "call_duration": 3},
                {**callback(2, answer=2), "person": "x", "call_duration": 6},
                {"start": 3, "person": "X", "answer": 3, "call_duration": 9},
                {
                    "start": 4,
                    "person": "y",
                    "call_duration": 99,
                    "call_type": "internal",
                },
                {"start": 5},
            )
        },
        [
            ("x", FIRST_DAY, 2, 1, 1, 2, 9, 4.5, 1),
            ("X", FIRST_DAY, 1, 1, 0, 1, 9, 9.0, 1),
            ("y", FIRST_DAY, 1, 0, 0, 0, 0, None, 3),
        ],
    ),
    "missed_call_callbacks": (
        {
            "stored_calls": calls(
                *({"start": start} for start in (99, 100, 86_500)),
                callback(86_500),
                {"start": 86_501, "answer": 86_502},
            )
        },
        [
            (0, PHONE, 99, None, None),
            (1, PHONE, 100, 86_400, None),
            (2, PHONE, 86_500, None, 1),
        ],
    ),
    "call_peak_concurrency": (
        {
            "stored_calls": calls(
                *(
                    {"start": start, "finish": finish}
                    for start, finish in [
                        (10, 20),
                        (20, 30),
                        (25, 40),
                        (50, 50),
                        (86_390, 86_405),
                    ]
                )
            )
        },
        [("L", FIRST_DAY, 2, 25, 40), ("L", SECOND_DAY, 1, 86_400, 5)],
    ),
    "caller_sessions": (
        {
            "stored_calls": calls(
                {"start": 85_000},
                {"start": 86_800},
                {"start": 86_800, "entry_id": "transfer", "answer": 86_801},
                {"start": 88_601},
                {"start": 87_000, "from_number": "123456789"},
            )
        },
        [(PHONE, 85_000, 86_800, 3, 1, 3), (PHONE, 88_601, 88_601, 1, 0, None)],
    ),
    "order_preceding_call": (
        {
            "stored_calls": calls(
                {"start": 100, "answer": 101, "person": "x"},
                {"start": 100, "answer": 102, "person": "y", "entry_id": "transfer"},
                {"start": 200},
            ),
            "stored_order_sales": [
                fact("at once", "1970-01-01 00:01:40", phone=PHONE),
                fact("too late", "1970-01-02 00:01:41", phone=PHONE),
                *[
                    fact(None, "1970-01-02 00:01:40", order_sum, phone=PHONE)
                    for order_sum in (1, 2)
                ],
            ],
        },
        [
            ("at once", datetime(1970, 1, 1, 0, 1, 40), PHONE, 2, 1, "L", "y", 0),
            (
                "too late",
                datetime(1970, 1, 2, 0, 1, 41),
                PHONE,
                0,
                None,
                None,
                None,
                None,
            ),
            (None, datetime(1970, 1, 2, 0, 1, 40), PHONE, 2, 1, "L", "y", 86_400),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool, since a single query leaves most cores idle."""

    def run_query(name, input_dir):
        return QUERIES[name](
            spark, write_tables(input_dir, EXAMPLES[name][0])
        ).collect()

    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = [item.callspec.params["name"] for item in test_items]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
