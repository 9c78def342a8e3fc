"""Small input tables dominated by nulls, ties, duplicates and boundary values.

All data is synthetic, including the phone numbers and the malformed response bodies.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from shopledger.functions.times import to_epoch
from shopledger.operators.marketing_feed import ATTRIBUTION_FIELD
from shopledger.schemas import INPUTS
from tests.support import make_arrow_table

# The last two sort differently by code point than by UTF-16 code unit.
SHOPS = ["north", "North", "north ", "юг", "a&b=c/d", "～", "\U0001f6d2"]
SOURCES = ["search", "Search", "search ", "", "баннер", "start", "success", 'a "b"']
PHONES = [f"00000000{n:02d}" for n in range(12)]
TIMESTAMPS = [
    datetime(2017, 1, 1, 0, 0, 1),
    datetime(2019, 8, 30),
    datetime(2020, 1, 1),
    datetime(2020, 2, 29, 12),
    datetime(2020, 3, 8, 2, 30),  # falls in the DST gap of the test session's time zone
    datetime(2020, 5, 29, 12),
    datetime(2020, 7, 1),
    datetime(2020, 8, 1),
    datetime(2020, 8, 14),
    datetime(2020, 8, 29),
    datetime(2020, 8, 31, 12),
    datetime(2020, 9, 29),
    datetime(2021, 3, 31, 12),
]
STORED_TIMESTAMPS = TIMESTAMPS[:10]
OFFSETS = [
    -3600,
    -1,
    0,
    0,
    0,
    1,
    2,
    20,
    900,
    1800,
    1801,
    3600,
    3601,
    86399,
    86400,
    86401,
]
DAYS = [date(2017, 2, 28), date(2020, 8, 13), date(2020, 8, 28), date(2021, 3, 29)]


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table to ``output_dir``; tables missing from ``tables`` are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in INPUTS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseTableGenerator(random.Random):
    """Generates tables from low-cardinality value sets so that duplicate keys are frequent."""

    def all(self) -> dict[str, list]:
        facts = [self.fact() for _ in range(250)]
        attributions = [self.attribution() for _ in range(300)]
        return {
            "crm_item_order": [
                (n, self.pick(range(220)), self.pick(range(14)), self.pick(range(3, 8)))
                for n in range(600)
            ],
            "crm_orders": [self.order(n) for n in range(200)],
            "crm_item_modification": [
                (n, self.pick(["0.25", "0.50", "-1.50", "10.25", "0"]))
                for n in range(12)
            ],
            "crm_shops": list(enumerate([*SHOPS, "north", None])),
            "crm_order_status": list(
                enumerate(["delivered", "cancelled", "returned", None])
            ),
            "crm_item_order_status": [(4,), (5,), (6,)],
            "marketing_responses": [self.marketing_response(n) for n in range(150)],
            "call_responses": [self.call_response(n) for n in range(150)],
            "stored_order_sales": facts + facts[:30],
            "stored_calls": [
                {"id": n, **self.call(STORED_TIMESTAMPS[5:])} for n in range(700)
            ],
            "stored_cost_per_day": [self.cost(n) for n in range(600)],
            "stored_order_source": attributions + attributions[:40],
        }

    def pick(self, values):
        """Return a random element of ``values``, or None with 10% probability."""
        return None if self.random() < 0.1 else self.choice(values)

    def moment(self, base_timestamps: list[datetime]) -> datetime:
        return self.choice(base_timestamps) + timedelta(seconds=self.choice(OFFSETS))

    def day(self) -> date:
        return self.choice(DAYS) + timedelta(self.randrange(3))

    def number(self) -> str | None:
        return self.pick(["a1", "A1", "a1 ", "É1", "é1", "", *map(str, range(40))])

    def money(self) -> str | None:
        return self.pick(["0", "-5.50", "10.00", "99.99", "1234567.89"])

    def order(self, order_id: int) -> tuple:
        return (
            order_id,
            self.number(),
            self.pick([self.moment(TIMESTAMPS)]),
            self.pick(["", *PHONES]),
            self.pick(["Ann Lee", "Анна Ли", "two\nlines ", "", "x" * 40_000]),
            self.money(),
            self.money(),
            self.pick(range(10)),
            self.pick(range(5)),
        )

    def fact(self) -> tuple:
        return (
            self.number(),
            self.moment(STORED_TIMESTAMPS),
            self.pick(["", *PHONES]),
            self.pick(["Ann Lee", "Анна Ли"]),
            self.pick([-2, 0, 11]),
            self.money(),
            self.pick(SHOPS),
            self.pick(["delivered", "Delivered", "cancelled", "returned"]),
            self.money(),
            self.pick([1, 3]),
        )

    def call(self, base_timestamps: list[datetime]) -> dict:
        start = to_epoch(self.moment(base_timestamps))
        phone = self.choice(PHONES[:3] * 4 + PHONES)
        numbers = [
            f"999{phone}",
            f"+9 ({phone[:3]}) {phone[3:]}",
            phone,
            "sip:desk7",
            "١٢٣" * 4,
        ]
        return {
            "start": self.pick([start]),
            "answer": self.pick([0, 0, -1, start - 1, start + 20, start + 21]),
            "finish": self.pick(
                [0, start - 1, start, start + 1, start + 900, start + 90_000]
            ),
            "from_number": self.pick(numbers),
            "to_number": self.pick(numbers[1:4]),
            "line_number": self.pick(["1", "2"]),
            "entry_id": self.pick(["e", "E"]),
            "person": self.pick(["Kim", "kim", "Kim ", ""]),
            "client": self.pick(
                ["", f"card {int(phone) // 3}", f"card {int(phone) // 4}"]
            ),
            "call_type": self.pick(["in", "in", "in", "out", "IN", "internal"]),
            "call_duration": self.pick([0, 0, 0, 7, 60]),
        }

    def cost(self, cost_id: int) -> tuple:
        shop = self.choice(SHOPS[:4])
        day = date(2020, 8, 31) - timedelta(self.randrange(50) + 6 * SHOPS.index(shop))
        cost = self.pick([-4, 0, 10, 10, 11, 30, 31, 500])
        return cost_id, self.pick([day]), self.choice(SOURCES[:2]), cost, shop

    def attribution(self) -> tuple:
        return (
            self.pick([self.day()]),
            self.number(),
            self.pick(SOURCES),
            self.choice(SHOPS),
        )

    def body(self, payload) -> str | None:
        text = json.dumps(
            payload, separators=(",", ":"), ensure_ascii=self.random() < 0.5
        )
        bad_bodies = [
            None,
            "",
            " \n",
            "<html>",
            text[:-1],
            text + "x",
            "null",
            "[]",
            '{"error":1}',
        ]
        return text if self.random() < 0.75 else self.choice(bad_bodies)

    def call_response(self, response_id: int) -> tuple:
        records = [self.pick([7, "text", [], {}, '{"start":1}'])]
        for _ in range(self.randrange(12)):
            record = {
                **self.call(TIMESTAMPS[6:]),
                "records": self.pick([[], ["r", "s"], "text"]),
            }
            record[self.choice(["start", "answer", "Start", "a.b", ""])] = self.pick(
                [str(record["start"]), "n/a", "", " 1", 1.5, 2**63, True, {"nested": 1}]
            )
            records += [record] * self.choice([1, 1, 2])
        self.shuffle(records)
        date_from = to_epoch(self.moment(TIMESTAMPS[6:]))
        date_to = date_from + self.choice([-1, 0, 1, 19, 899, 3599])
        return (
            response_id,
            date_from,
            date_to,
            self.choice(TIMESTAMPS[6:]),
            self.body(records),
        )

    def marketing_day(self):
        amounts = [
            2.5,
            -2.5,
            3,
            "3",
            " 2.5 ",
            "1e2",
            "",
            "NaN",
            "12,50",
            1e30,
            True,
            [1],
        ]
        costs = {source: self.pick(amounts) for source in self.sample(SOURCES[:5], 3)}
        entry = {"id": self.pick([7, "7", "a1"]), "source": self.pick(SOURCES)}
        day = {
            "date": self.pick(
                [str(self.day())] * 9 + ["2020-02-30", "2020-8-14", 20200814]
            ),
            "costs": self.pick([costs, costs, costs, {}, [], "none"]),
            ATTRIBUTION_FIELD: self.pick(
                [[entry, entry], [entry, None, 5, {}], [], entry]
            ),
        }
        return self.pick([day] * 9 + [json.dumps(day), [day]])

    def marketing_response(self, response_id: int) -> tuple:
        days = [self.marketing_day() for _ in range(self.randrange(12))]
        envelope = {
            "status": self.pick(["success"] * 9 + ["Success", "error"]),
            "data": self.pick([days] * 9 + [{"date": "2020-08-14"}]),
        }
        date_from = self.day()
        fetched_at = self.choice(TIMESTAMPS[9:])
        request = self.choice(SHOPS), date_from, date_from + timedelta(10)
        return response_id, *request, fetched_at, self.body(envelope)
