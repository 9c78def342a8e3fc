"""The warehouse: fact, summary and quarantine tables under one root folder."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import SparkSession

from shopledger import schemas
from shopledger.session import new_scratch_path
from shopledger.sources.datasets import Dataset
from shopledger.sources.layouts import HashBucketLayout, TableLayout
from shopledger.sources.tables import Table

ORDER_SALES = TableLayout("order_sales", schemas.ORDER_SALES, "created_at")
LEGACY_ORDER_SALES = TableLayout(
    "legacy_order_sales", schemas.LEGACY_ORDER_SALES, "created_at"
)
CALLS = TableLayout("calls", schemas.CALLS, "start", serial=True)
COST_PER_DAY = TableLayout("cost_per_day", schemas.COST_PER_DAY, "date", serial=True)
ORDER_SOURCE = TableLayout("order_source", schemas.ORDER_SOURCE, "date")
FACT_LAYOUTS = (ORDER_SALES, COST_PER_DAY, ORDER_SOURCE, CALLS)

SUMMARY_LAYOUTS = {
    grain: TableLayout(
        f"orders_by_{grain}", schemas.ORDER_SUMMARY, "period", span="year"
    )
    for grain in ("day", "month", "year")
}

# ``position`` is null for a whole response. Otherwise ``body`` holds only the rejected element.
_QUARANTINE_COLUMNS = {"position": "int", "verdict": "string"}
CALL_QUARANTINE = TableLayout(
    "call_quarantine",
    {**schemas.CALL_RESPONSES, **_QUARANTINE_COLUMNS},
    "fetched_at",
    span="year",
)
MARKETING_QUARANTINE = TableLayout(
    "marketing_quarantine",
    {**schemas.MARKETING_RESPONSES, **_QUARANTINE_COLUMNS},
    "fetched_at",
    span="year",
)

# Streaming output tables.
LINE_LOAD = TableLayout(
    "line_load",
    {
        "line_number": "string",
        "window_start": "bigint",
        "calls": "bigint",
        "answered": "bigint",
    },
    "window_start",
)
MISSED_CALL_ALERTS = TableLayout(
    "missed_call_alerts",
    {"phone": "string", "start": "bigint", "misses": "bigint", "first_start": "bigint"},
    "start",
)
CALL_ORDER_MATCHES = TableLayout(
    "call_order_matches",
    {
        "order_id": "bigint",
        "entry_id": "string",
        "start": "bigint",
        "phone_key": "string",
        "lead_seconds": "bigint",
    },
    "start",
)

# Streaming state tables, which store previously processed events.
SEEN_INCOMING = TableLayout(
    "seen_incoming_calls",
    {
        "entry_id": "string",
        "start": "bigint",
        "from_number": "string",
        "to_number": "string",
        "line_number": "string",
        "answered": "boolean",
    },
    "start",
)
SEEN_MISSES = TableLayout(
    "seen_misses", {"phone": "string", "start": "bigint"}, "start"
)
# A contact is an order if it has an order_id, and otherwise a call.
SEEN_CONTACTS = TableLayout(
    "seen_contacts",
    {
        "phone_key": "string",
        "second": "bigint",
        "order_id": "bigint",
        "entry_id": "string",
    },
    "second",
)
# One row per order and batch, with the unrounded totals of the order's lines in that batch.
SEEN_ORDER_TOTALS = TableLayout(
    "seen_order_totals",
    {
        "order_id": "bigint",
        "goods_cost": "decimal(28,2)",
        "item_count": "bigint",
        "first_line_id": "bigint",
        **schemas.ORDER_HEADER,
    },
    "created_at",
)
# Index from order number hash to creation times, so a batch can find orders without a full scan.
SEEN_ORDER_NUMBERS = HashBucketLayout(
    "seen_order_numbers",
    {"number_hash": "bigint", "created_at": "timestamp_ntz"},
    "number_hash",
)
# The source record loaded for each shop and date. Days with no data are tracked only here.
LOADED_DAYS = TableLayout(
    "loaded_marketing_days",
    {
        "shop": "string",
        "date": "date",
        "fetched_at": "timestamp_ntz",
        "response_id": "bigint",
        "position": "int",
    },
    "date",
)

LAYOUTS = (
    *FACT_LAYOUTS,
    *SUMMARY_LAYOUTS.values(),
    LEGACY_ORDER_SALES,
    CALL_QUARANTINE,
    MARKETING_QUARANTINE,
    LINE_LOAD,
    MISSED_CALL_ALERTS,
    CALL_ORDER_MATCHES,
    SEEN_INCOMING,
    SEEN_MISSES,
    SEEN_CONTACTS,
    SEEN_ORDER_TOTALS,
    SEEN_ORDER_NUMBERS,
    LOADED_DAYS,
)

# Maps each fact table to the table it adopts from an earlier warehouse.
STORED_TABLE_NAMES = {
    "order_sales": "stored_order_sales",
    "legacy_order_sales": "stored_order_sales",
    "calls": "stored_calls",
    "cost_per_day": "stored_cost_per_day",
    "order_source": "stored_order_source",
}


class Warehouse:
    """A collection of tables, each stored at ``<root>/<table name>``.

    Updates rewrite whole partitions, so new tables are partitioned by day. With ``daily=False``
    they are partitioned by month, which suits small datasets and bulk loads.
    """

    def __init__(self, spark: SparkSession, root: str, daily: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.daily = daily

    def table(self, layout: TableLayout) -> Table:
        if self.daily and layout.span == "month":
            layout = replace(layout, span="day")
        elif self.daily and layout == SUMMARY_LAYOUTS["day"]:
            layout = replace(layout, span="month")
        return Table(self.spark, f"{self.root}/{layout.name}", layout)

    def tables(self) -> list[Table]:
        """Return every table that a job may write. Tables not yet written are empty."""
        return [self.table(layout) for layout in LAYOUTS]

    def adopt(self, dataset: Dataset, *layouts: TableLayout) -> None:
        """Initialize tables from those stored in ``dataset``, without copying or modifying them."""
        for layout in layouts:
            self.table(layout).adopt(dataset.path(STORED_TABLE_NAMES[layout.name]))

    @cached_property
    def order_sales(self) -> Table:
        return self.table(ORDER_SALES)

    @cached_property
    def calls(self) -> Table:
        return self.table(CALLS)

    @cached_property
    def cost_per_day(self) -> Table:
        return self.table(COST_PER_DAY)

    @cached_property
    def order_source(self) -> Table:
        return self.table(ORDER_SOURCE)


def create_scratch_warehouse(
    dataset: Dataset, *adopted_layouts: TableLayout, daily: bool = False
) -> Warehouse:
    """Create a warehouse in the shared scratch folder, to run a job isolated from production.

    These runs load months at a time, so partitions are monthly unless ``daily`` is set.
    """
    warehouse = Warehouse(
        dataset.spark, new_scratch_path(dataset.spark, "warehouse"), daily
    )
    warehouse.adopt(dataset, *adopted_layouts)
    return warehouse
