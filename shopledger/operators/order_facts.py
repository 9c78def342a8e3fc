"""Denormalise the CRM tables into order facts, with one row per order number.

These joins use no hints. Shops and variants grow with the business, so Spark broadcasts them only
while their measured size allows, and otherwise splits skewed keys such as the packaging variant.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.numbers import round_half_away
from shopledger.functions.times import timestamp_lit
from shopledger.schemas import ORDER_SALES

CRM_TABLES = {
    "lines": "crm_item_order",
    "orders": "crm_orders",
    "variants": "crm_item_modification",
    "shops": "crm_shops",
    "statuses": "crm_order_status",
}

# The line statuses included in the legacy order table.
LEGACY_LINE_STATUSES = (4, 5)

_ORDER_HEADER_COLUMNS = (
    "created_at, phone_key, client_name, order_sum, dop_trata, shop_id, status_id"
)


@dataclass(frozen=True)
class Crm:
    """The CRM source tables for order facts. A line is one unit of a product variant."""

    lines: DataFrame
    orders: DataFrame
    variants: DataFrame
    shops: DataFrame
    statuses: DataFrame

    def with_line_statuses(self, statuses: Collection[int] | None) -> "Crm":
        """Return the CRM with its lines filtered to ``statuses``; None keeps all lines."""
        if statuses is None:
            return self
        return replace(
            self, lines=self.lines.filter(F.col("status_id").isin(list(statuses)))
        )

    def narrowed(self) -> "Crm":
        """Return a copy with only the lines of its orders, to avoid unnecessary cost lookups.

        Lines have no timestamp, but order ids increase over time. The id range filter is pushed
        down to the scan, so loading a few days does not read years of lines.
        """
        min_id, max_id = self.orders.agg(F.min("id"), F.max("id")).first()
        lines = self.lines.filter(F.col("order_id").between(min_id, max_id))
        order_ids = self.orders.selectExpr("id AS order_id")
        return replace(self, lines=lines.join(order_ids, "order_id", "left_semi"))


def created_between(start: datetime, end: datetime) -> Column:
    """Return a predicate for orders created between ``start`` and ``end``, inclusive."""
    return F.col("created_at").between(timestamp_lit(start), timestamp_lit(end))


def get_lines_with_cost(crm: Crm) -> DataFrame:
    """Return order lines with their variant's ``prime_cost``; null for an unknown variant."""
    lines = crm.lines.withColumnsRenamed(
        {"id": "line_id", "status_id": "line_status_id"}
    )
    costs = crm.variants.withColumnRenamed("id", "item_modification_id")
    return lines.join(costs, "item_modification_id", "left")


def join_orders(df: DataFrame, crm: Crm) -> DataFrame:
    """Join the order columns on ``order_id``, dropping unmatched rows."""
    return df.join(crm.orders.withColumnRenamed("id", "order_id"), "order_id")


def with_shop_name(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Add ``project_name`` by looking up ``shop_id``; null for an unknown shop."""
    shop_names = shops.selectExpr("id AS shop_id", "title_eng AS project_name")
    return df.join(shop_names, "shop_id", "left")


def with_status_name(df: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``order_status`` by looking up ``status_id``; null for an unknown status."""
    status_names = statuses.selectExpr("id AS status_id", "slug AS order_status")
    return df.join(status_names, "status_id", "left")


def enrich_order_lines(crm: Crm) -> DataFrame:
    """Enrich lines with their order, unit cost, shop and order status, dropping orphan lines."""
    enriched_orders = with_status_name(
        with_shop_name(crm.orders, crm.shops), crm.statuses
    )
    return join_orders(
        get_lines_with_cost(crm), replace(crm, orders=enriched_orders)
    ).selectExpr(
        "line_id",
        "order_id",
        "order_number",
        "created_at",
        "item_modification_id",
        "line_status_id",
        "prime_cost",
        "project_name",
        "order_status",
    )


def compute_order_totals(crm: Crm) -> DataFrame:
    """Return each order that has lines, with its unrounded ``goods_cost`` and ``item_count``.

    Lines are aggregated before the join to avoid duplicating the wide order row.
    """
    totals = (
        get_lines_with_cost(crm)
        .groupBy("order_id")
        .agg(
            F.expr("sum(prime_cost) AS goods_cost"),
            F.expr("count(*) AS item_count"),
            F.expr("min(line_id) AS first_line_id"),
        )
    )
    return join_orders(totals, crm)


def merge_by_order_number(
    totals: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Merge orders that share a number, summing totals and keeping the lowest id's header."""
    return totals.groupBy(*extra_keys, "order_number").agg(
        F.expr(f"min_by(struct({_ORDER_HEADER_COLUMNS}), order_id) AS header"),
        F.expr("sum(goods_cost) AS goods_cost"),
        F.expr("sum(item_count) AS item_count"),
    )


def finalize_order_facts(
    merged: DataFrame, crm: Crm, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Convert ``merge_by_order_number`` output to fact rows. The cost is rounded only here."""
    facts = merged.select(
        *extra_keys,
        "order_number",
        "header.*",
        round_half_away("goods_cost").alias("net_price"),
        "item_count",
    ).withColumnRenamed("dop_trata", "extra_expence")
    enriched_facts = with_status_name(with_shop_name(facts, crm.shops), crm.statuses)
    return enriched_facts.selectExpr(*extra_keys, *ORDER_SALES)


def order_facts(crm: Crm) -> DataFrame:
    """Build one row per order number with its total, cost of goods, line count, shop and status."""
    return finalize_order_facts(merge_by_order_number(compute_order_totals(crm)), crm)
