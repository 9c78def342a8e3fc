"""Streaming jobs that update the order facts and their summaries."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopledger.operators.cursors import OrderRules
from shopledger.operators.keys import join_null_safe
from shopledger.operators.order_facts import (
    Crm,
    finalize_order_facts,
    merge_by_order_number,
    compute_order_totals,
)
from shopledger.plans.orders import CrmSource
from shopledger.plans.summaries import refresh_summaries
from shopledger.session import cached, checkpointed
from shopledger.sources.warehouse import (
    SEEN_ORDER_NUMBERS,
    SEEN_ORDER_TOTALS,
    Warehouse,
)
from shopledger.streaming.runner import Arrivals

_FAR_FUTURE = datetime(9999, 1, 1)


def stream_order_facts(
    warehouse: Warehouse,
    arrivals: Arrivals,
    source: CrmSource,
    until: datetime | None = None,
    rules: OrderRules = OrderRules(),
) -> StreamingQuery:
    """Upsert facts for orders created up to ``until`` as their order lines arrive.

    Each batch looks up its orders, variants, shops and statuses in ``source``, so an order must
    exist there before its lines arrive. Each line must appear in only one input file.
    """

    def process_batch(lines: DataFrame) -> None:
        with cached(lines):
            ingest_order_lines(
                warehouse, source(rules.resume_time(None), until or _FAR_FUTURE, lines)
            )

    return arrivals.start("order_facts", arrivals.read("crm_item_order"), process_batch)


def stream_order_summaries(warehouse: Warehouse, arrivals: Arrivals) -> StreamingQuery:
    """Refresh the daily, monthly and yearly summaries as finalized order facts arrive."""
    facts = arrivals.read("stored_order_sales")
    return arrivals.start("order_summaries", facts, partial(add_facts, warehouse))


def ingest_order_lines(warehouse: Warehouse, crm: Crm) -> None:
    """Ingest ``crm.lines`` and rebuild the fact row for each affected order number.

    Each fact is rebuilt from the totals of all batches and orders with its number, so the cost is
    rounded only once and an earlier order supplies the header once its first line arrives.
    """
    state_table = warehouse.table(SEEN_ORDER_TOTALS)
    index_table = warehouse.table(SEEN_ORDER_NUMBERS)
    if state_table.partitions() and not index_table.partitions():
        index_table.append(_build_index_entries(state_table.read()))
    totals = checkpointed(compute_order_totals(crm))
    entries = _build_index_entries(totals)
    existing = index_table.read(index_table.partitions_of(entries)).join(
        entries, "number_hash", "left_semi"
    )
    index_table.append_new(entries, existing)
    if partitions := state_table.partitions_of(entries.union(existing)):
        # A replayed batch produces the same totals, so deduplicate on first_line_id.
        state_table.append_new(
            totals, state_table.read(partitions).select("first_line_id")
        )
        order_numbers = totals.select("order_number").distinct()
        fact_table = warehouse.order_sales
        affected = join_null_safe(
            state_table.read(partitions), order_numbers, ["order_number"], "left_semi"
        )
        facts = finalize_order_facts(merge_by_order_number(affected), crm)
        fact_table.replace_keys(
            order_numbers,
            facts,
            fact_table.partitions_overlapping(state_table, partitions),
        )


def add_facts(warehouse: Warehouse, facts: DataFrame) -> None:
    """Append new, deduplicated fact rows and refresh the summaries for the affected periods."""
    fact_table = warehouse.order_sales
    fact_table.append_new(
        facts.distinct(), fact_table.read(fact_table.partitions_of(facts))
    )
    refresh_summaries(warehouse)


def _build_index_entries(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.xxhash64("order_number").alias("number_hash"), "created_at"
    ).distinct()
