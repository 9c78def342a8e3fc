"""Streaming jobs that update the cost and attribution tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopledger.operators.cursors import MarketingLoadConfig
from shopledger.operators.marketing_feed import (
    DAY_KEY,
    FETCH_ORDER,
    get_latest_day_records,
    extract_day_records,
)
from shopledger.plans.marketing import replace_days
from shopledger.plans.polling import poll_marketing
from shopledger.plans.quarantine import MARKETING_FEED, screened
from shopledger.session import checkpointed
from shopledger.sources.services import RangeService
from shopledger.sources.warehouse import LOADED_DAYS, Warehouse
from shopledger.streaming.runner import Arrivals


def poll_marketing_service(
    warehouse: Warehouse,
    arrivals: Arrivals,
    service: RangeService,
    shops: DataFrame,
    rules: MarketingLoadConfig = MarketingLoadConfig(),
) -> StreamingQuery:
    """Poll ``service`` to update the marketing tables for ``shops``, retrying failed requests.

    Run this instead of ``stream_marketing``, since a table supports only one writer.
    """
    landing_path = arrivals.path(MARKETING_FEED.responses)
    poll = partial(
        poll_marketing, warehouse, service, landing_path, shops=shops, rules=rules
    )
    return arrivals.repeat("marketing_polls", poll)


def stream_marketing(warehouse: Warehouse, arrivals: Arrivals) -> StreamingQuery:
    """Upsert the most recently fetched data for each shop and date, regardless of arrival order."""
    responses = arrivals.responses("marketing_responses")
    return arrivals.start("marketing", responses, partial(apply_responses, warehouse))


def apply_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert the batch's day records that are newer than those already loaded.

    The load state is updated only after both tables commit, so a failure in between is recoverable.
    """
    state_table = warehouse.table(LOADED_DAYS)
    fetch_order_expr = f"struct({', '.join(FETCH_ORDER)})"
    with screened(warehouse, MARKETING_FEED, responses) as decoded:
        day_records = extract_day_records(decoded)
        existing = state_table.read(state_table.partitions_of(day_records)).selectExpr(
            *DAY_KEY, f"{fetch_order_expr} AS known"
        )
        updates = checkpointed(
            get_latest_day_records(day_records)
            .join(existing, list(DAY_KEY), "left")
            .filter(f"known IS NULL OR {fetch_order_expr} > known")
        )
    if partitions := replace_days(warehouse, updates):
        state_partitions = state_table.partitions_overlapping(
            warehouse.cost_per_day, partitions
        )
        state_table.replace_keys(updates.select(*DAY_KEY), updates, state_partitions)
