"""Quarantine invalid responses so they neither fail a load nor get silently dropped."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.times import timestamp_lit
from shopledger.operators.call_feed import decode_calls
from shopledger.operators.marketing_feed import decode_marketing
from shopledger.operators.responses import rejects
from shopledger.session import cached
from shopledger.sources.layouts import TableLayout
from shopledger.sources.warehouse import (
    CALL_QUARANTINE,
    MARKETING_QUARANTINE,
    Warehouse,
)


@dataclass(frozen=True)
class Feed:
    """The raw response table, decoder and quarantine table layout for a web service."""

    name: str
    responses: str
    decode: Callable[[DataFrame], DataFrame]
    quarantine: TableLayout


CALL_FEED = Feed("calls", "call_responses", decode_calls, CALL_QUARANTINE)
MARKETING_FEED = Feed(
    "marketing", "marketing_responses", decode_marketing, MARKETING_QUARANTINE
)


def write_to_quarantine(
    warehouse: Warehouse, feed: Feed, decoded_df: DataFrame
) -> None:
    """Idempotently append failed responses and invalid elements to the feed's quarantine table."""
    quarantine_table = warehouse.table(feed.quarantine)
    rejected_df = rejects(decoded_df)
    stored_df = quarantine_table.read()
    if quarantine_table.partitions():
        bounds = rejected_df.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        in_range = (
            F.col("fetched_at").between(*map(timestamp_lit, bounds))
            if all(bounds)
            else False
        )
        stored_df = stored_df.filter(F.isnull("fetched_at") | in_range)
    quarantine_table.append_new(
        rejected_df, stored_df.select("response_id", "position")
    )


@contextmanager
def screened(
    warehouse: Warehouse,
    feed: Feed,
    responses: DataFrame,
    wanted: str = "true",
    by_shop: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Decode ``responses`` once, quarantine rejected rows and yield the cached decoded DataFrame.

    Usable elements are kept only if they match the SQL predicate ``wanted``. The predicate may
    reference columns of ``by_shop``, which must have at most one row per shop.
    """
    elements_df = feed.decode(responses)
    if by_shop is not None:
        elements_df = elements_df.join(by_shop, "shop", "left")
    with cached(elements_df.filter(f"NOT usable OR ({wanted})")) as decoded_df:
        write_to_quarantine(warehouse, feed, decoded_df)
        yield decoded_df
