"""Tables that stand in for streaming state."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.times import DAY_SECONDS, from_epoch
from shopledger.operators.keys import (
    build_range_predicate,
    join_null_safe,
    merge_ranges,
)
from shopledger.session import checkpointed
from shopledger.sources.tables import Table


@dataclass(frozen=True)
class EventContext:
    """The distinct events near a batch, ``fresh`` if they are in it, and where they are kept."""

    events: DataFrame
    table: Table
    partitions: list[str]

    def partitions_in(self, other: Table) -> list[str]:
        return other.partitions_overlapping(self.table, self.partitions)


def update_event_history(
    table: Table, batch: DataFrame, reach: int = 0, key: str | None = None
) -> EventContext | None:
    """Add a batch's unseen events to a table whose time is in epoch seconds.

    Returns at least all events within ``reach`` seconds of one in the batch that has the same
    ``key``, or None for an empty batch. ``reach`` must not exceed a day.
    """
    time = table.layout.time
    columns = list(table.layout.columns)
    events = checkpointed(batch.selectExpr(*columns).distinct())
    days = events.groupBy(table.layout.day()).agg(F.min(time), F.max(time)).collect()
    edges = [at for _, low, high in days for at in (low - reach, low, high + reach)]
    if not edges:
        return None
    partitions = sorted(
        {table.layout.partition_of(_try_from_epoch(at)) for at in edges}
    )
    # Files are sorted by time, so this filter skips most of even the partitions that are read.
    extents = merge_ranges(
        ((low - reach, high + reach) for _, low, high in days), DAY_SECONDS
    )
    earlier = table.read(partitions).filter(build_range_predicate(time, extents))
    if key:
        earlier = join_null_safe(
            earlier, events.select(key).distinct(), [key], "left_semi"
        )
    table.append_new(events, earlier)
    marked = (
        earlier.selectExpr("*", "false AS fresh")
        .union(events.selectExpr("*", "true"))
        .groupBy(*columns)
        .agg(F.bool_or("fresh").alias("fresh"))
    )
    return EventContext(marked, table, partitions)


def _try_from_epoch(second: int) -> datetime | None:
    try:
        return from_epoch(second)
    except OverflowError:
        return None
