"""Incremental refresh of the daily, monthly and yearly summaries of the order fact table."""

from dataclasses import replace

from pyspark.sql import DataFrame

from shopledger.operators.rollups import (
    roll_up_summary,
    build_daily_summary,
    union_summaries,
)
from shopledger.sources.tables import Table
from shopledger.sources.warehouse import SUMMARY_LAYOUTS, Warehouse


def refresh_summaries(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Refresh the daily, monthly and yearly summaries in order, each from its upstream table.

    Each summary records the source version it was built from. Only periods changed since that
    version are recomputed, unless ``rebuild`` is set. The refresh is therefore a no-op after an
    idle poll, and if a job stops before refreshing, the next run picks up its changes.
    """
    source = warehouse.order_sales
    for grain, layout in SUMMARY_LAYOUTS.items():
        summary = warehouse.table(layout)
        _refresh_summary(summary, grain, source, rebuild)
        source = summary


def read_summaries(warehouse: Warehouse) -> DataFrame:
    """Return the union of the three summaries with a ``grain`` column."""
    return union_summaries(
        {
            grain: warehouse.table(layout).read()
            for grain, layout in SUMMARY_LAYOUTS.items()
        }
    )


def _refresh_summary(summary: Table, grain: str, source: Table, rebuild: bool) -> None:
    source_version = source.version().number
    processed_version = summary.version().reflects
    if rebuild or processed_version is None:
        summary.replace(
            summary.partitions(),
            _aggregate_to_grain(source.read(), grain),
            source_version,
        )
    elif processed_version != source_version:
        changed_partitions = source.changed_since(processed_version)
        affected_partitions = summary.partitions_overlapping(source, changed_partitions)
        is_stale = replace(summary.layout, span=source.layout.span).holds(
            changed_partitions
        )
        unchanged_rows = summary.read(affected_partitions).filter(
            ~is_stale.eqNullSafe(True)
        )
        summary.replace(
            affected_partitions,
            unchanged_rows.union(
                _aggregate_to_grain(source.read(changed_partitions), grain)
            ),
            source_version,
        )


def _aggregate_to_grain(df: DataFrame, grain: str) -> DataFrame:
    return build_daily_summary(df) if grain == "day" else roll_up_summary(df, grain)
