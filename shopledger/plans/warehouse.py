"""Warehouse-wide sync, import, export and reconciliation jobs."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.times import month_of
from shopledger.operators.order_facts import CRM_TABLES
from shopledger.plans.calls import sync_calls
from shopledger.plans.marketing import sync_marketing
from shopledger.plans.merges import with_insertion_order
from shopledger.plans.orders import CrmSource, sync_orders
from shopledger.schemas import INPUTS
from shopledger.session import run_concurrently
from shopledger.sources.datasets import Dataset
from shopledger.sources.layouts import TableLayout
from shopledger.sources.tables import Table
from shopledger.sources.warehouse import FACT_LAYOUTS, STORED_TABLE_NAMES, Warehouse

log = logging.getLogger(__name__)

JOB_INPUTS = {
    "orders": tuple(CRM_TABLES.values()),
    "marketing": ("marketing_responses",),
    "calls": ("call_responses",),
}

# Column summed to reconcile each table after a copy. Attribution is checked by row count only.
_CONTROL_COLUMNS = {
    "order_sales": "order_sum",
    "calls": "call_duration",
    "cost_per_day": "cost",
}


def sync_warehouse(
    warehouse: Warehouse,
    dataset: Dataset,
    as_of: datetime,
    jobs: Sequence[str] = tuple(JOB_INPUTS),
    crm: CrmSource | None = None,
) -> DataFrame:
    """Run the load jobs and return each fact table's row count and latest date, before and after.

    Orders are read from ``crm`` if given. All other inputs are read from ``dataset``, whose
    schemas are validated before any write. The jobs are independent and run concurrently. A failed
    job does not block the others, and all failures are raised together at the end.
    """
    for job in jobs:
        for table in () if job == "orders" and crm else JOB_INPUTS[job]:
            dataset.read(table)
    stats_before = _get_table_stats(warehouse, "before")
    run_concurrently(
        warehouse.spark,
        lambda job: _run_job(job, warehouse, dataset, as_of, crm),
        sorted(set(jobs)),
    )
    return stats_before.join(_get_table_stats(warehouse, "after"), "target").select(
        "target", "rows_before", "rows_after", "newest_before", "newest_after"
    )


def import_stored_tables(warehouse: Warehouse, dataset: Dataset) -> None:
    """Append all rows from a previous warehouse to the fact tables."""
    stored_tables = {
        layout.name: dataset.read(STORED_TABLE_NAMES[layout.name])
        for layout in FACT_LAYOUTS
    }
    run_concurrently(
        warehouse.spark,
        lambda layout: warehouse.table(layout).append(stored_tables[layout.name]),
        FACT_LAYOUTS,
    )


def read_as_stored_table(table: Table) -> DataFrame:
    """Read a fact table with the input schema that reports expect, including ``id`` if required.

    Reports deduplicate by keeping the highest id, so ids are assigned in insertion order.
    """
    df = table.read(ids=True)
    if table.layout.serial:
        df = with_insertion_order(df).withColumn("id", F.col("inserted"))
    return df.select(*INPUTS[STORED_TABLE_NAMES[table.layout.name]])


def export_tables(warehouse: Warehouse, target: Dataset) -> None:
    """Export the fact tables as an input dataset's stored tables, which must not already exist."""

    def export_table(layout: TableLayout) -> None:
        read_as_stored_table(warehouse.table(layout)).write.parquet(
            target.path(STORED_TABLE_NAMES[layout.name])
        )

    run_concurrently(warehouse.spark, export_table, FACT_LAYOUTS)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute row counts and sums by fact table and month, to reconcile with another copy."""
    table_amounts = []
    for layout in FACT_LAYOUTS:
        amount_expr = _CONTROL_COLUMNS.get(layout.name, "NULL")
        table_amounts.append(
            warehouse.table(layout)
            .read()
            .select(
                F.lit(layout.name).alias("target"),
                month_of(layout.day()),
                F.expr(f"CAST({amount_expr} AS DECIMAL(28, 2)) AS amount"),
            )
        )
    return (
        reduce(DataFrame.union, table_amounts)
        .groupBy("target", "month")
        .agg(F.expr("count(*) AS row_count"), F.expr("sum(amount) AS control_total"))
    )


def _run_job(
    job: str,
    warehouse: Warehouse,
    dataset: Dataset,
    as_of: datetime,
    crm: CrmSource | None,
) -> None:
    try:
        if job == "orders":
            sync_orders(warehouse, crm or dataset.crm, as_of)
        elif job == "marketing":
            sync_marketing(
                warehouse, dataset.responses("marketing_responses"), as_of.date()
            )
        else:
            sync_calls(warehouse, dataset.responses("call_responses"), as_of)
    except Exception:
        log.error("the %s job failed", job)
        raise
    log.info("the %s job is done", job)


def _get_table_stats(warehouse: Warehouse, suffix: str) -> DataFrame:
    """Return each fact table's row count and latest date. Counting reads only file footers."""
    partial_stats = []
    for table in map(warehouse.table, FACT_LAYOUTS):
        target = F.lit(table.layout.name).alias("target")
        partial_stats.append(
            table.read().agg(target, F.count("*").alias("rows"), F.expr("NULL AS day"))
        )
        partial_stats.append(
            table.read_latest().agg(target, F.lit(0), F.max(table.layout.day()))
        )
    return (
        reduce(DataFrame.union, partial_stats)
        .groupBy("target")
        .agg(
            F.sum("rows").alias(f"rows_{suffix}"),
            F.max("day").alias(f"newest_{suffix}"),
        )
    )
