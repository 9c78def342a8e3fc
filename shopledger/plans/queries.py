"""Batch job entry points, each taking a Spark session and a directory of input tables.

Jobs that write use a scratch warehouse and return what they wrote. If a job resumes from stored
tables, the warehouse is seeded with them. The input directory is never modified.
"""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import marketing_feed
from shopledger.operators.cursors import (
    OrderRules,
    summarize_cursors,
    get_pending_shop_ranges,
    filter_to_shop_ranges,
)
from shopledger.operators.order_facts import (
    LEGACY_LINE_STATUSES,
    enrich_order_lines,
    order_facts,
)
from shopledger.operators.responses import summarize_response_statuses
from shopledger.operators.rollups import diff_summaries
from shopledger.plans import calls, fetching
from shopledger.plans.merges import upsert
from shopledger.plans.quarantine import CALL_FEED, MARKETING_FEED, screened
from shopledger.plans.summaries import read_summaries, refresh_summaries
from shopledger.plans.warehouse import (
    compute_control_totals,
    import_stored_tables,
    sync_warehouse,
)
from shopledger.session import checkpointed, written
from shopledger.sources.datasets import Dataset, create_empty_df
from shopledger.sources.warehouse import (
    CALLS,
    COST_PER_DAY,
    FACT_LAYOUTS,
    LEGACY_ORDER_SALES,
    ORDER_SALES,
    ORDER_SOURCE,
    create_scratch_warehouse,
)

# Default as-of times: the CRM extraction time, and the day after the stored tables end.
EXTRACTED_AT = datetime(2021, 3, 31, 12)
DAY_AFTER_STOP = datetime(2020, 8, 31, 12)
FIRST_ORDER_TIME = OrderRules().resume_time(None)


def order_sales(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_ORDER_TIME,
    last: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Build order facts for a time range directly from the CRM, in chronological order."""
    facts_df = order_facts(Dataset(spark, data_dir).crm(first, last))
    return facts_df.orderBy("created_at", "order_number")


def order_lines_enriched(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Enrich order lines with their order, unit cost, shop and status for line-level analysis."""
    return enrich_order_lines(Dataset(spark, data_dir).crm(FIRST_ORDER_TIME, as_of))


def order_sales_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Upsert CRM order facts into the stored table by order number, preserving archived orders."""
    dataset = Dataset(spark, data_dir)
    updates_df = order_facts(dataset.crm(FIRST_ORDER_TIME, as_of))
    return upsert(
        create_scratch_warehouse(dataset, ORDER_SALES).order_sales,
        updates_df,
        ["order_number"],
    )


def order_rollups_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily, monthly and yearly summaries from the stored order facts."""
    warehouse = create_scratch_warehouse(Dataset(spark, data_dir), ORDER_SALES)
    refresh_summaries(warehouse, rebuild=True)
    return read_summaries(warehouse)


def calls_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the call table from all landed responses, including duplicates."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    calls.ingest_calls(warehouse, dataset.responses("call_responses"))
    return warehouse.calls.read()


def calls_sync(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Run one incremental call load and return the call table."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset, CALLS)
    calls.sync_calls(warehouse, dataset.responses("call_responses"), as_of)
    return warehouse.calls.read()


def calls_backfill_day(
    spark: SparkSession, data_dir: str, day: date = date(2020, 8, 14), zone: str = "UTC"
) -> DataFrame:
    """Backfill one calendar day from the landed responses and return the call table."""
    return _run_call_backfill(Dataset(spark, data_dir), day, "day", zone)


def calls_backfill_month(
    spark: SparkSession, data_dir: str, day: date = date(2020, 7, 15), zone: str = "UTC"
) -> DataFrame:
    """Backfill the calendar month containing ``day`` and return the call table."""
    return _run_call_backfill(Dataset(spark, data_dir), day, "month", zone)


def calls_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored calls and upsert all refetched calls."""
    dataset = Dataset(spark, data_dir)
    return calls.merge_calls(
        create_scratch_warehouse(dataset, CALLS), dataset.responses("call_responses")
    )


def calls_incremental(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = (datetime(2020, 9, 27, 12), EXTRACTED_AT),
) -> DataFrame:
    """Dry-run a single poll at each time in ``moments``, resuming after the last inserted call."""
    dataset = Dataset(spark, data_dir)
    return calls.preview_call_polls(
        dataset.read("stored_calls"),
        dataset.responses("call_responses"),
        *moments,
        order_by="id"
    )


def marketing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed day records, flagging the latest one for each shop and date."""
    dataset = Dataset(spark, data_dir)
    responses_df = dataset.responses("marketing_responses")
    with screened(
        create_scratch_warehouse(dataset), MARKETING_FEED, responses_df
    ) as decoded_df:
        return marketing_feed.summarize_day_records(
            marketing_feed.extract_day_records(decoded_df)
        )


def cost_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the advertising cost table by shop, date and source from the latest day records."""
    dataset = Dataset(spark, data_dir)
    table = create_scratch_warehouse(dataset).cost_per_day
    table.overwrite(
        marketing_feed.explode_costs(
            marketing_feed.get_latest_day_records(_read_landed_day_records(dataset))
        )
    )
    return table.read()


def order_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of orders and their traffic sources from the latest day records."""
    dataset = Dataset(spark, data_dir)
    table = create_scratch_warehouse(dataset).order_source
    latest_days_df = marketing_feed.get_latest_day_records(
        _read_landed_day_records(dataset)
    )
    table.overwrite(marketing_feed.attribution_rows(latest_days_df))
    return table.read()


def marketing_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and attribution rows from only the first day record of each response."""
    first_days_df = checkpointed(
        marketing_feed.get_first_day_records(
            _read_landed_day_records(Dataset(spark, data_dir))
        )
    )
    return marketing_feed.union_marketing_tables(
        marketing_feed.explode_costs(first_days_df, "response_id"),
        marketing_feed.attribution_rows(first_days_df, "response_id"),
        "response_id",
    ).selectExpr("response_id", "* EXCEPT (response_id)")


def marketing_incremental(
    spark: SparkSession, data_dir: str, today: date = DAY_AFTER_STOP.date()
) -> DataFrame:
    """Dry-run a cost load with one request per shop, resuming after its last inserted cost row."""
    dataset = Dataset(spark, data_dir)
    ranges_df = get_pending_shop_ranges(
        dataset.read("marketing_responses"),
        dataset.read("stored_cost_per_day"),
        today,
        order_by="id",
        single_request=True,
    )
    # Materialize the ranges so Spark knows their size and can join without shuffling day records.
    pending_df = marketing_feed.get_latest_day_records(
        filter_to_shop_ranges(_read_landed_day_records(dataset), written(ranges_df))
    )
    costs_df = marketing_feed.explode_costs(pending_df, "range_from", "range_to")
    return costs_df.select("shop", "date", "source", "cost", "range_from", "range_to")


def marketing_refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retry requests for the shops and dates covered only by failed responses."""
    responses_df = Dataset(spark, data_dir).responses("marketing_responses")
    return fetching.build_marketing_requests(
        fetching.find_marketing_retry_ranges(responses_df)
    )


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for every landed response in both feeds and quarantine invalid ones."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    status_dfs = []
    for feed in (MARKETING_FEED, CALL_FEED):
        with screened(warehouse, feed, dataset.responses(feed.responses)) as decoded_df:
            status_df = checkpointed(summarize_response_statuses(decoded_df))
        status_dfs.append(status_df.select(F.lit(feed.name).alias("feed"), "*"))
    return DataFrame.union(*status_dfs)


def load_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's resume cursor and any mismatch between insertion order and event time."""
    dataset = Dataset(spark, data_dir)
    return summarize_cursors(
        dataset.read("stored_order_sales"),
        dataset.read("stored_calls"),
        dataset.read("stored_cost_per_day"),
        dataset.read("marketing_responses"),
    )


def warehouse_sync_all(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Run all three sync jobs once and report what was added to each fact table."""
    dataset = Dataset(spark, data_dir)
    return sync_warehouse(
        create_scratch_warehouse(dataset, *FACT_LAYOUTS), dataset, as_of
    )


def warehouse_bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the stored tables, append an empty batch and return monthly control totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    import_stored_tables(warehouse, dataset)
    for layout in FACT_LAYOUTS:
        warehouse.table(layout).append(create_empty_df(spark, layout.columns))
    return compute_control_totals(warehouse)


def _read_landed_day_records(dataset: Dataset) -> DataFrame:
    decoded_df = marketing_feed.decode_marketing(
        dataset.responses("marketing_responses")
    )
    return marketing_feed.extract_day_records(decoded_df)


def _run_call_backfill(dataset: Dataset, day: date, unit: str, zone: str) -> DataFrame:
    warehouse = create_scratch_warehouse(dataset, CALLS)
    calls.backfill_calls(
        warehouse, dataset.responses("call_responses"), day, unit, zone
    )
    return warehouse.calls.read()
