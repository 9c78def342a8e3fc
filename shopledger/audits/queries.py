"""Audit entry points. Each takes a SparkSession and a directory of input tables."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.audits import crm, feeds
from shopledger.operators.call_feed import (
    extract_call_records,
    extract_call_requests,
    decode_calls,
)
from shopledger.operators.cursors import OrderRules
from shopledger.operators.intervals import find_coverage_gaps
from shopledger.operators.marketing_feed import extract_day_records, decode_marketing
from shopledger.operators.order_facts import LEGACY_LINE_STATUSES, order_facts
from shopledger.plans.queries import DAY_AFTER_STOP
from shopledger.session import checkpointed
from shopledger.sources.datasets import Dataset


def crm_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CRM lines and orders that the order job silently drops or loads with missing values."""
    dataset = Dataset(spark, data_dir)
    return crm.find_integrity_violations(
        dataset.crm(), dataset.read("crm_item_order_status")
    )


def shared_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order numbers, including variants a database collation may treat as equal."""
    return crm.find_duplicate_order_numbers(Dataset(spark, data_dir).read("crm_orders"))


def order_sales_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored order facts with current CRM data for the same period."""
    return _compute_fact_drift(Dataset(spark, data_dir)).drop("first_created_at")


def restatement_reach(
    spark: SparkSession, data_dir: str, as_of: datetime = DAY_AFTER_STOP
) -> DataFrame:
    """Report the lookback needed to restate late and changed orders, and the orders it deletes."""
    return crm.summarize_drift_by_lookback(
        _compute_fact_drift(Dataset(spark, data_dir)), as_of
    )


def line_status_cost_gap(
    spark: SparkSession,
    data_dir: str,
    line_statuses: Collection[int] = LEGACY_LINE_STATUSES,
) -> DataFrame:
    """Measure the orders and cost of goods excluded by the legacy table's line-status filter."""
    return crm.measure_line_filter_gap(Dataset(spark, data_dir).crm(), line_statuses)


def call_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the call feed's fields by month to reveal schema drift."""
    return feeds.profile_call_fields(
        Dataset(spark, data_dir).responses("call_responses")
    )


def calls_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate calls per day to identify the days to backfill."""
    dataset = Dataset(spark, data_dir)
    feed_calls = extract_call_records(decode_calls(dataset.responses("call_responses")))
    return feeds.reconcile_calls(dataset.read("stored_calls"), feed_calls)


def call_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges with no successful response from the call service."""
    return find_coverage_gaps(
        extract_call_requests(Dataset(spark, data_dir).responses("call_responses"))
    )


def marketing_gaps(
    spark: SparkSession, data_dir: str, last_day: date = date(2020, 8, 30)
) -> DataFrame:
    """Find date ranges for which a shop has no stored advertising cost."""
    dataset = Dataset(spark, data_dir)
    return feeds.find_cost_gaps(
        dataset.read("stored_cost_per_day"),
        dataset.read("stored_order_source"),
        last_day,
    )


def cost_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each advertising cost, tracking updates and deletes across fetches."""
    responses = Dataset(spark, data_dir).responses("marketing_responses")
    return feeds.build_cost_history(extract_day_records(decode_marketing(responses)))


def _compute_fact_drift(dataset: Dataset) -> DataFrame:
    stored_facts = dataset.read("stored_order_sales")
    config = OrderRules()
    high_watermark = (
        stored_facts.agg(F.max("created_at")).first()[0] or config.history_start
    )
    source_facts = order_facts(dataset.crm(config.resume_time(None), high_watermark))
    return crm.detect_fact_drift(stored_facts, checkpointed(source_facts))
