"""Entry points that run each streaming job from a SparkSession and a folder of input tables.

Each function replays the input tables through a stream and returns its final output.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from shopledger.plans.queries import EXTRACTED_AT
from shopledger.plans.summaries import read_summaries
from shopledger.sources.datasets import Dataset
from shopledger.streaming import calls, marketing, orders
from shopledger.streaming.replay import replay_stream


def calls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated call table built by streaming the call responses."""
    return replay_stream(
        Dataset(spark, data_dir), ["call_responses"], calls.stream_calls
    ).calls.read()


def order_sales_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Return the order fact table built by streaming the order lines."""
    dataset = Dataset(spark, data_dir)
    start_stream = partial(orders.stream_order_facts, source=dataset.crm, until=as_of)
    return replay_stream(dataset, ["crm_item_order"], start_stream).order_sales.read()


def order_rollups_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order summaries built by streaming the facts, deduplicating redelivered rows."""
    dataset = Dataset(spark, data_dir)
    return read_summaries(
        replay_stream(dataset, ["stored_order_sales"], orders.stream_order_summaries)
    )


def call_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming call counts per line in one-hour windows with a 15-minute slide."""
    warehouse = replay_stream(
        Dataset(spark, data_dir), ["call_responses"], calls.stream_line_load
    )
    return warehouse.table(calls.LINE_LOAD).read()


def missed_call_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for callers with three or more missed calls within an hour."""
    dataset = Dataset(spark, data_dir)
    warehouse = replay_stream(
        dataset, ["call_responses"], calls.stream_missed_call_alerts
    )
    return warehouse.table(calls.MISSED_CALL_ALERTS).read()


def call_order_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders joined to calls from the same phone number in the preceding hour."""
    dataset = Dataset(spark, data_dir)
    warehouse = replay_stream(
        dataset, ["call_responses", "crm_orders"], calls.stream_call_order_matches
    )
    return warehouse.table(calls.CALL_ORDER_MATCHES).read()
