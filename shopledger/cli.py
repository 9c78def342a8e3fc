"""Run the loads, streams and reports of a retail warehouse.

Secrets are read from environment variables, never from arguments, which are visible to other
users on the host: SHOPLEDGER_CRM_URL, _USER and _PASSWORD for the CRM database, the same three
under SHOPLEDGER_TARGET for the target database, and SHOPLEDGER_TOKEN for the web services.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.audits import queries as audit_queries
from shopledger.functions.times import (
    period_epoch_bounds,
    parse_timestamp,
    to_epoch,
    utc_now,
)
from shopledger.models import queries as model_queries
from shopledger.operators.cursors import CallRules, OrderRules, get_pending_shop_ranges
from shopledger.operators.order_facts import LEGACY_LINE_STATUSES, order_facts
from shopledger.plans import calls, databases, fetching, marketing, orders
from shopledger.plans import queries as job_queries
from shopledger.plans.merges import upsert
from shopledger.plans.quarantine import CALL_FEED, MARKETING_FEED, Feed
from shopledger.plans.summaries import refresh_summaries
from shopledger.plans.warehouse import (
    JOB_INPUTS,
    compute_control_totals,
    export_tables,
    import_stored_tables,
    sync_warehouse,
)
from shopledger.reports import queries as report_queries
from shopledger.session import build_session
from shopledger.sources.database import Database
from shopledger.sources.datasets import Dataset
from shopledger.sources.services import RangeService
from shopledger.sources.warehouse import (
    FACT_LAYOUTS,
    LEGACY_ORDER_SALES,
    SUMMARY_LAYOUTS,
    Warehouse,
)
from shopledger.streaming import calls as call_streams
from shopledger.streaming import queries as stream_queries
from shopledger.streaming.marketing import poll_marketing_service, stream_marketing
from shopledger.streaming.orders import stream_order_facts, stream_order_summaries
from shopledger.streaming.runner import Arrivals

log = logging.getLogger("shopledger")

QUERIES = {
    name: function
    for module in (
        job_queries,
        audit_queries,
        report_queries,
        stream_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "calls": call_streams.stream_calls,
    "marketing": stream_marketing,
    "order-facts": stream_order_facts,
    "order-summaries": stream_order_summaries,
    "line-load": call_streams.stream_line_load,
    "missed-call-alerts": call_streams.stream_missed_call_alerts,
    "call-order-matches": call_streams.stream_call_order_matches,
}

_SECRET_VARIABLES = (
    "SHOPLEDGER_CRM_URL",
    "SHOPLEDGER_CRM_PASSWORD",
    "SHOPLEDGER_TARGET_URL",
    "SHOPLEDGER_TARGET_PASSWORD",
    "SHOPLEDGER_TOKEN",
)

_ARGUMENTS = {
    "--input": {"help": "folder with a <table>.parquet for each input table"},
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--as-of": {
        "type": parse_timestamp,
        "help": "ISO time to load up to, UTC (default: now)",
    },
    "--fetched-since": {
        "type": parse_timestamp,
        "help": "skip responses fetched before this",
    },
    "--jobs": {"nargs": "+", "choices": list(JOB_INPUTS), "default": list(JOB_INPUTS)},
    "--line-statuses": {"nargs": "+", "type": int, "default": LEGACY_LINE_STATUSES},
    "--after": {"required": True, "help": "ISO time after which orders are deleted"},
    "--date": {"required": True, "type": date.fromisoformat},
    "--since": {
        "type": date.fromisoformat,
        "help": "send only the partitions from this date on",
    },
    "--only": {
        "type": date.fromisoformat,
        "help": "fetch this date again, not what is missing",
    },
    "--failed": {
        "action": "store_true",
        "help": "fetch again what never got a good answer",
    },
    "--keep-bad-answers": {
        "action": "store_true",
        "help": "land error pages and do not fail",
    },
    "--unit": {"choices": ["day", "month"], "default": "day"},
    "--zone": {
        "default": "UTC",
        "help": "time zone in which the day or month is reckoned",
    },
    "--shops": {"nargs": "+", "help": "default: all known shops"},
    "--address": {
        "required": True,
        "help": "URL with {date_from}, {date_to}, {shop}, {token}",
    },
    "--every": {"help": "such as '5 minutes' (default: stop once caught up)"},
    "--delay": {
        "type": int,
        "default": 3_600,
        "help": "seconds that a call is given to finish",
    },
    "--table": {"default": "order_sales", "help": "the table in the target database"},
    "--to": {"required": True, "help": "folder to write the stored_* tables into"},
    "--legacy": {
        "action": "store_true",
        "help": "also continue the four-column order table",
    },
    "--output": {
        "help": "new Parquet folder for the result (default: show its first rows)"
    },
    "stream": {"choices": list(STREAMS)},
    "query": {"choices": sorted(QUERIES), "metavar": "NAME", "help": "%(choices)s"},
}


class Run:
    """Sources, sinks and as-of time for a single command run."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.as_of = options.as_of or utc_now()

    @cached_property
    def dataset(self) -> Dataset:
        if self.options.input is None:
            raise ValueError(
                "--input is needed, unless a command reads only the CRM database"
            )
        return Dataset(self.spark, self.options.input, self.options.fetched_since)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.options.warehouse, not self.options.monthly_partitions
        )

    @property
    def arrivals(self) -> Arrivals:
        checkpoint_dir = f"{self.warehouse.root}/progress"
        return Arrivals(
            self.spark, self.dataset.folder, checkpoint_dir, self.options.every
        )

    @property
    def next_call_second(self) -> int:
        return CallRules().resume_second(self.warehouse.calls.newest())

    @property
    def shops(self) -> DataFrame:
        if self.options.shops:
            return self.spark.range(1).select(
                F.explode(F.lit(self.options.shops)).alias("shop")
            )
        return self.warehouse.cost_per_day.read().select("shop").distinct()

    def database(self, role: str) -> Database | None:
        prefix = f"SHOPLEDGER_{role}_"
        if f"{prefix}URL" not in os.environ:
            return None
        keys = [key for key in ("USER", "PASSWORD") if prefix + key in os.environ]
        credentials = {key.lower(): os.environ[prefix + key] for key in keys}
        return Database(self.spark, os.environ[f"{prefix}URL"], credentials)

    @property
    def crm(self) -> orders.CrmSource:
        return (self.database("CRM") or self.dataset).crm

    @property
    def target(self) -> Database:
        if target := self.database("TARGET"):
            return target
        raise ValueError("SHOPLEDGER_TARGET_URL is not set")

    @property
    def service(self) -> RangeService:
        return RangeService(
            self.options.address, os.environ.get("SHOPLEDGER_TOKEN", "")
        )

    def fetch(self, feed: Feed, requests: DataFrame) -> None:
        landing_dir = self.dataset.path(feed.responses)
        keep_bad_responses = self.options.keep_bad_answers
        fetching.land_answers(
            feed, self.service, requests, landing_dir, utc_now(), keep_bad_responses
        )


def adopt(run: Run) -> None:
    """Initialize a warehouse from the input stored_* tables without copying them."""
    run.warehouse.adopt(run.dataset, *FACT_LAYOUTS)
    if run.options.legacy:
        run.warehouse.adopt(run.dataset, LEGACY_ORDER_SALES)


def import_tables(run: Run) -> None:
    """Copy the stored_* tables into the warehouse and show monthly control totals."""
    import_stored_tables(run.warehouse, run.dataset)
    compute_control_totals(run.warehouse).orderBy("target", "month").show(
        1_000, truncate=False
    )


def sync(run: Run) -> None:
    """Incrementally load orders, marketing and calls, and show a load summary for each table."""
    database = run.database("CRM")
    crm = database.crm if database else None
    sync_warehouse(run.warehouse, run.dataset, run.as_of, run.options.jobs, crm).show()


def sync_legacy_orders(run: Run) -> None:
    """Incrementally load the legacy four-column order table."""
    orders.sync_legacy_orders(
        run.warehouse, run.crm, run.as_of, run.options.line_statuses
    )


def catch_up_orders(run: Run) -> None:
    """Load a large backlog of orders in 30-day batches."""
    orders.catch_up_orders(run.warehouse.order_sales, run.crm, run.as_of)
    refresh_summaries(run.warehouse)


def restate_orders(run: Run) -> None:
    """Reload the last six months of orders."""
    orders.restate_orders(run.warehouse.order_sales, run.crm, run.as_of)
    refresh_summaries(run.warehouse)


def purge_orders(run: Run) -> None:
    """Delete the orders after a cutoff."""
    orders.purge_orders(run.warehouse.order_sales, run.options.after)
    refresh_summaries(run.warehouse)


def merge_orders(run: Run) -> None:
    """Upsert the full order history from the CRM, keyed by order number."""
    source_facts = order_facts(run.crm(OrderRules().resume_time(None), run.as_of))
    merged = upsert(run.warehouse.order_sales, source_facts, ["order_number"])
    refresh_summaries(run.warehouse)
    merged.groupBy("outcome").count().show()


def merge_calls(run: Run) -> None:
    """Upsert the latest fetched record for each call."""
    merged = calls.merge_calls(run.warehouse, run.dataset.responses("call_responses"))
    merged.groupBy("outcome").count().show()


def backfill_calls(run: Run) -> None:
    """Reload one calendar day or month of calls from the landed responses."""
    responses = run.dataset.responses("call_responses")
    options = run.options
    calls.backfill_calls(
        run.warehouse, responses, options.date, options.unit, options.zone
    )


def backfill_marketing(run: Run) -> None:
    """Reload one date of costs and attribution from the landed responses."""
    responses = run.dataset.responses("marketing_responses")
    marketing.backfill_marketing(
        run.warehouse, responses, run.options.date, run.options.shops
    )


def fetch_calls(run: Run) -> None:
    """Fetch calls missing from the warehouse and land the responses in the input directory."""
    options = run.options
    if options.failed:
        ranges = fetching.find_call_retry_ranges(
            run.dataset.responses("call_responses")
        )
    elif options.only:
        bounds = period_epoch_bounds(options.only, options.unit, options.zone)
        ranges = fetching.build_epoch_range(run.spark, *bounds)
    else:
        ranges = fetching.build_epoch_range(
            run.spark, run.next_call_second, to_epoch(run.as_of)
        )
    run.fetch(CALL_FEED, fetching.build_call_requests(ranges))


def fetch_marketing(run: Run) -> None:
    """Fetch each shop's missing marketing days and land the responses in the input directory."""
    options, shops = run.options, run.shops
    if options.failed:
        ranges = fetching.find_marketing_retry_ranges(
            run.dataset.responses("marketing_responses")
        )
        ranges = ranges.join(shops, "shop", "left_semi") if options.shops else ranges
    elif options.only:
        day = F.lit(options.only)
        ranges = shops.withColumns({"range_from": day, "range_to": day})
    else:
        ranges = get_pending_shop_ranges(
            shops, run.warehouse.cost_per_day.read(), run.as_of.date()
        )
    run.fetch(MARKETING_FEED, fetching.build_marketing_requests(ranges))


def poll_calls(run: Run) -> None:
    """Poll the call service, land its responses and update the call table."""
    start_query = call_streams.poll_call_service
    start_query(
        run.warehouse, run.arrivals, run.service, run.options.delay
    ).awaitTermination()


def poll_marketing(run: Run) -> None:
    """Poll the marketing service, land its responses and update costs and attribution."""
    poll_marketing_service(
        run.warehouse, run.arrivals, run.service, run.shops
    ).awaitTermination()


def stream(run: Run) -> None:
    """Run a streaming query that updates a table as files arrive in the input directory."""
    start_query = STREAMS[run.options.stream]
    if start_query is stream_order_facts:
        start_query = partial(start_query, source=run.crm)
    start_query(run.warehouse, run.arrivals).awaitTermination()


def publish(run: Run) -> None:
    """Replicate the fact tables and summaries to the target database."""
    layouts = [*FACT_LAYOUTS, *SUMMARY_LAYOUTS.values()]
    databases.publish_tables(run.warehouse, run.target, layouts, run.options.since)


def sync_database_orders(run: Run) -> None:
    """Sync order facts directly to the target database, bypassing the warehouse."""
    databases.sync_orders_to_database(run.target, run.crm, run.as_of, run.options.table)


def sync_database_legacy_orders(run: Run) -> None:
    """Sync orders to a legacy four-column table in the target database."""
    databases.sync_orders_to_database(
        run.target,
        run.crm,
        run.as_of,
        run.options.table,
        columns=LEGACY_ORDER_SALES.columns,
        line_statuses=run.options.line_statuses,
    )


def sync_database_calls(run: Run) -> None:
    """Load landed calls into the target database, using the warehouse only for quarantine."""
    responses = run.dataset.responses("call_responses")
    databases.sync_calls_to_database(run.target, run.warehouse, responses, run.as_of)


def sync_database_marketing(run: Run) -> None:
    """Load landed costs and attribution into the target database.

    The warehouse is used only for quarantine.
    """
    responses = run.dataset.responses("marketing_responses")
    databases.sync_marketing_to_database(
        run.target, run.warehouse, responses, run.as_of.date()
    )


def export(run: Run) -> None:
    """Export the fact tables to a plain Parquet directory that reports can use as input."""
    export_tables(run.warehouse, Dataset(run.spark, run.options.to))


def rebuild_summaries(run: Run) -> None:
    """Recompute the day, month and year summaries from all order facts."""
    refresh_summaries(run.warehouse, rebuild=True)


def compact(run: Run) -> None:
    """Compact the small files produced by frequent loads."""
    for table in run.warehouse.tables():
        table.compact()


def list_superseded(run: Run) -> None:
    """Print the directories no longer referenced by any table. Nothing is deleted."""
    for table in run.warehouse.tables():
        for path in table.superseded():
            print(path)


def query(run: Run) -> None:
    """Run a report, audit or model, or dry-run a job against a temporary warehouse."""
    result = QUERIES[run.options.query](run.spark, run.dataset.folder)
    if run.options.output:
        result.write.parquet(run.options.output)
    else:
        result.show()


_FETCH_OPTIONS = (
    "--input --warehouse --address --as-of --only --failed --keep-bad-answers"
)

# Maps each command to the arguments it accepts.
COMMANDS: dict[Callable[[Run], None], str] = {
    adopt: "--input --warehouse --legacy",
    import_tables: "--input --warehouse",
    sync: "--input --warehouse --as-of --jobs --fetched-since",
    sync_legacy_orders: "--input --warehouse --as-of --line-statuses",
    catch_up_orders: "--input --warehouse --as-of",
    restate_orders: "--input --warehouse --as-of",
    purge_orders: "--warehouse --after",
    merge_orders: "--input --warehouse --as-of",
    merge_calls: "--input --warehouse --fetched-since",
    backfill_calls: "--input --warehouse --date --unit --zone",
    backfill_marketing: "--input --warehouse --date --shops",
    fetch_calls: f"{_FETCH_OPTIONS} --unit --zone",
    fetch_marketing: f"{_FETCH_OPTIONS} --shops",
    poll_calls: "--input --warehouse --address --every --delay",
    poll_marketing: "--input --warehouse --address --every --shops",
    stream: "stream --input --warehouse --every",
    publish: "--warehouse --since",
    sync_database_orders: "--input --as-of --table",
    sync_database_legacy_orders: "--input --as-of --table --line-statuses",
    sync_database_calls: "--input --warehouse --as-of --fetched-since",
    sync_database_marketing: "--input --warehouse --as-of --fetched-since",
    export: "--warehouse --to",
    rebuild_summaries: "--warehouse",
    compact: "--warehouse",
    list_superseded: "--warehouse",
    query: "query --input --output",
}


class _RedactingFormatter(logging.Formatter):
    """Log formatter that redacts credentials, which often appear in database error messages."""

    def format(self, record: logging.LogRecord) -> str:
        text = super().format(record)
        secrets = filter(None, map(os.environ.get, _SECRET_VARIABLES))
        for secret in sorted(secrets, key=len, reverse=True):
            text = text.replace(secret, "***")
        return text


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command, as_of=None, fetched_since=None)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        if "--warehouse" in arguments:
            subparser.add_argument(
                "--monthly-partitions",
                action="store_true",
                help="partition new tables by month",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 on success, 1 on failure."""
    options = build_parser().parse_args(argv)
    handler = logging.StreamHandler()
    handler.setFormatter(_RedactingFormatter("%(asctime)s %(levelname)s %(message)s"))
    log.addHandler(handler)
    log.setLevel(logging.INFO)
    try:
        options.command(
            Run(SparkSession.getActiveSession() or build_session(), options)
        )
    except Exception:
        log.exception("%s failed", options.command.__name__)
        return 1
    finally:
        log.removeHandler(handler)
    return 0
