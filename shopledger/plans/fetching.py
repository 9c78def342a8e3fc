"""Jobs that fetch missing ranges from the two web services and land the raw responses."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.functions.times import timestamp_lit
from shopledger.operators.call_feed import extract_call_requests
from shopledger.operators.cursors import CallRules, MarketingLoadConfig
from shopledger.operators.intervals import find_coverage_gaps
from shopledger.operators.marketing_feed import decode_marketing, with_entry_counts
from shopledger.plans.quarantine import Feed
from shopledger.session import written
from shopledger.sources.datasets import repartition_responses
from shopledger.sources.files import HadoopFolder
from shopledger.sources.services import FetchError, RangeService

_SUCCESS_STATUSES = ("ok", "empty")


@dataclass(frozen=True)
class LandingResult:
    """Landed ``responses``, their ``decoded`` elements, and error counts."""

    responses: DataFrame
    decoded: DataFrame
    # Failed request counts by verdict, and the total number of rows to quarantine.
    failures: dict[str, int]
    rejects: int

    @property
    def failed(self) -> DataFrame:
        failed_df = self.decoded.filter(f"verdict NOT IN {_SUCCESS_STATUSES}")
        return failed_df.select(*self.responses.drop("body").columns, "verdict")


def build_epoch_range(
    spark: SparkSession, start_epoch: int, end_epoch: int
) -> DataFrame:
    """Build a single-row, inclusive range of epoch seconds for ``build_call_requests``."""
    return spark.range(1).selectExpr(
        f"{start_epoch}L AS range_from", f"{end_epoch}L AS range_to"
    )


def build_call_requests(
    ranges_df: DataFrame, rules: CallRules = CallRules()
) -> DataFrame:
    """Split each inclusive range of epoch seconds into consecutive requests."""
    slice_seconds = rules.slice_seconds
    starts_sql = f"IF(range_from <= range_to, sequence(range_from, range_to, {slice_seconds}), NULL)"
    return ranges_df.selectExpr(
        "range_to", f"explode({starts_sql}) AS date_from"
    ).selectExpr(
        "date_from", f"least(date_from + {slice_seconds - 1}, range_to) AS date_to"
    )


def build_marketing_requests(
    ranges_df: DataFrame, rules: MarketingLoadConfig = MarketingLoadConfig()
) -> DataFrame:
    """Split each shop's date range from ``get_pending_shop_ranges`` into consecutive requests."""
    starts_sql = f"sequence(range_from, range_to, INTERVAL {rules.request_days} DAYS)"
    return ranges_df.selectExpr(
        "shop", "range_to", f"explode({starts_sql}) AS date_from"
    ).selectExpr(
        "shop",
        "date_from",
        f"least(date_from + {rules.request_days - 1}, range_to) AS date_to",
    )


def find_call_retry_ranges(responses_df: DataFrame) -> DataFrame:
    """Return the ranges of epoch seconds to retry because no successful request covers them."""
    gaps_df = find_coverage_gaps(extract_call_requests(responses_df))
    return gaps_df.selectExpr("gap_from AS range_from", "gap_to AS range_to")


def find_marketing_retry_ranges(responses_df: DataFrame) -> DataFrame:
    """Return each shop's contiguous date ranges to retry because all requests for them failed.

    A request only counts for dates that had already ended when it was sent.
    """
    requested_dates_df = (
        decode_marketing(responses_df)
        .filter("coalesce(position, 0) = 0")
        .withColumn("date_to", F.least("date_to", F.date_sub("fetched_at", 1)))
        .filter("date_from <= date_to")
        .selectExpr("shop", "verdict", "explode(sequence(date_from, date_to)) AS date")
    )
    row_number = F.row_number().over(Window.partitionBy("shop").orderBy("date"))
    return (
        requested_dates_df.groupBy("shop", "date")
        .agg(F.expr("bool_or(verdict IN ('ok', 'empty')) AS answered"))
        .filter("NOT answered")
        .withColumn("run", F.date_sub("date", row_number))
        .groupBy("shop", "run")
        .agg(F.min("date").alias("range_from"), F.max("date").alias("range_to"))
        .drop("run")
    )


def land_answers(
    feed: Feed,
    service: RangeService,
    requests: DataFrame,
    folder: str,
    fetched_at: datetime,
    keep_bad_answers: bool = False,
) -> LandingResult:
    """Send ``requests``, decode the responses once and append them raw to a plain Parquet folder.

    Incremental loads resume past gaps, so nothing lands unless every request succeeds. With
    ``keep_bad_answers``, error pages, rejected requests and missing responses also land, to be
    quarantined and retried. The folder does not support concurrent writers.
    """
    spark = requests.sparkSession
    responses_df = written(
        service.fetch(requests, tolerant=keep_bad_answers).select(
            (
                F.monotonically_increasing_id()
                + _get_max_response_id(spark, folder)
                + 1
            ).alias("response_id"),
            *requests.columns,
            timestamp_lit(fetched_at).alias("fetched_at"),
            "body",
        )
    )
    # Repartition because the service's concurrency limit applies to fetching, not decoding.
    decoded_df = written(feed.decode(repartition_responses(responses_df)))
    verdict_stats = decoded_df.groupBy("verdict").agg(
        F.count_if(~F.col("usable")), F.max("response_id")
    )
    verdict_stats = verdict_stats.collect()
    failure_counts = {
        verdict: count
        for verdict, count, _ in verdict_stats
        if verdict not in _SUCCESS_STATUSES
    }
    if failure_counts and not keep_bad_answers:
        raise FetchError(f"the {feed.name} service gave bad answers: {failure_counts}")
    if verdict_stats:
        _get_landing_log_folder(spark, folder).create(
            f"{max(max_id for *_, max_id in verdict_stats):020d}.id", ""
        )
        responses_df.write.mode("append").parquet(folder)
    reject_count = sum(
        count for verdict, count, _ in verdict_stats if verdict != "empty"
    )
    return LandingResult(responses_df, decoded_df, failure_counts, reject_count)


def summarize_call_landing(landing: LandingResult) -> DataFrame:
    """Return the record count, start time range and total talk time for each call request."""
    return landing.decoded.groupBy("date_from", "date_to").agg(
        F.expr("count_if(usable) AS record_count"),
        F.expr("min(start) AS first_start"),
        F.expr("max(start) AS last_start"),
        F.expr("coalesce(sum(call_duration) FILTER (WHERE usable), 0) AS talk_seconds"),
    )


def summarize_marketing_landing(landing: LandingResult) -> DataFrame:
    """Count the day records, cost entries and attribution entries for each marketing request."""
    return (
        with_entry_counts(landing.decoded)
        .groupBy("shop", "date_from", "date_to")
        .agg(
            F.expr("count_if(usable) AS day_count"),
            F.expr("sum(IF(usable, cost_entries, 0)) AS cost_entries"),
            F.expr("sum(IF(usable, order_entries, 0)) AS order_entries"),
        )
    )


def _get_landing_log_folder(spark: SparkSession, folder: str) -> HadoopFolder:
    """Return the folder where each landing logs its max ID before writing. Readers ignore it."""
    return HadoopFolder(spark, f"{folder}/_landings")


def _get_max_response_id(spark: SparkSession, folder: str) -> int:
    """Return the max response ID, scanning the Parquet files only if the landing log is empty."""
    if marker_name := _get_landing_log_folder(spark, folder).last_name("*.id"):
        return int(marker_name.removesuffix(".id"))
    if HadoopFolder(spark, folder).last_name("*.parquet"):
        return spark.read.parquet(folder).agg(F.max("response_id")).first()[0] or 0
    return 0
