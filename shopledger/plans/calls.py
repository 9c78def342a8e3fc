"""Jobs that load, backfill and repair the call table."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.times import (
    period_epoch_bounds,
    from_epoch,
    timestamp_lit,
    to_epoch,
)
from shopledger.operators.call_feed import (
    CALL_KEY,
    extract_call_records,
    decode_calls,
    get_latest_call_records,
)
from shopledger.operators.cursors import CallRules, last_value
from shopledger.operators.intervals import get_covered_intervals, with_coverage
from shopledger.operators.keys import join_null_safe, get_latest_per_key
from shopledger.plans.merges import upsert, with_insertion_order
from shopledger.plans.quarantine import CALL_FEED, screened
from shopledger.session import checkpointed, written
from shopledger.sources.warehouse import Warehouse


def ingest_calls(warehouse: Warehouse, responses_df: DataFrame) -> None:
    """Overwrite the call table with all call records in ``responses_df``, including duplicates."""
    with screened(warehouse, CALL_FEED, responses_df) as decoded_df:
        warehouse.calls.overwrite(extract_call_records(decoded_df))


def sync_calls(
    warehouse: Warehouse,
    responses_df: DataFrame,
    as_of: datetime,
    rules: CallRules = CallRules(),
    lookback: timedelta = timedelta(0),
) -> None:
    """Incrementally append deduplicated records after the latest stored call, up to ``as_of``.

    ``lookback`` extends the range back from the resume time to pick up late-arriving records.
    """
    table = warehouse.calls
    start_epoch = rules.resume_second(table.newest()) - int(lookback.total_seconds())
    overlap_partitions = (
        table.partitions_between(from_epoch(start_epoch), as_of) if lookback else []
    )
    load_filter = f"start BETWEEN {start_epoch} AND {to_epoch(as_of)}"
    with screened(warehouse, CALL_FEED, responses_df, load_filter) as decoded_df:
        table.append_new(
            extract_call_records(decoded_df).distinct(), table.read(overlap_partitions)
        )


def backfill_calls(
    warehouse: Warehouse,
    responses_df: DataFrame,
    day: date,
    unit: str = "day",
    zone: str = "UTC",
) -> None:
    """Reload the calendar ``"day"`` or ``"month"`` containing ``day``, in time zone ``zone``.

    Only intervals covered by a successful request are replaced, so a service outage cannot
    cause stored calls to be deleted.
    """
    table = warehouse.calls
    start_epoch, end_epoch = period_epoch_bounds(day, unit, zone)
    partitions = table.partitions_between(
        from_epoch(start_epoch), from_epoch(end_epoch)
    )
    # The first element marks its response as successful, so keep it regardless of start time.
    load_filter = f"position = 0 OR start BETWEEN {start_epoch} AND {end_epoch}"
    with screened(warehouse, CALL_FEED, responses_df, load_filter) as decoded_df:
        successful_df = decoded_df.filter("verdict = 'empty' OR position = 0")
        # Materialize the intervals so Spark knows their size and can join without shuffling calls.
        intervals_df = written(
            get_covered_intervals(successful_df, start_epoch, end_epoch)
        )
        records_df = extract_call_records(decoded_df).distinct()
        updates_df = with_coverage(records_df, "start", intervals_df).filter("covered")
        retained_df = with_coverage(
            table.read(partitions, ids=True), "start", intervals_df
        ).filter("NOT covered")
        table.replace(
            partitions, retained_df.unionByName(updates_df, allowMissingColumns=True)
        )


def merge_calls(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Upsert the latest record of each fetched call, regardless of its age.

    Other stored calls are deduplicated by keeping the last inserted row, leaving one row per
    call. Returns the updated table with each row's outcome, as ``upsert`` does.
    """
    table = warehouse.calls
    key_counts_df = table.read().groupBy(*CALL_KEY).count()
    duplicate_keys_df = checkpointed(key_counts_df.filter("count > 1").drop("count"))
    if partitions := table.partitions_of(duplicate_keys_df):
        stored_df = with_insertion_order(table.read(partitions, ids=True))
        duplicates_df = join_null_safe(
            stored_df, duplicate_keys_df, CALL_KEY, "left_semi"
        )
        table.replace_keys(
            duplicate_keys_df,
            get_latest_per_key(duplicates_df, CALL_KEY, ["inserted"]),
            partitions,
        )
    with screened(warehouse, CALL_FEED, responses_df) as decoded_df:
        return upsert(warehouse.calls, get_latest_call_records(decoded_df), CALL_KEY)


def preview_call_polls(
    stored_calls_df: DataFrame,
    responses_df: DataFrame,
    *poll_times: datetime,
    order_by: str = "start",
    rules: CallRules = CallRules(),
) -> DataFrame:
    """Return the distinct records a single poll would load at each poll time (``as_of``)."""
    cursor = stored_calls_df.agg(last_value("start", order_by)).first()[0]
    poll_time_exprs = [
        F.when(
            F.col("start").between(*rules.poll_range(cursor, as_of)),
            timestamp_lit(as_of),
        )
        for as_of in poll_times
    ]
    as_of_col = F.explode(F.array_compact(F.array(*poll_time_exprs))).alias("as_of")
    return (
        extract_call_records(decode_calls(responses_df))
        .select(as_of_col, "*")
        .distinct()
    )
