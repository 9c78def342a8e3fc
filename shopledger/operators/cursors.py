"""Cursors and time ranges for incremental loads.

No separate load state is stored. Each load derives its range from its target table, so a failed
load can simply be rerun. All ranges are inclusive.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.times import (
    DAY_SECONDS,
    ONE_DAY,
    ONE_SECOND,
    months_before,
    timestamp_lit,
    to_epoch,
    utc_timestamp,
    whole_days,
)


@dataclass(frozen=True)
class OrderRules:
    """Thresholds for the order load."""

    history_start: datetime = datetime(2017, 1, 1)
    slice_days: int = 30
    # A lag of exactly this many days triggers a restatement; a longer lag triggers an append.
    restate_lag_days: int = 1
    restate_months: int = 6

    def resume_time(self, cursor: datetime | None) -> datetime:
        return (cursor or self.history_start) + ONE_SECOND

    def action(self, resume_from: datetime, as_of: datetime) -> str | None:
        """Return ``"slice"``, ``"load"`` or ``"restate"`` by decreasing lag, or None if current."""
        lag = whole_days(resume_from, as_of)
        if lag > self.slice_days:
            return "slice"
        if lag > self.restate_lag_days:
            return "load"
        return "restate" if lag == self.restate_lag_days else None

    def poll_end(self, resume_from: datetime, as_of: datetime) -> datetime:
        """Return the end time of a single append poll."""
        is_sliced = self.action(resume_from, as_of) == "slice"
        return resume_from + self.slice_days * ONE_DAY if is_sliced else as_of

    def restate_cutoff(self, as_of: datetime) -> datetime:
        return months_before(as_of, self.restate_months)


@dataclass(frozen=True)
class CallRules:
    """Thresholds for the call load, whose cursor is in epoch seconds."""

    history_start: datetime = datetime(2018, 1, 2)
    slice_seconds: int = 10 * DAY_SECONDS
    # A poll loads only one slice once the lag reaches this threshold (an average month).
    catch_up_seconds: int = 2_629_743

    def resume_second(self, cursor: int | None) -> int:
        return to_epoch(self.history_start) if cursor is None else cursor + 1

    def poll_range(self, cursor: int | None, as_of: datetime) -> tuple[int, int]:
        start = self.resume_second(cursor)
        now = to_epoch(as_of)
        needs_catch_up = now - start >= self.catch_up_seconds
        return start, (start + self.slice_seconds - 1 if needs_catch_up else now)


@dataclass(frozen=True)
class MarketingLoadConfig:
    """Thresholds for the marketing load, which loads each shop through yesterday."""

    history_start: date = date(2017, 3, 1)
    request_days: int = 11

    def resume_date(self, cursor_col: str) -> Column:
        return F.coalesce(F.date_add(cursor_col, 1), F.lit(self.history_start))


def last_value(time_col: str, order_by: str) -> Column:
    """Return the last non-null value of ``time_col``, ordered by ``order_by``.

    Ordering by the time column itself is safe. Ordering by ``id`` follows insertion order, so
    backfilling old dates moves the cursor backwards.
    """
    return F.expr(
        f"max_by({time_col}, {order_by}) FILTER (WHERE {time_col} IS NOT NULL)"
    )


def get_pending_shop_ranges(
    shops: DataFrame,
    costs: DataFrame,
    today: date,
    rules: MarketingLoadConfig = MarketingLoadConfig(),
    order_by: str = "date",
    single_request: bool = False,
) -> DataFrame:
    """Return the dates to load for each lagging shop as ``range_from`` and ``range_to``."""
    cursors = costs.groupBy("shop").agg(last_value("date", order_by).alias("cursor"))
    start = rules.resume_date("cursor")
    end = F.lit(today - ONE_DAY)
    if single_request:
        end = F.least(end, F.date_add(start, rules.request_days - 1))
    return (
        shops.select("shop")
        .distinct()
        .join(cursors, "shop", "left")
        .select("shop", start.alias("range_from"), end.alias("range_to"))
        .filter("range_from <= range_to")
    )


def filter_to_shop_ranges(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter ``days`` to each shop's date range. Expects at most one row per shop and date."""
    return days.join(ranges, "shop").filter("date BETWEEN range_from AND range_to")


def summarize_cursors(
    orders: DataFrame, calls: DataFrame, costs: DataFrame, shops: DataFrame
) -> DataFrame:
    """Return the latest stored, last inserted and resume timestamps for each feed and shop."""
    order_cursor = orders.agg(F.max("created_at").alias("newest")).select(
        F.lit("orders").alias("feed"),
        "newest",
        F.coalesce(
            F.col("newest") + ONE_SECOND, timestamp_lit(OrderRules().resume_time(None))
        ).alias("resume_from"),
    )
    call_cursor = calls.agg(
        F.max("start").alias("newest"), last_value("start", "id").alias("last_inserted")
    ).select(
        F.lit("calls").alias("feed"),
        utc_timestamp("newest").alias("newest"),
        utc_timestamp("last_inserted").alias("last_inserted"),
        utc_timestamp(f"coalesce(newest + 1, {CallRules().resume_second(None)})").alias(
            "resume_from"
        ),
    )
    shop_cursors = (
        costs.unionByName(shops.select("shop"), allowMissingColumns=True)
        .groupBy("shop")
        .agg(
            F.max("date").alias("newest"),
            last_value("date", "id").alias("last_inserted"),
        )
        .select(
            F.lit("marketing").alias("feed"),
            "shop",
            F.col("newest").cast("timestamp_ntz"),
            F.col("last_inserted").cast("timestamp_ntz"),
            MarketingLoadConfig()
            .resume_date("newest")
            .cast("timestamp_ntz")
            .alias("resume_from"),
        )
    )
    return shop_cursors.unionByName(order_cursor, allowMissingColumns=True).unionByName(
        call_cursor, allowMissingColumns=True
    )
