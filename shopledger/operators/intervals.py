"""Interval operations on epoch seconds, using bucketing and running totals to avoid range joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.times import HOUR_SECONDS
from shopledger.operators.ranking import compute_running_totals


def with_overlapping_buckets(
    df: DataFrame, time_col: str, lookahead_seconds: int
) -> DataFrame:
    """Assign rows to overlapping time buckets for a bounded lookahead or lookback.

    A negative ``lookahead_seconds`` means a lookback. Each row appears twice: in its ``own``
    bucket and in the adjacent bucket whose rows may need it. A window partitioned by ``bucket``
    then gives exact results for the ``own`` rows while spreading a hot key over many tasks.
    """
    bucket = f"floor({time_col} / {abs(lookahead_seconds)})"
    adjacent = f"{bucket} {'-' if lookahead_seconds > 0 else '+'} 1"
    return df.selectExpr(
        "*", f"stack(2, {bucket}, true, {adjacent}, false) AS (bucket, own)"
    )


def get_covered_intervals(requests: DataFrame, start: int, end: int) -> DataFrame:
    """Merge the requested intervals in ``[start, end]`` into disjoint ``spans`` per ``hour``."""
    hourly_intervals = (
        requests.selectExpr(
            f"greatest(date_from, {start}) AS lo", f"least(date_to, {end}) AS hi"
        )
        .filter("lo <= hi")
        .selectExpr(
            "*",
            f"explode(sequence(floor(lo / {HOUR_SECONDS}), floor(hi / {HOUR_SECONDS}))) hour",
        )
        # Keep at most one interval per start second to bound the windows and arrays below.
        .groupBy("hour", F.expr(f"greatest(lo, hour * {HOUR_SECONDS}) AS lo"))
        .agg(F.expr(f"max(least(hi, (hour + 1) * {HOUR_SECONDS} - 1)) AS hi"))
    )
    hour_window = Window.partitionBy("hour").orderBy("lo")
    prev_max_end = F.max("hi").over(
        hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hourly_intervals.withColumn("after_gap", F.col("lo") > prev_max_end + 1)
        .withColumn("span", F.count_if("after_gap").over(hour_window))
        .groupBy("hour", "span")
        .agg(F.expr("struct(min(lo) AS lo, max(hi) AS hi) AS bounds"))
        .groupBy("hour")
        .agg(F.collect_list("bounds").alias("spans"))
    )


def with_coverage(df: DataFrame, time_col: str, intervals: DataFrame) -> DataFrame:
    """Add a ``covered`` flag: whether ``time_col`` lies in a ``get_covered_intervals`` interval."""
    hourly = df.withColumn("hour", F.expr(f"floor({time_col} / {HOUR_SECONDS})"))
    return hourly.join(intervals, "hour", "left").selectExpr(
        *df.columns,
        f"exists(spans, s -> {time_col} >= s.lo AND {time_col} <= s.hi) IS TRUE AS covered",
    )


def find_coverage_gaps(requests: DataFrame) -> DataFrame:
    """Find the intervals within the overall requested range that no successful request covers.

    Uses a sweep line with running counts of request starts and ends. The count of successful
    starts is constant within a gap, so it serves as the key that pairs the gap's boundaries. The
    failed requests overlapping a gap are those started by its end minus those ended by its start.
    """
    counters = {
        "good_opened": "succeeded AND opens",
        "good_closed": "succeeded AND NOT opens",
        "bad_opened": "NOT succeeded AND opens",
        "bad_closed": "NOT succeeded AND NOT opens",
    }
    event_counts = (
        requests.selectExpr(
            "succeeded",
            "stack(2, date_from, true, date_to + 1, false) AS (second, opens)",
        )
        .groupBy("second")
        .agg(
            *(
                F.expr(f"count_if({cond}) AS {name}_now")
                for name, cond in counters.items()
            )
        )
    )
    sum_exprs = {"step": "1", **{name: f"{name}_now" for name in counters}}
    running, totals = compute_running_totals(event_counts, ["second"], sum_exprs)
    gap_starts = running.filter(
        f"good_opened = good_closed AND step < {totals['step']}"
    ).selectExpr("good_opened AS gap", "second AS gap_from", "bad_closed")
    gap_ends = running.filter(
        "good_opened - good_opened_now = good_closed - good_closed_now AND step > 1"
    ).selectExpr(
        "good_opened - good_opened_now AS gap",
        "second - 1 AS gap_to",
        "bad_opened - bad_opened_now AS bad_opened",
    )
    return (
        gap_starts.unionByName(gap_ends, allowMissingColumns=True)
        .groupBy("gap")
        .agg(
            F.expr("min(gap_from) AS gap_from"),
            F.expr("max(gap_to) AS gap_to"),
            F.expr("max(gap_to) - min(gap_from) + 1 AS missing_seconds"),
            F.expr("max(bad_opened) - min(bad_closed) AS failed_requests"),
        )
        .drop("gap")
    )
