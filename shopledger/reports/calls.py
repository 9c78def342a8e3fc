"""Call centre reports over stored calls, where the serial ``id`` orders duplicates of a call.

Autodiallers and busy lines can heavily skew the data. Before any window function, calls are
aggregated per second and bucketed by time, which bounds window partition size even for hot keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.phones import is_customer, counterparty_phone, normalize_phone
from shopledger.functions.times import (
    DAY_SECONDS,
    epoch_seconds,
    month_of,
    utc_date,
    utc_timestamp,
)
from shopledger.operators.call_feed import deduplicate_calls
from shopledger.operators.intervals import with_overlapping_buckets
from shopledger.operators.ranking import with_position_in_group
from shopledger.session import checkpointed

_WAIT_SECONDS_EXPR = "IF(answered, greatest(answer - start, 0), NULL)"


def compute_line_service_metrics(stored_calls: DataFrame) -> DataFrame:
    """Compute incoming call volume, answered calls, wait time and talk time by line and day."""
    return (
        _get_incoming_calls(stored_calls, "line_number", "call_duration")
        .groupBy("line_number", utc_date("start").alias("day"))
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(answered) AS answered"),
            F.expr(f"count_if({_WAIT_SECONDS_EXPR} <= 20) AS answered_in_20s"),
            F.expr(f"avg({_WAIT_SECONDS_EXPR}) AS mean_wait"),
            F.expr(
                "coalesce(sum(call_duration) FILTER (WHERE answered), 0) AS talk_seconds"
            ),
        )
    )


def estimate_wait_quantiles(
    stored_calls: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate p50 and p95 wait time by weekday and hour, with rank error within ``1 / accuracy``."""
    started_at = utc_timestamp("start")
    quantiles = F.percentile_approx(F.expr(_WAIT_SECONDS_EXPR), [0.5, 0.95], accuracy)
    return (
        _get_incoming_calls(stored_calls)
        .filter("answered")
        .groupBy(
            (F.weekday(started_at) + 1).alias("weekday"),
            F.hour(started_at).alias("hour"),
        )
        .agg(F.count("*").alias("calls"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p95")
    )


def compute_agent_workload(stored_calls: DataFrame) -> DataFrame:
    """Compute each agent's monthly calls and talk time, ranked by talk time; ties share a rank."""
    agent_stats = checkpointed(
        _prepare_calls(stored_calls, "person", "call_duration")
        .filter("person IS NOT NULL")
        .selectExpr("*", "IF(answered, call_duration, NULL) AS talk")
        .groupBy("person", month_of(utc_date("start")))
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(call_type = 'in') AS incoming"),
            F.expr("count_if(call_type = 'out') AS outgoing"),
            F.expr("count_if(answered) AS answered"),
            F.expr("coalesce(sum(talk), 0) AS talk_seconds"),
            # Spark's exact median buffers one counter per distinct duration, not every call.
            F.expr("median(talk) AS median_talk"),
        )
    )
    tie_counts = agent_stats.groupBy("month", "talk_seconds").agg(
        F.count("*").alias("tied")
    )
    ranks = with_position_in_group(
        tie_counts, ["month"], [F.desc("talk_seconds")], weight="tied"
    )
    return agent_stats.join(ranks, ["month", "talk_seconds"]).selectExpr(
        *agent_stats.columns, "place AS talk_rank"
    )


def compute_callback_delays(
    stored_calls: DataFrame, within_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Compute seconds from each missed incoming call to the next callback and next answered call."""
    calls = checkpointed(
        _prepare_calls(stored_calls)
        .select(
            "id", counterparty_phone().alias("phone"), "start", "call_type", "answered"
        )
        .filter("phone IS NOT NULL")
        .selectExpr("*", "call_type = 'in' AND NOT answered AS missed")
    )
    events_by_second = calls.groupBy("phone", "start").agg(
        F.expr("bool_or(missed) AS missed"),
        F.expr("min(start) FILTER (WHERE call_type = 'out') AS callback"),
        F.expr("min(start) FILTER (WHERE answered) AS contact"),
    )
    lookahead_window = (
        Window.partitionBy("phone", "bucket")
        .orderBy(F.desc("start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    delay_columns = {}
    for event in ("callback", "contact"):
        delay = F.min(event).over(lookahead_window) - F.col("start")
        delay_columns[f"{event}_seconds"] = F.when(delay <= within_seconds, delay)
    missed_call_delays = (
        with_overlapping_buckets(events_by_second, "start", within_seconds)
        .withColumns(delay_columns)
        .filter("own AND missed")
        .select("phone", "start", *delay_columns)
    )
    return (
        calls.filter("missed")
        .join(missed_call_delays, ["phone", "start"])
        .selectExpr("id AS call_id", "phone", "start", *delay_columns)
    )


def compute_peak_concurrency(stored_calls: DataFrame) -> DataFrame:
    """Compute peak concurrent calls, the time of the first peak and busy time by line and day."""
    first_day = f"floor(start / {DAY_SECONDS})"
    last_day = f"floor((finish - 1) / {DAY_SECONDS})"
    deltas = (
        deduplicate_calls(stored_calls, "line_number", "finish")
        .filter("line_number IS NOT NULL AND finish > start")
        .selectExpr("*", f"explode(sequence({first_day}, {last_day})) AS day")
        .selectExpr(
            "line_number",
            "day",
            f"""stack(2, greatest(start, day * {DAY_SECONDS}), 1,
                      least(finish, (day + 1) * {DAY_SECONDS}), -1) AS (second, change)""",
        )
        .groupBy("line_number", "day", "second")
        .agg(F.sum("change").alias("change"))
    )
    line_day_window = Window.partitionBy("line_number", "day").orderBy("second")
    concurrency = deltas.withColumns(
        {
            "level": F.sum("change").over(line_day_window),
            "until": F.lead("second").over(line_day_window),
        }
    )
    return (
        concurrency.groupBy("line_number", "day")
        .agg(
            F.expr("max(level) AS peak_calls"),
            F.expr("max_by(second, struct(level, -second)) AS peak_at"),
            F.expr("sum(until - second) FILTER (WHERE level > 0) AS busy_seconds"),
        )
        .withColumn("day", utc_date(f"day * {DAY_SECONDS}"))
    )


def sessionize_calls(stored_calls: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Sessionize incoming calls by caller and find each session's first answered attempt.

    A gap longer than ``gap_seconds`` starts a new session. Calls in the same time slot of that
    length always share a session, so slots are pre-aggregated and then merged into sessions.
    """
    slot_key = ["phone", "slot"]
    calls = checkpointed(
        _get_incoming_calls(stored_calls)
        .select(
            "id", normalize_phone("from_number").alias("phone"), "start", "answered"
        )
        .filter("phone IS NOT NULL")
        .selectExpr("*", f"floor(start / {gap_seconds}) AS slot")
    )
    first_answers = checkpointed(
        calls.filter("answered")
        .groupBy(*slot_key)
        .agg(F.expr("min(struct(start, id)) AS first_answer"))
    )
    slot_stats = (
        calls.join(first_answers, slot_key, "left")
        .groupBy(*slot_key)
        .agg(
            F.expr("min(start) AS first_start"),
            F.expr("max(start) AS last_start"),
            F.expr("count(*) AS attempts"),
            F.expr("count_if(answered) AS answered"),
            F.expr("count_if(struct(start, id) <= first_answer) AS until_answer"),
        )
    )
    caller_window = Window.partitionBy("phone").orderBy("slot")
    idle_seconds = F.col("first_start") - F.lag("last_start").over(caller_window)
    return (
        slot_stats.withColumn("after_pause", idle_seconds > gap_seconds)
        .withColumn("session", F.count_if("after_pause").over(caller_window))
        .withColumn(
            "earlier", F.sum("attempts").over(caller_window) - F.col("attempts")
        )
        .groupBy("phone", "session")
        .agg(
            F.expr("min(first_start) AS first_start"),
            F.expr("max(last_start) AS last_start"),
            F.expr("sum(attempts) AS attempts"),
            F.expr("sum(answered) AS answered"),
            F.expr(
                """min(earlier + until_answer) FILTER (WHERE answered > 0) - min(earlier)
                   AS first_answered_attempt"""
            ),
        )
        .drop("session")
    )


def match_calls_before_orders(
    facts: DataFrame, stored_calls: DataFrame, within_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Count recent answered incoming calls before each customer order and attach the latest one."""
    orders = (
        facts.filter(is_customer())
        .select("order_number", "created_at", "phone_key")
        .distinct()
    )
    orders = orders.withColumn("second", epoch_seconds("created_at"))
    calls = (
        _get_incoming_calls(stored_calls, "line_number", "person")
        .filter("answered")
        .select(
            normalize_phone("from_number").alias("phone_key"),
            F.col("start").alias("second"),
            F.struct("start", "id", "line_number", "person").alias("talk"),
        )
        .filter("phone_key IS NOT NULL")
    )
    events_by_second = (
        calls.unionByName(
            orders.select("phone_key", "second"), allowMissingColumns=True
        )
        .groupBy("phone_key", "second")
        .agg(F.count("talk").alias("calls"), F.max("talk").alias("talk"))
    )
    # Subtracting two cumulative sums takes linear time; a sliding frame would be quadratic.
    cumulative_window = Window.partitionBy("phone_key", "bucket").orderBy("second")
    expired_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, -within_seconds - 1
    )
    recent_call_count = F.sum("calls").over(cumulative_window) - F.zeroifnull(
        F.sum("calls").over(expired_window)
    )
    recent_call_stats = (
        with_overlapping_buckets(events_by_second, "second", -within_seconds)
        .withColumns(
            {
                "call_count": recent_call_count,
                "latest": F.max("talk").over(cumulative_window),
            }
        )
        .filter("own AND call_count > 0")
    )
    return orders.join(recent_call_stats, ["phone_key", "second"], "left").selectExpr(
        "order_number",
        "created_at",
        "phone_key",
        "coalesce(call_count, 0) AS call_count",
        "latest.id AS call_id",
        "latest.line_number",
        "latest.person",
        "second - latest.start AS lead_seconds",
    )


def find_frequent_callers(stored_calls: DataFrame, share_threshold: float) -> DataFrame:
    """Return the phones that account for more than ``share_threshold`` of incoming call rows.

    A frequent-items sketch with ``2 / share_threshold`` counters finds candidates with no false
    negatives. A second pass counts only those, so the long tail of callers is never shuffled.
    """
    phones = stored_calls.filter("call_type = 'in'").select(
        normalize_phone("from_number").alias("phone")
    )
    phones = phones.dropna()
    candidates = phones.freqItems(["phone"], share_threshold / 2).first()[0]
    is_candidate = F.expr(f"phone IN ({', '.join(map(repr, candidates)) or 'NULL'})")
    counts = checkpointed(
        phones.groupBy(F.when(is_candidate, F.col("phone")).alias("phone")).agg(
            F.count("*").alias("estimated_calls")
        )
    )
    total_calls = counts.agg(F.sum("estimated_calls")).first()[0] or 0
    return counts.filter(
        F.isnotnull("phone")
        & (F.col("estimated_calls") > share_threshold * total_calls)
    )


def _prepare_calls(stored_calls: DataFrame, *columns: str) -> DataFrame:
    calls = deduplicate_calls(stored_calls, "call_type", "answer", *columns)
    return calls.selectExpr("*", "(answer > 0) IS TRUE AS answered")


def _get_incoming_calls(stored_calls: DataFrame, *columns: str) -> DataFrame:
    return _prepare_calls(stored_calls, *columns).filter("call_type = 'in'")
