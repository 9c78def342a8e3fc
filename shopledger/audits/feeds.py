"""Audits of the call and marketing feeds and the tables loaded from them."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.documents import with_field_kinds
from shopledger.functions.numbers import parse_advertising_cost
from shopledger.functions.times import month_of, utc_date
from shopledger.operators.call_feed import CALL_KEY
from shopledger.operators.marketing_feed import DAY_KEY, FETCH_ORDER
from shopledger.operators.ranking import with_position_in_group
from shopledger.schemas import CALLS
from shopledger.session import checkpointed

_VALUE_KINDS = ("null", "string", "number", "other")


def profile_call_fields(responses: DataFrame) -> DataFrame:
    """Count how often each call field is missing or has each JSON type, by fetch month."""
    objects = (
        with_field_kinds(responses)
        .select(month_of("fetched_at"), F.explode_outer("kinds").alias("fields"))
        .filter("fields IS NOT NULL")
    )
    # Count each object once: at its first field, or at the null row emitted for an empty object.
    field_types = objects.selectExpr(
        "month", "posexplode_outer(fields) AS (position, field, kind)"
    )
    count_cols = [f"{json_type}_count" for json_type in _VALUE_KINDS]
    field_counts = field_types.groupBy("month", "field").agg(
        F.expr("count_if(coalesce(position, 0) = 0) AS objects"),
        *(
            F.expr(f"count_if(kind = '{json_type}') AS {json_type}_count")
            for json_type in _VALUE_KINDS
        ),
    )
    field_counts = checkpointed(field_counts)
    monthly_totals = field_counts.groupBy("month").agg(
        F.sum("objects").alias("objects")
    )
    expected_fields = monthly_totals.select(
        "month", F.explode(F.lit(list(CALLS))).alias("field")
    )
    return (
        field_counts.filter("field IS NOT NULL")
        .drop("objects")
        .join(expected_fields, ["month", "field"], "full")
        .fillna(0, count_cols)
        .join(monthly_totals, "month")
        .select(
            "month",
            "field",
            F.col("field").isin(*CALLS).alias("expected"),
            F.expr(f"objects - {' - '.join(count_cols)} AS missing_count"),
            *count_cols,
        )
    )


def reconcile_calls(stored_calls: DataFrame, feed_calls: DataFrame) -> DataFrame:
    """Count feed-only, stored-only and matched calls, plus duplicate stored rows, by day."""
    stored_keys = stored_calls.filter("start IS NOT NULL").selectExpr(
        *CALL_KEY, "false AS fetched"
    )
    return (
        stored_keys.union(feed_calls.selectExpr(*CALL_KEY, "true"))
        .groupBy(*CALL_KEY)
        .agg(
            F.expr("bool_or(fetched) AS fetched"),
            F.expr("count_if(NOT fetched) AS copies"),
        )
        .groupBy(utc_date("start").alias("day"))
        .agg(
            F.expr("count_if(fetched AND copies > 0) AS in_both"),
            F.expr("count_if(copies = 0) AS feed_only"),
            F.expr("count_if(NOT fetched) AS stored_only"),
            F.expr("sum(greatest(copies - 1, 0)) AS surplus_rows"),
        )
    )


def find_cost_gaps(
    costs: DataFrame, attribution: DataFrame, last_day: date
) -> DataFrame:
    """Find each shop's date ranges without costs up to ``last_day``, with attribution counts."""
    shop_days = (
        costs.selectExpr(*DAY_KEY, "true AS is_cost")
        .union(attribution.selectExpr(*DAY_KEY, "false"))
        .filter(F.col("date") <= last_day)
        .groupBy(*DAY_KEY)
        .agg(F.expr("bool_or(is_cost) AS present"), F.expr("count(*) AS entries"))
    )
    # Each shop now has one row per date, which bounds the size of its window partition.
    shop_window = Window.partitionBy("shop")
    last_cost_date = F.max(F.when(F.col("present"), F.col("date"))).over(
        shop_window.orderBy("date")
    )
    next_cost_date = F.lead("last_present").over(shop_window.orderBy("last_present"))
    return (
        shop_days.withColumn("last_present", last_cost_date)
        .groupBy("shop", "last_present")
        .agg(F.expr("sum(IF(present, 0, entries)) AS attribution_rows"))
        .withColumns(
            {
                "gap_from": F.date_add("last_present", 1),
                "gap_to": F.coalesce(F.date_sub(next_cost_date, 1), F.lit(last_day)),
            }
        )
        .filter("gap_from <= gap_to")
        .selectExpr(
            "shop",
            "gap_from",
            "gap_to",
            "datediff(gap_to, gap_from) + 1L AS missing_days",
            "attribution_rows",
        )
    )


def build_cost_history(day_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cost, using fetch times as the validity bounds.

    The number of fetches per day is unbounded, so this avoids a window over them. Instead, the
    fetches are numbered and each is compared with the previous one. A change closes the current
    version, opens a new one, or both.
    """
    cost_key = [*DAY_KEY, "source"]
    # Checkpoint because numbering samples its input first, which would decode the responses twice.
    fetches = with_position_in_group(
        checkpointed(day_records.drop("entries")), DAY_KEY, FETCH_ORDER
    )
    changes = _detect_cost_changes(fetches)
    versioned = with_position_in_group(
        changes, cost_key, ["fetch"], weight="int(new IS NOT NULL)"
    )
    validity_bounds = (
        "stack(2, place, new, fetched_at, NULL, place - 1, old, NULL, fetched_at)"
    )
    return (
        versioned.selectExpr(
            *cost_key, f"{validity_bounds} AS (version, held, valid_from, valid_to)"
        )
        .filter("held IS NOT NULL")
        .groupBy(
            *cost_key, F.expr("int(version) AS version"), F.expr("held.cost AS cost")
        )
        .agg(
            F.max("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
    )


def _detect_cost_changes(fetches: DataFrame) -> DataFrame:
    """Find sources whose ``old`` and ``new`` costs differ between consecutive numbered fetches."""
    # The struct distinguishes a source with an unparseable cost from a missing source.
    parsed_costs = F.transform_values(
        F.coalesce("costs", F.create_map()),
        lambda _, amount: F.struct(parse_advertising_cost(amount).alias("cost")),
    )
    snapshots = "stack(2, place, fetched_at, NULL, held, place + 1, NULL, held, NULL)"
    cost_pairs = "map_zip_with(coalesce(before, map()), after, (_, old, new) -> struct(old, new))"
    return (
        fetches.withColumn("held", parsed_costs)
        .selectExpr(*DAY_KEY, f"{snapshots} AS (fetch, fetched_at, before, after)")
        .groupBy(*DAY_KEY, "fetch")
        .agg(
            *(
                F.first(name, True).alias(name)
                for name in ("fetched_at", "before", "after")
            )
        )
        .selectExpr(
            *DAY_KEY,
            "fetch",
            "fetched_at",
            f"explode({cost_pairs}) AS (source, change)",
        )
        .selectExpr("* EXCEPT (change)", "change.*")
        .filter("old IS DISTINCT FROM new")
    )
