"""Audits of the CRM tables and the order facts derived from them."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.numbers import money_sum
from shopledger.functions.times import month_of, timestamp_lit
from shopledger.operators.keys import join_null_safe
from shopledger.operators.order_facts import (
    Crm,
    get_lines_with_cost,
    join_orders,
    with_shop_name,
)
from shopledger.schemas import ORDER_SALES

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_integrity_violations(crm: Crm, line_statuses: DataFrame) -> DataFrame:
    """Return one row per violation: the ``problem`` and the ``row_id`` of the line or order."""
    lines = crm.lines.join(
        crm.variants.selectExpr(
            "id AS item_modification_id", "prime_cost IS NOT NULL AS priced"
        ),
        "item_modification_id",
        "left",
    )
    lines = _with_exists_flag(
        _with_exists_flag(lines, "status_id", line_statuses), "order_id", crm.orders
    )
    orders = _with_exists_flag(
        _with_exists_flag(crm.orders, "shop_id", crm.shops), "status_id", crm.statuses
    )
    orders = _with_exists_flag(
        orders, "id", crm.lines.selectExpr("order_id AS id").distinct()
    )
    line_checks = {
        "line_without_order": "known_order_id IS NULL",
        "line_without_variant": "priced IS NULL",
        "line_without_cost": "NOT priced",
        "line_without_status": "known_status_id IS NULL",
    }
    order_checks = {
        "order_without_lines": "known_id IS NULL",
        "order_without_number": "order_number IS NULL",
        "order_without_time": "created_at IS NULL",
        "order_without_shop": "known_shop_id IS NULL",
        "order_without_status": "known_status_id IS NULL",
    }
    return _explode_violations(lines, line_checks).union(
        _explode_violations(orders, order_checks)
    )


def find_duplicate_order_numbers(orders: DataFrame) -> DataFrame:
    """Find duplicate order numbers, ignoring ASCII case and trailing spaces.

    ``hidden_sum`` is the revenue lost by keeping only the first order for each number.
    """
    number_key = F.translate(F.rtrim("order_number"), _UPPER_CASE, _UPPER_CASE.lower())
    lost_revenue = "coalesce(sum(order_sum), 0) - coalesce(min_by(order_sum, id), 0)"
    return (
        orders.filter("order_number IS NOT NULL")
        .groupBy(number_key.alias("number_key"))
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count(DISTINCT order_number) AS spellings"),
            F.expr("min(id) AS first_order_id"),
            F.expr("min(created_at) AS first_created_at"),
            F.expr("max(created_at) AS last_created_at"),
            F.expr(f"CAST({lost_revenue} AS DECIMAL(28, 2)) AS hidden_sum"),
        )
        .filter("order_count > 1")
    )


def detect_fact_drift(stored_facts: DataFrame, source_facts: DataFrame) -> DataFrame:
    """Compare stored and source facts by order number and list the columns that differ.

    ``first_created_at`` is the order number's earliest ``created_at`` across both inputs.
    """
    compare_cols = sorted(name for name in ORDER_SALES if name != "order_number")
    # A bitmask with one bit per column lets a simple aggregate combine any number of duplicates.
    diff_mask = " + ".join(
        f"IF({name} <=> fresh.{name}, 0, {1 << bit})"
        for bit, name in enumerate(compare_cols)
    )
    changed_cols = ", ".join(
        f"IF(bit_get(differences, {bit}) = 1, '{name}', NULL)"
        for bit, name in enumerate(compare_cols)
    )
    source_structs = source_facts.selectExpr(
        "order_number", f"struct({', '.join(compare_cols)}) AS fresh"
    )
    stored_diffs = join_null_safe(
        stored_facts, source_structs, ["order_number"], "left"
    ).selectExpr("order_number", "created_at", f"{diff_mask} AS differences")
    return (
        stored_diffs.union(
            source_structs.selectExpr("order_number", "fresh.created_at", "NULL")
        )
        .groupBy("order_number")
        .agg(
            F.expr("bool_or(differences IS NULL) AS in_crm"),
            F.expr("count(differences) AS stored_rows"),
            F.expr("bit_or(differences) AS differences"),
            F.expr("min(created_at) AS first_created_at"),
        )
        .selectExpr(
            "order_number",
            """CASE WHEN stored_rows = 0 THEN 'crm_only' WHEN NOT in_crm THEN 'stored_only'
                    WHEN differences > 0 THEN 'changed' ELSE 'same' END AS verdict""",
            "stored_rows",
            f"IF(in_crm AND differences > 0, concat_ws(',', {changed_cols}), NULL) AS changed_columns",
            "first_created_at",
        )
    )


def summarize_drift_by_lookback(drift: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate ``detect_fact_drift`` output by required lookback, in months before ``as_of``.

    An order is stale if it arrived late or its status or total changed. ``covered_share`` is the
    fraction of all stale orders that a restatement with that lookback corrects.
    """
    created_at = F.col("first_created_at")
    months = (as_of.year - F.year(created_at)) * 12 + as_of.month - F.month(created_at)
    needs_extra_month = created_at <= F.timestamp_add(
        "MONTH", -months, timestamp_lit(as_of)
    )
    is_late = "verdict = 'crm_only'"
    status_changed = "find_in_set('order_status', changed_columns) > 0"
    total_changed = "find_in_set('order_sum', changed_columns) > 0"
    # Unpartitioned windows are safe here: there is only one row per calendar month.
    cumulative_window = Window.orderBy("reach_months")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stale_count = F.sum("stale_orders")
    return (
        drift.groupBy(
            F.greatest(months + needs_extra_month.cast("int"), F.lit(1)).alias(
                "reach_months"
            )
        )
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr(f"count_if({is_late}) AS late_orders"),
            F.expr("count_if(verdict = 'stored_only') AS vanished_orders"),
            F.expr(f"count_if({status_changed}) AS status_changes"),
            F.expr(f"count_if({total_changed}) AS sum_changes"),
            F.expr(
                f"count_if({is_late} OR {status_changed} OR {total_changed}) AS stale_orders"
            ),
        )
        .withColumn(
            "covered_share",
            F.try_divide(
                stale_count.over(cumulative_window), stale_count.over(total_window)
            ),
        )
    )


def measure_line_filter_gap(crm: Crm, included_statuses: Collection[int]) -> DataFrame:
    """Compare orders, lines and cost before and after a line-status filter, by shop and month."""
    order_totals = (
        get_lines_with_cost(crm)
        .withColumn("kept", F.col("line_status_id").isin(list(included_statuses)))
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS all_lines"),
            F.expr("count_if(kept) AS kept_lines"),
            F.expr("sum(prime_cost) AS all_cost"),
            F.expr("sum(prime_cost) FILTER (WHERE kept) AS kept_cost"),
        )
    )
    dated_orders = join_orders(order_totals, crm).filter("created_at IS NOT NULL")
    return (
        with_shop_name(dated_orders, crm.shops)
        .groupBy(month_of("created_at"), "project_name")
        .agg(
            F.expr("count(*) AS all_orders"),
            F.expr("count_if(kept_lines > 0) AS kept_orders"),
            F.expr("sum(all_lines) AS all_lines"),
            F.expr("sum(kept_lines) AS kept_lines"),
            money_sum("all_cost").alias("all_cost"),
            money_sum("kept_cost").alias("kept_cost"),
        )
    )


def _with_exists_flag(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Add ``known_<column>``: true if the value matches an id in ``lookup_df``, otherwise null."""
    return df.join(
        lookup_df.selectExpr(f"id AS {column}", f"true AS known_{column}"),
        column,
        "left",
    )


def _explode_violations(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    violations = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return (
        df.filter(" OR ".join(checks.values()))
        .selectExpr(f"explode(array({violations})) AS problem", "id AS row_id")
        .filter("problem IS NOT NULL")
    )
