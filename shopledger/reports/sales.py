"""Sales reports over order facts. Every report deduplicates identical input rows."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.numbers import money_sum, safe_ratio
from shopledger.functions.times import month_of, months_before
from shopledger.operators.customers import aggregate_daily_sales
from shopledger.operators.keys import join_null_safe
from shopledger.session import written


def compare_to_date_sales(facts: DataFrame, report_date: date) -> DataFrame:
    """Compare each shop's daily, MTD and YTD sales as of ``report_date`` with the prior year."""
    end_dates = {"": report_date, "prior_": months_before(report_date, 12)}
    date_filter = " OR ".join(
        f"to_date(created_at) BETWEEN trunc(DATE '{end}', 'year') AND DATE '{end}'"
        for end in end_dates.values()
    )
    measures = []
    for prefix, end in end_dates.items():
        start = f"IF(span = 'day', DATE '{end}', trunc(DATE '{end}', span))"
        in_period = f"day BETWEEN {start} AND DATE '{end}'"
        measures += [
            F.expr(f"sum(IF({in_period}, order_count, 0)) AS {prefix}order_count"),
            money_sum(f"IF({in_period}, revenue, 0)").alias(f"{prefix}revenue"),
        ]
    return (
        aggregate_daily_sales(facts.filter(date_filter))
        .unionByName(facts.select("project_name").distinct(), allowMissingColumns=True)
        .selectExpr("*", "explode(array('day', 'month', 'year')) AS span")
        .groupBy("project_name", "span")
        .agg(*measures)
        .withColumn("growth", safe_ratio("revenue - prior_revenue", "prior_revenue"))
    )


def compute_rolling_totals(facts: DataFrame) -> DataFrame:
    """Compute daily sales and rolling totals for every day from a shop's first order to its last.

    Windows run over one row per shop and day, so their size is bounded by the number of days.
    """
    shop_window = Window.partitionBy("project_name").orderBy("day")
    gap_filled_sales = (
        aggregate_daily_sales(facts)
        .withColumn(
            "quiet_until",
            F.coalesce(F.date_sub(F.lead("day").over(shop_window), 1), "day"),
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(quiet_until, day))) AS days_later"
        )
        .selectExpr(
            "project_name",
            "day + days_later AS day",
            "IF(days_later = 0, order_count, 0) AS order_count",
            "IF(days_later = 0, revenue, 0) AS revenue",
        )
    )
    windows = {
        "revenue_7d": shop_window.rowsBetween(-6, 0),
        "revenue_28d": shop_window.rowsBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("project_name", F.year("day")).orderBy("day"),
    }
    return gap_filled_sales.withColumns(
        {
            name: F.sum("revenue").over(window).cast("decimal(28,2)")
            for name, window in windows.items()
        }
    )


def compute_status_mix(facts: DataFrame) -> DataFrame:
    """Compute order count, revenue, margin and order share by status for each shop and month."""
    margin = "sum(order_sum - net_price - coalesce(extra_expence, 0))"
    shop_month_window = Window.partitionBy("month", "project_name")
    return (
        facts.distinct()
        .groupBy(month_of("created_at"), "project_name", "order_status")
        .agg(
            F.count("*").alias("order_count"),
            money_sum("order_sum").alias("revenue"),
            F.expr(f"CAST({margin} AS DECIMAL(38, 2)) AS margin"),
        )
        .withColumn(
            "order_share",
            F.col("order_count") / F.sum("order_count").over(shop_month_window),
        )
    )


def estimate_order_value_quantiles(
    facts: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate p50, p90 and p99 order totals by shop and year, within ``1 / accuracy`` rank error.

    Mergeable quantile sketches avoid sorting a large shop's orders. The sketches store
    doubles, so each estimate is then mapped back to the original decimal order total.
    """
    group_keys = ["project_name", "year"]
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    orders = facts.filter("order_sum IS NOT NULL").distinct()
    totals = written(
        orders.select("project_name", F.year("created_at").alias("year"), "order_sum")
    )
    quantiles = F.percentile_approx(
        F.expr("double(order_sum)"), list(percentiles.values()), accuracy
    )
    estimates = written(totals.groupBy(*group_keys).agg(quantiles.alias("q")))
    decimal_quantiles = (
        F.expr(f"min(order_sum) FILTER (WHERE double(order_sum) >= q[{i}]) AS {name}")
        for i, name in enumerate(percentiles)
    )
    return (
        join_null_safe(totals, estimates, group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("order_count"), *decimal_quantiles)
    )
