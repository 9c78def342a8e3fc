"""Advertising response models and budget allocation.

Throughout this module, ``costs`` has one row per shop, date and source; see ``get_dated_costs``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.customers import aggregate_daily_sales
from shopledger.operators.marketing_feed import DAY_KEY
from shopledger.operators.ranking import with_position_in_group
from shopledger.reports.advertising import (
    is_revenue_eligible,
    aggregate_sales_by_last_touch,
)
from shopledger.session import checkpointed

CHANNEL_KEY = ["shop", "source"]

# Candidate adstock rates: the fraction of a day's advertising effect retained the next day.
CARRY_OVER_RATES = (0.0, 0.3, 0.6, 0.8)
# Decayed sums are rescaled in blocks of this many days: short enough that 0.3 ** -days fits in a
# double, and long enough that 0.8 ** days is far below double precision.
_SCALE_DAYS = 256
# Candidate exponents of the response curve. A lower exponent saturates sooner.
CURVATURES = (0.25, 0.5, 0.75)
# The current budget is based on a shop's average spend over this lookback window.
BUDGET_DAYS = 28
# Maximum relative budget change. A curve is only reliable near the spend it was fitted on.
MAX_SHIFT = 0.5
_BUDGET_INCREMENTS = 20


def fit_linear_response(facts: DataFrame, costs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily orders on daily spend for each shop."""
    spend = (
        costs.filter("cost IS NOT NULL")
        .groupBy("shop", "date")
        .agg(F.sum("cost").alias("x"))
    )
    orders = (
        aggregate_daily_sales(facts)
        .select("project_name", "day", "order_count")
        .toDF(*DAY_KEY, "y")
    )
    spend_varies = "min(x) < max(x)"
    r_squared = "pow(regr_sxy(y, x), 2) / (regr_sxx(y, x) * regr_syy(y, x))"
    return (
        spend.join(orders, ["shop", "date"], "left")
        .fillna({"y": 0})
        .groupBy("shop")
        .agg(
            F.expr("count(*) AS day_count"),
            F.expr(f"IF({spend_varies}, regr_intercept(y, x), NULL) AS intercept"),
            F.expr(
                f"IF({spend_varies}, regr_slope(y, x) * sign(max(y) - min(y)), NULL) AS slope"
            ),
            F.expr(
                f"IF({spend_varies} AND min(y) < max(y), {r_squared}, NULL) AS r_squared"
            ),
        )
    )


def fit_response_curves(
    facts: DataFrame, attribution: DataFrame, costs: DataFrame
) -> DataFrame:
    """Fit ``daily orders = base + gain * pressure ** curvature`` for each shop and source.

    ``pressure`` is the adstock: a weighted average of spend to date, with weights that decay by a
    factor of ``carry_over`` per day. Orders use last-touch attribution and exclude cancellations
    and returns. The best-fitting carry-over and curvature are selected, and ``gain`` is shrunk
    toward zero where the evidence is weak. Days without a cost row are missing data rather than
    zero spend, so they are excluded.
    """
    orders = aggregate_sales_by_last_touch(
        facts.filter(is_revenue_eligible()), attribution
    )
    fits = (
        _daily_spend(costs)
        .join(orders, [*CHANNEL_KEY, "date"], "left")
        .fillna({"orders": 0})
        .transform(_with_adstock)
        .withColumn("curvature", F.explode(F.lit(list(CURVATURES))))
        .withColumn("effect", F.pow("pressure", "curvature"))
        .groupBy(*CHANNEL_KEY, "carry_over", "curvature")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("regr_slope(orders, effect) AS slope"),
            F.expr("try_divide(var_pop(effect), var_pop(orders)) AS variance_ratio"),
            F.expr("stddev_pop(effect) > 1e-6 * avg(effect) AS varies"),
        )
        .filter("varies")
        .selectExpr("*", "coalesce(slope * sqrt(variance_ratio), 0) AS correlation")
    )
    # James-Stein shrinkage factor 1 - 1 / t ** 2, where t is the t-statistic of the slope.
    shrinkage = (
        "1 - try_divide(1 - pow(correlation, 2), pow(correlation, 2) * (days - 2))"
    )
    return (
        fits.groupBy(*CHANNEL_KEY)
        .agg(
            F.expr(
                "max(struct(correlation, carry_over, curvature, slope, days)) AS best"
            )
        )
        .select(*CHANNEL_KEY, "best.*")
        .selectExpr(
            *CHANNEL_KEY,
            "carry_over",
            "curvature",
            f"greatest(slope, 0) * greatest({shrinkage}, 0) AS gain",
        )
    )


def allocate_budget(curves: DataFrame, costs: DataFrame) -> DataFrame:
    """Reallocate each shop's current budget for the month after its latest cost.

    Every fitted source contributes ``MAX_SHIFT`` of its budget to a pool, which is allocated in
    increments to the sources with the highest marginal return. The curves are concave, so this
    greedy allocation is optimal. ``extra_orders`` is the predicted change for the month. A paused
    source keeps a budget of zero.
    """
    channels = checkpointed(_current_budgets(costs).join(curves, CHANNEL_KEY, "left"))
    step = 2 * MAX_SHIFT / _BUDGET_INCREMENTS
    multiplier = f"{1 - MAX_SHIFT}D + portion * {step}D"
    increments = (
        channels.filter("gain IS NOT NULL AND current_budget > 0")
        .selectExpr("*", f"explode(sequence(1, {_BUDGET_INCREMENTS})) AS portion")
        .selectExpr(
            *CHANNEL_KEY,
            "portion",
            f"current_budget * {step}D AS amount",
            f"({_incremental_orders_sql(multiplier)} - {_incremental_orders_sql(f'{multiplier} - {step}D')}) / current_budget AS yield",
        )
    )
    pools = increments.groupBy("shop").agg(F.expr("sum(amount) / 2 AS pool"))
    budget_shifts = (
        with_position_in_group(
            increments, ["shop"], [F.desc("yield"), "portion", "source"], "amount"
        )
        .join(checkpointed(pools), "shop")
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.expr(
                "sum(greatest(least(amount, pool - (place - 1)), 0) - amount / 2) AS shift"
            )
        )
    )
    extra_orders = f"{_incremental_orders_sql('1 + try_divide(shift, current_budget)')} - {_incremental_orders_sql('1')}"
    return channels.join(budget_shifts, CHANNEL_KEY, "left").selectExpr(
        *CHANNEL_KEY,
        "month",
        "carry_over",
        "curvature",
        "round(current_budget, 2) AS current_budget",
        "round(current_budget + coalesce(shift, 0), 2) AS proposed_budget",
        f"round(coalesce({extra_orders}, 0), 4) AS extra_orders",
    )


def _with_adstock(days: DataFrame) -> DataFrame:
    """Expand each day to one row per ``carry_over`` rate, with its adstock as ``pressure``.

    Weighting each day by ``carry_over ** -day`` turns the decayed sum into a running sum.
    """
    days = days.withColumns(
        {
            "stretch": F.expr(f"floor(unix_date(date) / {_SCALE_DAYS})"),
            "day": F.expr(f"pmod(unix_date(date), {_SCALE_DAYS})"),
        }
    )
    prev_block = (
        Window.partitionBy(*CHANNEL_KEY).orderBy("stretch").rangeBetween(-1, -1)
    )
    block = Window.partitionBy(*CHANNEL_KEY, "stretch").orderBy("day")

    def decayed_sum(amount: Column, carry_over: float) -> Column:
        total = F.sum(amount * F.pow(F.lit(carry_over), -F.col("day")))
        return F.zeroifnull(
            total.over(prev_block)
        ) * carry_over**_SCALE_DAYS + total.over(block)

    spend = F.col("spend").cast("double")
    adstock_cols = {
        f"pressure_{i}": (
            decayed_sum(spend, rate) / decayed_sum(F.lit(1), rate) if rate else spend
        )
        for i, rate in enumerate(CARRY_OVER_RATES)
    }
    stack_args = ", ".join(
        f"{rate}D, {name}" for rate, name in zip(CARRY_OVER_RATES, adstock_cols)
    )
    return days.withColumns(adstock_cols).selectExpr(
        *days.columns,
        f"stack({len(adstock_cols)}, {stack_args}) AS (carry_over, pressure)",
    )


def _incremental_orders_sql(multiplier: str) -> str:
    """Build SQL for the month's incremental orders at ``multiplier`` times the current budget."""
    days = "day(last_day(month))"
    return f"{days} * gain * pow(({multiplier}) * current_budget / {days}, curvature)"


def _daily_spend(costs: DataFrame) -> DataFrame:
    """Return non-null costs as daily spend, clipping refunds to zero."""
    non_null_costs = costs.filter("cost IS NOT NULL")
    return non_null_costs.selectExpr(*CHANNEL_KEY, "date", "greatest(cost, 0) AS spend")


def _current_budgets(costs: DataFrame) -> DataFrame:
    """Project each shop's next month of spend at the current run rate, per source ever used."""
    spend = _daily_spend(costs)
    shop_window = Window.partitionBy("shop")
    recent_days = (
        spend.select("shop", "date")
        .distinct()
        .withColumn("last_date", F.max("date").over(shop_window))
        .filter(f"datediff(last_date, date) < {BUDGET_DAYS}")
        .withColumn("days", F.count("*").over(shop_window))
        .selectExpr("shop", "date", "days", "last_day(last_date) + 1 AS month")
    )
    active_budgets = (
        spend.join(recent_days, ["shop", "date"])
        .groupBy(*CHANNEL_KEY, "month")
        .agg(F.expr("sum(spend) / max(days) * day(last_day(month)) AS current_budget"))
    )
    return (
        spend.select(*CHANNEL_KEY)
        .distinct()
        .join(recent_days.select("shop", "month").distinct(), "shop")
        .join(active_budgets, [*CHANNEL_KEY, "month"], "left")
        .fillna({"current_budget": 0.0})
    )
