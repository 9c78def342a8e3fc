"""Reports that compare advertising spend with the orders it generates.

``costs`` always has one row per shop, date and source, as returned by ``get_dated_costs``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.numbers import money_sum, safe_ratio
from shopledger.functions.times import month_of
from shopledger.operators.customers import get_customer_orders
from shopledger.operators.keys import with_group_totals
from shopledger.session import checkpointed

ORDER_KEY = ["project_name", "order_number"]
# Orders in these statuses generate no revenue.
LOST_STATUSES = ("cancelled", "returned")


def is_revenue_eligible() -> Column:
    """Return a predicate for orders that can generate revenue, including those with null status."""
    return F.isnull("order_status") | ~F.col("order_status").isin(*LOST_STATUSES)


def compute_daily_profit(facts: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute profit by shop and day: revenue minus cost of goods, extra expenses and ad spend."""
    sales = facts.filter(is_revenue_eligible()).selectExpr(
        "project_name AS shop",
        "to_date(created_at) AS day",
        "created_at",
        "order_sum",
        "net_price",
        "extra_expence",
    )
    return (
        sales.unionByName(
            costs.selectExpr("shop", "date AS day", "cost"), allowMissingColumns=True
        )
        .groupBy("shop", "day")
        .agg(
            F.count("created_at").alias("order_count"),
            money_sum("order_sum").alias("revenue"),
            F.expr("coalesce(sum(net_price), 0) AS goods_cost"),
            money_sum("extra_expence").alias("extra_expence"),
            F.expr("coalesce(sum(cost), 0) AS ad_cost"),
        )
        .selectExpr(
            "*",
            "CAST(revenue - goods_cost - extra_expence - ad_cost AS DECIMAL(38, 2)) AS profit",
        )
    )


def get_first_and_last_touches(attribution: DataFrame) -> DataFrame:
    """Return each attributed order's first- and last-touch source, ordering by date then source."""
    return (
        attribution.dropna()
        .withColumnsRenamed({"shop": "project_name", "order_id": "order_number"})
        .groupBy(*ORDER_KEY, "source")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .groupBy(*ORDER_KEY)
        .agg(
            F.expr("min(struct(first_date, source)).source AS first_source"),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(struct(last_date, source)).source AS last_source"),
            F.expr("max(last_date) AS last_date"),
            F.expr("count(*) AS source_count"),
        )
    )


def attribute_orders(facts: DataFrame, attribution: DataFrame) -> DataFrame:
    """Left join first- and last-touch sources to every order with a shop and an order number."""
    orders = facts.select(*ORDER_KEY).dropna().distinct()
    return orders.join(
        get_first_and_last_touches(attribution), ORDER_KEY, "left"
    ).fillna({"source_count": 0})


def aggregate_sales_by_last_touch(
    facts: DataFrame, attribution: DataFrame
) -> DataFrame:
    """Aggregate orders and revenue by shop, date and last-touch source (null if unattributed)."""
    # Pre-aggregate to limit join skew: a heavily reused order number has at most one row per day.
    orders = (
        facts.filter("project_name IS NOT NULL")
        .distinct()
        .groupBy(*ORDER_KEY, F.to_date("created_at").alias("date"))
        .agg(F.count("*").alias("orders"), F.sum("order_sum").alias("revenue"))
    )
    return (
        orders.join(get_first_and_last_touches(attribution), ORDER_KEY, "left")
        .withColumnsRenamed({"project_name": "shop", "last_source": "source"})
        .groupBy("shop", "date", "source")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )


def return_on_spend(
    facts: DataFrame, attribution: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute return on ad spend (ROAS) and cost per order by shop, month and last-touch source."""
    return (
        aggregate_sales_by_last_touch(facts, attribution)
        .unionByName(costs, allowMissingColumns=True)
        .groupBy("shop", month_of("date"), "source")
        .agg(
            F.expr("coalesce(sum(orders), 0) AS order_count"),
            money_sum("revenue").alias("revenue"),
            F.expr("coalesce(sum(cost), 0) AS spend"),
        )
        .withColumns(
            {
                "return_on_spend": safe_ratio("revenue", "spend"),
                "cost_per_order": safe_ratio("spend", "order_count"),
            }
        )
    )


def compute_acquisition_cost(facts: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute new customers' acquisition cost and first-90-day revenue by shop and month."""
    customer_key = ["shop", "phone_key"]
    orders = checkpointed(
        get_customer_orders(facts.filter("project_name IS NOT NULL")).selectExpr(
            "project_name AS shop", "phone_key", "created_at", "order_sum"
        )
    )
    first_90d_orders = with_group_totals(
        orders, customer_key, "created_at", since=(F.min, "created_at")
    ).filter("created_at < since + INTERVAL 90 DAYS")
    return (
        first_90d_orders.groupBy(*customer_key, month_of("since"))
        .agg(F.sum("order_sum").alias("revenue"))
        .unionByName(
            costs.select("shop", month_of("date"), "cost"), allowMissingColumns=True
        )
        .groupBy("shop", "month")
        .agg(
            F.count("phone_key").alias("new_customers"),
            F.expr("coalesce(sum(cost), 0) AS spend"),
            money_sum("revenue").alias("revenue_90d"),
        )
        .withColumn("cost_per_customer", safe_ratio("spend", "new_customers"))
    )


def detect_cost_spikes(
    costs: DataFrame,
    lookback_days: int = 28,
    min_history_days: int = 7,
    factor: int = 3,
) -> DataFrame:
    """Return costs above ``factor`` times the trailing median for their shop and source.

    The median is used because earlier spikes would inflate a mean and mask later ones.
    """
    lookback_window = (
        Window.partitionBy("shop", "source")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    median_expr = "get(history, (size(history) - 1) >> 1) / 2 + get(history, size(history) >> 1) / 2"
    return (
        costs.filter("cost IS NOT NULL")
        .withColumn(
            "history", F.sort_array(F.collect_list("cost").over(lookback_window))
        )
        .selectExpr(
            "shop",
            "source",
            "date",
            "cost",
            "CAST(size(history) AS BIGINT) AS history_days",
            f"{median_expr} AS usual_cost",
        )
        .filter(
            f"history_days >= {min_history_days} AND cost > {factor} * usual_cost AND usual_cost > 0"
        )
    )
