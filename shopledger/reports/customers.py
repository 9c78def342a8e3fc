"""Customer reports. Customers are identified by a valid phone number on an order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.numbers import money_sum
from shopledger.functions.phones import is_customer, counterparty_phone
from shopledger.functions.times import month_of
from shopledger.operators.components import connected_components
from shopledger.operators.customers import get_customer_orders
from shopledger.operators.keys import with_group_totals
from shopledger.operators.pairs import count_cooccurrences
from shopledger.operators.ranking import compute_running_totals
from shopledger.session import checkpointed

# Metric expression for each RFM score; higher values are better.
_RFM_SCORE_EXPRS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "revenue_score": "revenue",
}


def compute_rfm_scores(customer_totals: DataFrame, num_levels: int = 5) -> DataFrame:
    """Add recency, frequency and monetary (RFM) scores to ``compute_customer_totals`` output.

    Each score is based on the share of customers who rank strictly lower. Only the minimum metric
    value per score is collected to the driver. Comparing against these few thresholds avoids a
    skewed join on values that most customers share, such as an order count of one.
    """
    customers = checkpointed(customer_totals)
    histogram = (
        customers.selectExpr(
            f"posexplode(array({', '.join(_RFM_SCORE_EXPRS.values())})) AS (kind, merit)"
        )
        .groupBy("kind", "merit")
        .agg(F.count("*").alias("tied"))
    )
    cumulative_counts, grand_totals = compute_running_totals(
        histogram, ["kind", "merit"], {"so_far": "tied"}
    )
    customer_count = grand_totals["so_far"] // len(_RFM_SCORE_EXPRS)
    count_below_expr = f"so_far - tied - kind * {customer_count}L"
    thresholds = (
        cumulative_counts.groupBy(
            "kind",
            F.expr(
                f"1 + {num_levels} * ({count_below_expr}) div {customer_count} AS score"
            ),
        )
        .agg(F.min("merit").alias("least"))
        .collect()
    )
    scores = {name: F.lit(1) for name in _RFM_SCORE_EXPRS}
    for metric_index, score, threshold in sorted(thresholds):
        name = list(_RFM_SCORE_EXPRS)[metric_index]
        scores[name] = F.when(
            F.expr(f"{_RFM_SCORE_EXPRS[name]} >= {threshold}"), score
        ).otherwise(scores[name])
    return customers.withColumns(scores)


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute retention and revenue by cohort (month of first order) and month offset."""
    cohort_window = Window.partitionBy("cohort").orderBy("month_offset")
    cohort_size = F.first("active_customers").over(cohort_window)
    return (
        get_customer_orders(facts)
        .groupBy("phone_key", month_of("created_at"))
        .agg(F.sum("order_sum").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("phone_key")))
        .groupBy(
            "cohort",
            F.expr("CAST(months_between(month, cohort) AS INT) AS month_offset"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .select(
            "cohort",
            "month_offset",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
            F.sum("revenue")
            .over(cohort_window)
            .cast("decimal(28,2)")
            .alias("cumulative_revenue"),
        )
    )


def compute_shop_overlap(facts: DataFrame) -> DataFrame:
    """Compute customer overlap (Jaccard similarity) for each pair of shops sharing a customer."""
    customer_shops = facts.filter(is_customer()).selectExpr(
        "phone_key AS group_id", "project_name AS item"
    )
    cooccurrences = count_cooccurrences(
        checkpointed(customer_shops.dropna().distinct())
    )
    shop_pairs = cooccurrences.toDF(
        "shop_a", "shop_b", "shared_customers", "customers_a", "customers_b"
    )
    return shop_pairs.selectExpr(
        "*",
        "shared_customers / (customers_a + customers_b - shared_customers) AS overlap",
    )


def estimate_distinct_customers(
    facts: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct customers per shop by day, month and year using HyperLogLog sketches.

    The facts are scanned once to build daily sketches, which are merged for the coarser grains.
    The default precision gives a standard error of about 0.8%.
    """
    periods_expr = (
        "stack(3, 'day', day, 'month', trunc(day, 'month'), 'year', trunc(day, 'year'))"
    )
    return (
        facts.filter(is_customer())
        .groupBy("project_name", F.to_date("created_at").alias("day"))
        .agg(F.hll_sketch_agg("phone_key", precision_bits).alias("sketch"))
        .selectExpr(f"{periods_expr} AS (grain, period)", "project_name", "sketch")
        .groupBy("grain", "period", "project_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    )


def resolve_customer_identities(calls: DataFrame, facts: DataFrame) -> DataFrame:
    """Group phones transitively linked by shared contact cards and total each group's orders."""
    contacts = checkpointed(
        calls.select(counterparty_phone().alias("phone"), "client")
        .filter("phone IS NOT NULL")
        .distinct()
    )
    # Link each phone to the minimum phone on its card to connect them without generating all pairs.
    card_phones = contacts.filter("client != ''")
    edges = with_group_totals(card_phones, ["client"], "phone", b=(F.min, "phone"))
    components = connected_components(edges.selectExpr("phone AS a", "b"))
    sales = (
        facts.filter("phone_key IS NOT NULL")
        .distinct()
        .groupBy(F.col("phone_key").alias("phone"))
        .agg(F.count("*").alias("orders"), F.sum("order_sum").alias("revenue"))
    )
    phones = checkpointed(
        contacts.select("phone")
        .distinct()
        .join(components.withColumnRenamed("node", "phone"), "phone", "left")
        .join(sales, "phone", "left")
        .withColumns(
            {"component": F.coalesce("component", "phone"), "phones": F.lit(1)}
        )
    )
    return with_group_totals(
        phones,
        ["component"],
        "phone",
        group_phone=(F.min, "phone"),
        group_size=(F.sum, "phones"),
        group_orders=(F.sum, "orders"),
        group_revenue=(F.sum, "revenue"),
    ).selectExpr(
        "phone",
        "group_phone",
        "group_size",
        "coalesce(group_orders, 0) AS group_orders",
        "CAST(coalesce(group_revenue, 0) AS DECIMAL(28, 2)) AS group_revenue",
    )
