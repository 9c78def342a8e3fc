"""Product reports over order lines. Each line counts as one unit, regardless of its status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.numbers import safe_ratio
from shopledger.functions.times import month_of
from shopledger.operators.pairs import count_cooccurrences
from shopledger.operators.ranking import compute_running_totals
from shopledger.session import checkpointed

VARIANT_ID_COLUMN = "item_modification_id"


def find_best_sellers(lines: DataFrame, orders: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` variants by units per shop and month, breaking ties by lowest id."""
    valid_orders = orders.filter(
        "created_at IS NOT NULL AND shop_id IS NOT NULL"
    ).select(F.col("id").alias("order_id"), "shop_id", month_of("created_at"))
    rank_window = Window.partitionBy("shop_id", "month").orderBy(
        F.desc("units"), VARIANT_ID_COLUMN
    )
    return (
        lines.filter(f"{VARIANT_ID_COLUMN} IS NOT NULL")
        .groupBy("order_id", VARIANT_ID_COLUMN)
        .count()
        .join(valid_orders, "order_id")
        .groupBy("shop_id", "month", VARIANT_ID_COLUMN)
        .agg(F.sum("count").alias("units"), F.count("*").alias("order_count"))
        # Spark also applies the rank limit before the shuffle, so no task gets a whole catalogue.
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(f"rank <= {top_n}")
        .select("shop_id", "month", "rank", VARIANT_ID_COLUMN, "units", "order_count")
    )


def classify_variants_by_cost(
    lines: DataFrame, variants: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank variants by the total cost of units ordered and assign an ABC classification.

    A variant is class A if higher-ranked variants make up less than ``a_percent`` of total cost.
    """
    costs = (
        lines.groupBy(VARIANT_ID_COLUMN)
        .agg(F.count("*").alias("units"))
        .join(
            variants.filter("prime_cost > 0").withColumnRenamed(
                "id", VARIANT_ID_COLUMN
            ),
            VARIANT_ID_COLUMN,
        )
        .selectExpr(
            VARIANT_ID_COLUMN,
            "units",
            "CAST(units * prime_cost AS DECIMAL(38, 2)) AS total_cost",
        )
    )
    ranked, grand_totals = compute_running_totals(
        costs,
        [F.desc("total_cost"), VARIANT_ID_COLUMN],
        {"rank": "1", "cost_so_far": "total_cost"},
    )
    overall_cost = grand_totals["cost_so_far"]
    scaled_prior_cost = "(cost_so_far - total_cost) * 100"
    return ranked.select(
        *costs.columns,
        "rank",
        safe_ratio("cost_so_far", str(overall_cost)).alias("cumulative_share"),
        F.expr(
            f"""CASE WHEN {scaled_prior_cost} < {overall_cost} * {a_percent} THEN 'A'
                     WHEN {scaled_prior_cost} < {overall_cost} * {b_percent} THEN 'B' ELSE 'C' END AS cost_class"""
        ),
    )


def find_frequent_variant_pairs(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Return variant pairs found in at least ``min_baskets`` orders, with confidence and lift."""
    basket_items = checkpointed(
        lines.selectExpr("order_id AS group_id", f"{VARIANT_ID_COLUMN} AS item")
        .dropna()
        .distinct()
    )
    basket_count = basket_items.select("group_id").distinct().count()
    pairs = count_cooccurrences(basket_items, min_baskets)
    return pairs.toDF(
        "variant_a", "variant_b", "together", "baskets_a", "baskets_b"
    ).selectExpr(
        "*",
        "together / baskets_a AS confidence",
        f"together * {basket_count}D / (CAST(baskets_a AS DOUBLE) * baskets_b) AS lift",
    )
