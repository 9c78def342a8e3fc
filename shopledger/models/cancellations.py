"""Predict order cancellations well before they appear in a restatement."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.phones import is_customer
from shopledger.functions.times import midnight_lit
from shopledger.models.logistic import fit_probability
from shopledger.operators.keys import join_null_safe
from shopledger.operators.order_facts import with_status_name
from shopledger.session import checkpointed

# Smoothing strength: at this many orders, a shop's or hour's rate has the same weight as the global rate.
PRIOR_ORDERS = 100

FEATURES = (
    "ln(1 + greatest(order_sum, 0))",
    "(order_sum > 0) IS NOT TRUE",
    "(dop_trata > 0) IS TRUE",
    "first_order IS NULL",
    "(created_at > first_order) IS TRUE",
    "shop_id_risk",
    "hour_risk",
)


def predict_cancel_probabilities(
    orders: DataFrame, statuses: DataFrame, cutoff: date
) -> DataFrame:
    """Score orders created on or after ``cutoff``, training on earlier orders with a final status.

    The features are the order's total and extra expense, whether its customer is unknown, new or
    returning, and the historical cancellation rates for its shop and hour of day.
    """
    label = F.expr(
        """CASE WHEN is_new THEN NULL WHEN order_status = 'cancelled' THEN true
                WHEN order_status IN ('delivered', 'returned') THEN false END"""
    )
    labelled_orders = (
        with_status_name(orders.filter("created_at IS NOT NULL"), statuses)
        .withColumn("is_new", F.col("created_at") >= midnight_lit(cutoff))
        .withColumns({"cancelled": label, "hour": F.hour("created_at")})
    )
    label_counts = checkpointed(
        labelled_orders.groupBy("shop_id", "hour").agg(
            F.count("cancelled").alias("settled"), F.count_if("cancelled").alias("lost")
        )
    )
    global_rate = label_counts.selectExpr(
        "coalesce((sum(lost) + 1) / (sum(settled) + 2), 0.5)"
    ).first()[0]
    first_orders = checkpointed(
        orders.filter(is_customer())
        .groupBy("phone_key")
        .agg(F.expr("min(created_at) first_order"))
    )
    features = labelled_orders.join(first_orders, "phone_key", "left").drop(
        "order_number", "client_name"
    )
    for category in ("shop_id", "hour"):
        features = _with_target_encoding(features, label_counts, category, global_rate)
    features = checkpointed(features)
    probability = fit_probability(
        features.filter("cancelled IS NOT NULL"), FEATURES, "cancelled"
    )
    return features.filter("is_new").select(
        F.col("id").alias("order_id"), probability.alias("cancel_probability")
    )


def _with_target_encoding(
    df: DataFrame, counts: DataFrame, category: str, global_rate: float
) -> DataFrame:
    """Add a leave-one-out target encoding of ``category``: the smoothed log-odds of cancellation."""
    totals = counts.groupBy(category).agg(
        F.expr("sum(settled) settled"), F.expr("sum(lost) lost")
    )
    positives = f"lost - IF(cancelled, 1, 0) + {PRIOR_ORDERS * global_rate}D"
    negatives = f"settled - lost - IF(NOT cancelled, 1, 0) + {PRIOR_ORDERS * (1 - global_rate)}D"
    return join_null_safe(df, totals, [category]).selectExpr(
        "* EXCEPT (settled, lost)",
        f"ln(({positives}) / ({negatives})) AS {category}_risk",
    )
