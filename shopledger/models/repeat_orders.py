"""Predict which customers will order again."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.times import ONE_DAY, midnight_lit
from shopledger.models.logistic import fit_probability
from shopledger.operators.customers import get_customer_orders
from shopledger.session import checkpointed

FEATURES = (
    "ln(past_orders)",
    "past_orders > 1",
    "ln(1 + recent_orders)",
    "sqrt(days_since_last)",
    "sqrt(days_since_first)",
    "ln(1 + mean_order)",
)


def repeat_probabilities(
    facts: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict each customer's probability of ordering in the ``horizon_days`` starting at ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, for which the labels are known.
    """
    orders = checkpointed(
        get_customer_orders(
            facts.filter(F.col("created_at") < midnight_lit(cutoff))
        ).select("phone_key", "created_at", "order_sum")
    )
    examples = _build_customer_snapshot(
        orders, cutoff - horizon_days * ONE_DAY, horizon_days
    )
    probability = fit_probability(examples, FEATURES, "ordered_again")
    return _build_customer_snapshot(orders, cutoff, horizon_days).select(
        "phone_key", "past_orders", probability.alias("repeat_probability")
    )


def _build_customer_snapshot(
    orders: DataFrame, snapshot_date: date, lookback_days: int
) -> DataFrame:
    """Build customer features as of the start of ``snapshot_date``, plus the ``ordered_again`` label."""
    return (
        orders.withColumn("age", F.datediff(F.lit(snapshot_date), "created_at"))
        .groupBy("phone_key")
        .agg(
            F.expr("count_if(age > 0) AS past_orders"),
            F.expr(f"count_if(age > 0 AND age <= {lookback_days}) AS recent_orders"),
            F.expr("min(age) FILTER (WHERE age > 0) AS days_since_last"),
            F.expr("max(age) AS days_since_first"),
            F.expr(
                "avg(double(greatest(order_sum, 0))) FILTER (WHERE age > 0) AS mean_order"
            ),
            F.expr("bool_or(age <= 0) AS ordered_again"),
        )
        .filter("past_orders > 0")
    )
