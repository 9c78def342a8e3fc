"""Order and customer aggregates shared by the reports and models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.numbers import money_sum
from shopledger.functions.phones import is_customer


def get_customer_orders(facts: DataFrame) -> DataFrame:
    """Return the orders of known customers, dropping duplicate fact rows."""
    return facts.filter(is_customer()).distinct()


def compute_customer_totals(facts: DataFrame, today: date) -> DataFrame:
    """Compute days since the latest order, order count and revenue for each customer."""
    return (
        get_customer_orders(facts)
        .groupBy("phone_key")
        .agg(
            F.datediff(F.lit(today), F.max("created_at")).alias("recency_days"),
            F.count("*").alias("order_count"),
            money_sum("order_sum").alias("revenue"),
        )
    )


def aggregate_daily_sales(facts: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by shop and day, after dropping duplicate fact rows."""
    return (
        facts.distinct()
        .groupBy("project_name", F.to_date("created_at").alias("day"))
        .agg(F.count("*").alias("order_count"), money_sum("order_sum").alias("revenue"))
    )
