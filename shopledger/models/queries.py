"""Model entry points. Each takes a SparkSession and a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopledger.models.attribution import compute_removal_effects
from shopledger.models.cancellations import predict_cancel_probabilities
from shopledger.models.forecasts import forecast_calls, forecast_orders
from shopledger.models.name_matching import match_names, build_named_orders
from shopledger.models.recommendations import recommend_variants
from shopledger.models.repeat_orders import repeat_probabilities
from shopledger.models.segments import segment_customers
from shopledger.models.spend import (
    allocate_budget,
    fit_linear_response,
    fit_response_curves,
)
from shopledger.operators.customers import compute_customer_totals
from shopledger.operators.marketing_feed import get_dated_costs
from shopledger.plans.queries import DAY_AFTER_STOP
from shopledger.sources.datasets import Dataset


def order_cancel_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 12, 1)
) -> DataFrame:
    """Predict the cancellation probability of each order created on or after ``cutoff``."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.read("crm_orders")
    statuses = dataset.read("crm_order_status")
    return predict_cancel_probabilities(orders, statuses, cutoff)


def customer_repeat_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2020, 3, 1),
    horizon_days: int = 180,
) -> DataFrame:
    """Predict each customer's probability of reordering in the ``horizon_days`` from ``cutoff``."""
    facts = Dataset(spark, data_dir).read("stored_order_sales")
    return repeat_probabilities(facts, cutoff, horizon_days)


def shop_order_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 8, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast each shop's daily orders, four weeks ahead by default."""
    return forecast_orders(
        Dataset(spark, data_dir).read("stored_order_sales"), first_day, days
    )


def call_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 6, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast hourly incoming calls for shift planning, four weeks ahead by default."""
    return forecast_calls(
        Dataset(spark, data_dir).read("stored_calls"), first_day, days
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    today: date = DAY_AFTER_STOP.date(),
    segments: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    facts = Dataset(spark, data_dir).read("stored_order_sales")
    return segment_customers(compute_customer_totals(facts, today), segments)


def variant_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2021, 1, 1), count: int = 10
) -> DataFrame:
    """Recommend the variants most popular with each customer's peers, excluding past purchases."""
    dataset = Dataset(spark, data_dir)
    lines = dataset.read("crm_item_order")
    orders = dataset.read("crm_orders")
    return recommend_variants(lines, orders, cutoff, count)


def source_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of delivered orders each shop would lose without each traffic source."""
    dataset = Dataset(spark, data_dir)
    return compute_removal_effects(
        dataset.read("stored_order_source"), dataset.read("stored_order_sales")
    )


def spend_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of daily orders on daily advertising spend for each shop."""
    dataset = Dataset(spark, data_dir)
    costs = get_dated_costs(dataset.read("stored_cost_per_day"))
    return fit_linear_response(dataset.read("stored_order_sales"), costs)


def ad_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each shop's budget for next month by source, modelling lag and diminishing returns."""
    dataset = Dataset(spark, data_dir)
    costs = get_dated_costs(dataset.read("stored_cost_per_day"))
    facts = dataset.read("stored_order_sales")
    attribution = dataset.read("stored_order_source")
    return allocate_budget(fit_response_curves(facts, attribution, costs), costs)


def client_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders without a usable phone number to known customers by name."""
    dataset = Dataset(spark, data_dir)
    return match_names(
        build_named_orders(
            dataset.read("crm_orders"), dataset.read("stored_order_sales")
        )
    )
