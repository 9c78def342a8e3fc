"""Report entry points, each taking a Spark session and a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators.customers import compute_customer_totals
from shopledger.operators.marketing_feed import (
    explode_costs,
    get_latest_day_records,
    get_dated_costs,
    extract_day_records,
    decode_marketing,
)
from shopledger.operators.order_facts import order_facts
from shopledger.plans.queries import DAY_AFTER_STOP, EXTRACTED_AT, FIRST_ORDER_TIME
from shopledger.reports import advertising, calls, customers, products, sales
from shopledger.sources.datasets import Dataset


def sales_to_date(
    spark: SparkSession, data_dir: str, report_date: date = date(2020, 8, 29)
) -> DataFrame:
    """Compare daily, month-to-date and year-to-date sales with the prior year."""
    facts = Dataset(spark, data_dir).read("stored_order_sales")
    return sales.compare_to_date_sales(facts, report_date)


def sales_moving_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per shop, with 7-day, 28-day and year-to-date totals."""
    return sales.compute_rolling_totals(
        Dataset(spark, data_dir).read("stored_order_sales")
    )


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each shop's monthly orders by status to show cancellation and return rates."""
    return sales.compute_status_mix(Dataset(spark, data_dir).read("stored_order_sales"))


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of order totals by shop and year."""
    return sales.estimate_order_value_quantiles(
        Dataset(spark, data_dir).read("stored_order_sales")
    )


def top_variants(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most ordered product variants for each shop and month."""
    dataset = Dataset(spark, data_dir)
    return products.find_best_sellers(
        dataset.read("crm_item_order"), dataset.read("crm_orders"), count
    )


def variant_cost_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis on each variant's share of the cost of goods ordered."""
    dataset = Dataset(spark, data_dir)
    return products.classify_variants_by_cost(
        dataset.read("crm_item_order"), dataset.read("crm_item_modification")
    )


def variant_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find pairs of product variants that are ordered together, with confidence and lift."""
    return products.find_frequent_variant_pairs(
        Dataset(spark, data_dir).read("crm_item_order"), min_baskets
    )


def customer_value_scores(
    spark: SparkSession, data_dir: str, today: date = DAY_AFTER_STOP.date()
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    facts = Dataset(spark, data_dir).read("stored_order_sales")
    return customers.compute_rfm_scores(compute_customer_totals(facts, today))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue over time for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(
        Dataset(spark, data_dir).read("stored_order_sales")
    )


def shop_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers shared by each pair of shops."""
    return customers.compute_shop_overlap(
        Dataset(spark, data_dir).read("stored_order_sales")
    )


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by shop and period. Counts are not additive across periods."""
    return customers.estimate_distinct_customers(
        Dataset(spark, data_dir).read("stored_order_sales")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve phone numbers linked by contact records into customers, with their order totals."""
    dataset = Dataset(spark, data_dir)
    return customers.resolve_customer_identities(
        dataset.read("stored_calls"), dataset.read("stored_order_sales")
    )


def shop_daily_profit(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Compute profit by shop and day directly from the CRM and raw marketing responses."""
    dataset = Dataset(spark, data_dir)
    day_records = get_latest_day_records(
        extract_day_records(decode_marketing(dataset.responses("marketing_responses")))
    )
    facts = order_facts(dataset.crm(FIRST_ORDER_TIME, as_of))
    return advertising.compute_daily_profit(facts, explode_costs(day_records))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its first-touch and last-touch traffic sources."""
    dataset = Dataset(spark, data_dir)
    return advertising.attribute_orders(
        dataset.read("stored_order_sales"), dataset.read("stored_order_source")
    )


def source_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on ad spend (ROAS) by shop, month and traffic source."""
    dataset = Dataset(spark, data_dir)
    return advertising.return_on_spend(
        dataset.read("stored_order_sales"),
        dataset.read("stored_order_source"),
        get_dated_costs(dataset.read("stored_cost_per_day")),
    )


def customer_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's cost per new customer and the revenue from their first 90 days."""
    dataset = Dataset(spark, data_dir)
    return advertising.compute_acquisition_cost(
        dataset.read("stored_order_sales"),
        get_dated_costs(dataset.read("stored_cost_per_day")),
    )


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a shop's spend on a traffic source exceeded 3x its trailing median."""
    costs = get_dated_costs(Dataset(spark, data_dir).read("stored_cost_per_day"))
    return advertising.detect_cost_spikes(costs)


def call_line_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily service-level metrics for each phone line."""
    return calls.compute_line_service_metrics(
        Dataset(spark, data_dir).read("stored_calls")
    )


def call_wait_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th and 95th percentiles of caller wait time by hour of the week."""
    return calls.estimate_wait_quantiles(Dataset(spark, data_dir).read("stored_calls"))


def agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's monthly workload, ranked by talk time."""
    return calls.compute_agent_workload(Dataset(spark, data_dir).read("stored_calls"))


def missed_call_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from each missed call to a callback or answered call within 24 hours."""
    return calls.compute_callback_delays(Dataset(spark, data_dir).read("stored_calls"))


def call_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent calls by line and day, for capacity and shift planning."""
    return calls.compute_peak_concurrency(Dataset(spark, data_dir).read("stored_calls"))


def caller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each caller's redials and count the attempts until a call is answered."""
    return calls.sessionize_calls(Dataset(spark, data_dir).read("stored_calls"))


def order_preceding_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the latest call, line and agent in the preceding 24 hours."""
    dataset = Dataset(spark, data_dir)
    return calls.match_calls_before_orders(
        dataset.read("stored_order_sales"), dataset.read("stored_calls")
    )


def frequent_callers_approx(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find phone numbers with a large share of incoming calls, such as autodiallers."""
    return calls.find_frequent_callers(
        Dataset(spark, data_dir).read("stored_calls"), share
    )
