"""Tests that evaluate the models on held-out data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopledger.functions.times import to_epoch
from shopledger.models import queries, recommendations
from shopledger.models.cancellations import predict_cancel_probabilities
from shopledger.models.forecasts import Pattern, forecast_calls, forecast_orders
from shopledger.models.recommendations import recommend_variants
from shopledger.models.repeat_orders import repeat_probabilities
from shopledger.models.segments import MEASURES, segment_customers
from shopledger.operators.sql import (
    DISTINCT_CALLS,
    DISTINCT_ORDERS,
    IS_CUSTOMER,
    epoch_to_timestamp,
)
from shopledger.reports.sql import CUSTOMER_VALUE_SCORES
from shopledger.sources.datasets import Dataset
from tests.support import (
    assert_same_rows,
    data_dir,
    connect_duckdb,
    make_df,
    rows_of,
    collect_values,
)

SCALES = ["sf0.01", "sf0.1"]
CUSTOMER_TOTALS_SCHEMA = {
    "phone_key": "string",
    "recency_days": "int",
    "order_count": "bigint",
    "revenue": "decimal(18,2)",
}


def query_duckdb(scale, statement):
    with connect_duckdb(data_dir(scale)) as connection:
        return connection.sql(statement).fetchall()


def roc_auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("scale", SCALES)
def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, scale):
    scored = dict(queries.order_cancel_model(spark, data_dir(scale)).collect())
    statuses = dict(
        query_duckdb(
            scale,
            """SELECT o.id, slug FROM crm_orders o LEFT JOIN crm_order_status s ON s.id = status_id
               WHERE created_at >= '2020-12-01'""",
        )
    )
    assert scored.keys() == statuses.keys()
    assert all(0 <= probability <= 1 for probability in scored.values())
    closed_ids = [
        key for key in scored if statuses[key] in ("cancelled", "delivered", "returned")
    ]
    probabilities = [scored[key] for key in closed_ids]
    labels = [statuses[key] == "cancelled" for key in closed_ids]
    assert roc_auc(probabilities, labels) >= 0.63
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)


def test_cancellation_scores_ignore_statuses_of_scored_orders(spark):
    dataset = Dataset(spark, data_dir("sf0.001"))
    cutoff = date(2020, 12, 1)
    orders = dataset.read("crm_orders")
    statuses = dataset.read("crm_order_status")
    relabeled_orders = orders.withColumn(
        "status_id", F.expr("IF(to_date(created_at) >= '2020-12-01', 6, status_id)")
    )
    assert rows_of(
        predict_cancel_probabilities(relabeled_orders, statuses, cutoff)
    ) == rows_of(predict_cancel_probabilities(orders, statuses, cutoff))


def test_cancellation_probability_defaults_to_half_without_history(spark):
    orders = make_df(
        spark, "crm_orders", [{"id": 1, "created_at": "2021-01-01"}, {"id": 2}]
    )
    scored = predict_cancel_probabilities(
        orders, make_df(spark, "crm_order_status", []), date(2020, 12, 1)
    )
    assert rows_of(scored) == [(1, 0.5)]


@pytest.mark.parametrize("scale", SCALES)
def test_repeat_order_model_meets_auc_and_calibration_thresholds(spark, scale):
    scored = rows_of(queries.customer_repeat_model(spark, data_dir(scale)))
    actual = query_duckdb(
        scale,
        f"""SELECT phone_key, count(*) FILTER (created_at < '2020-03-01') AS past,
                   bool_or(created_at::DATE - DATE '2020-03-01' BETWEEN 0 AND 179)
            FROM ({DISTINCT_ORDERS}) WHERE {IS_CUSTOMER} GROUP BY 1 HAVING past > 0 ORDER BY 1""",
    )
    assert [row[:2] for row in scored] == [row[:2] for row in actual]
    probabilities = [row[2] for row in scored]
    labels = [row[2] for row in actual]
    assert roc_auc(probabilities, labels) >= 0.74
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.08)


def test_repeat_scores_and_order_forecasts_ignore_orders_after_cutoff(spark):
    facts = Dataset(spark, data_dir("sf0.001")).read("stored_order_sales")
    cutoff = date(2020, 3, 1)
    history = facts.where(F.to_date("created_at") < cutoff)
    for model in (repeat_probabilities, forecast_orders):
        assert_same_rows(
            model(history, cutoff, 180).collect(), model(facts, cutoff, 180).collect()
        )


@pytest.mark.parametrize("scale", SCALES)
def test_order_forecast_beats_seasonal_naive_baseline(spark, scale):
    forecast = rows_of(queries.shop_order_forecast(spark, data_dir(scale)))
    actual = Counter(
        query_duckdb(
            scale, f"SELECT project_name, created_at::DATE FROM ({DISTINCT_ORDERS})"
        )
    )
    cutoff = date(2020, 8, 1)
    shops = sorted({shop for shop, day in actual if shop is not None and day < cutoff})
    assert [row[:2] for row in forecast] == [
        (shop, cutoff + timedelta(offset)) for shop in shops for offset in range(28)
    ]
    model_sse = sum(
        (predicted - actual[shop, day]) ** 2 for shop, day, predicted in forecast
    )
    baseline_sse = sum(
        (
            actual[shop, cutoff + timedelta((day - cutoff).days % 7 - 7)]
            - actual[shop, day]
        )
        ** 2
        for shop, day, _ in forecast
    )
    assert model_sse <= baseline_sse


def test_order_forecast_handles_new_and_inactive_shops(spark):
    facts = make_df(
        spark,
        "stored_order_sales",
        [
            {"project_name": "new", "created_at": "2020-07-31 23:59:59"},
            {"project_name": "closed", "created_at": "1990-01-01"},
            {"project_name": "future", "created_at": "2020-08-01"},
            {"created_at": "2020-07-01"},
        ],
    )
    forecast = rows_of(forecast_orders(facts, date(2020, 8, 1), 1).drop("day"))
    # With add-one smoothing of the weekday counts, Saturday's factor is half of Friday's.
    assert forecast == [
        ("closed", pytest.approx(0)),
        ("new", pytest.approx(0.5, rel=1e-3)),
    ]


@pytest.mark.parametrize("events", [9, 10, 1_000])
def test_forecast_is_near_zero_on_closed_weekday_at_any_volume(spark, events):
    monday = date(2020, 6, 1)
    history = spark.range(70 * events).selectExpr("id", f"id div {events} + 1 AS age")
    history = history.where("age % 7 != 1").selectExpr(
        "id",
        "'shop' AS project_name",
        f"timestampadd(DAY, -age, TIMESTAMP_NTZ '{monday}') AS created_at",
        f"{to_epoch(datetime(2020, 6, 1))} - age * 86400 AS start",
        *(
            "string(id) AS entry_id",
            "'' AS from_number",
            "'' AS to_number",
            "'in' AS call_type",
        ),
    )
    orders = [row[2] for row in rows_of(forecast_orders(history, monday, 7))]
    calls = np.reshape(
        [row[1] for row in rows_of(forecast_calls(history, monday, 7))], (7, 24)
    )
    for week in (orders, calls.sum(axis=1).tolist()):
        assert week[:6] == pytest.approx([events] * 6, rel=0.01) and week[6] < 0.15


def test_weekly_seasonality_is_fitted_on_full_history(spark):
    counts = make_df(spark, {"age": "int", "events": "bigint"}, [(1, 5), (2_000, 500)])
    assert Pattern.fit(counts).weekday_factors.argmax() == 2_000 % 7


@pytest.mark.parametrize("scale", SCALES)
def test_call_forecast_beats_seasonal_naive_baseline(spark, scale):
    forecast = dict(queries.call_volume_forecast(spark, data_dir(scale)).collect())
    hours_sql = f"SELECT date_trunc('hour', {epoch_to_timestamp('start')}) FROM ({DISTINCT_CALLS})"
    actual = Counter(
        hour for (hour,) in query_duckdb(scale, f"{hours_sql} WHERE call_type = 'in'")
    )
    hours = [
        datetime(2020, 6, 1) + timedelta(hours=offset) for offset in range(-168, 672)
    ]
    assert sorted(forecast) == hours[168:]
    model_sse = sum((forecast[hour] - actual[hour]) ** 2 for hour in forecast)
    baseline_sse = sum(
        (actual[hours[index % 168]] - actual[hour]) ** 2
        for index, hour in enumerate(hours)
    )
    assert model_sse <= 0.9 * baseline_sse
    assert sum(forecast.values()) == pytest.approx(
        sum(actual[hour] for hour in forecast), rel=0.3
    )


def test_call_forecast_tolerates_missing_days_and_ignores_calls_after_cutoff(spark):
    cutoff = datetime(2020, 6, 1)
    starts = [
        to_epoch(cutoff - timedelta(age) + timedelta(hours=9, seconds=call))
        for age in range(-3, 29)
        if age not in (2, 3)
        for call in range(20 if age > 0 else 99)
    ]
    calls = [
        {"id": n, "start": start, "call_type": "in"} for n, start in enumerate(starts)
    ]
    forecast = dict(
        forecast_calls(
            make_df(spark, "stored_calls", calls), cutoff.date(), 7
        ).collect()
    )
    morning_calls = [
        forecast[cutoff + timedelta(offset, hours=9)] for offset in range(7)
    ]
    assert sum(morning_calls) == pytest.approx(sum(forecast.values()), rel=0.01)
    assert morning_calls[:4] == pytest.approx([20] * 4, rel=0.02)
    # One in four Fridays and Saturdays has no data, which would lower a simple mean to 15.
    assert min(morning_calls) > 17


def test_call_forecast_without_history_is_zero(spark):
    forecast = forecast_calls(
        make_df(spark, "stored_calls", [{"id": 1}]), date(2020, 6, 1), 2
    )
    assert collect_values(forecast, "expected_calls") == [0.0] * 48


@pytest.mark.parametrize("scale", ["sf0.001", *SCALES])
def test_segments_converge_with_low_within_cluster_variance(spark, scale):
    result = queries.customer_segments(spark, data_dir(scale)).collect()
    totals = query_duckdb(
        scale,
        f"SELECT {', '.join(CUSTOMER_TOTALS_SCHEMA)} FROM ({CUSTOMER_VALUE_SCORES})",
    )
    assert_same_rows([row[:4] for row in result], totals)
    log_features = np.log1p(
        [[max(float(row[name]), 0) for name in MEASURES] for row in result]
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = np.array([row.segment for row in result])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5])
def test_up_to_k_distinct_points_get_separate_segments(spark, distinct_points):
    revenues = [
        1 + n for n in range(distinct_points) for _ in range(300 if n == 0 else 1)
    ]
    totals = make_df(
        spark,
        CUSTOMER_TOTALS_SCHEMA,
        [(str(n), -2, 1, revenue) for n, revenue in enumerate(revenues)],
    )
    assignments = set(rows_of(segment_customers(totals, 5), "revenue", "segment"))
    assert assignments == {(1 + n, n) for n in range(distinct_points)}


@pytest.mark.parametrize("scale", SCALES)
def test_recommendations_beat_popularity_baseline(spark, scale):
    purchased = defaultdict(set)
    held_out = defaultdict(set)
    for phone, variant, is_before_cutoff in query_duckdb(
        scale,
        f"""SELECT phone_key, item_modification_id, created_at < '2021-01-01'
            FROM crm_item_order JOIN crm_orders o ON o.id = order_id
            WHERE {IS_CUSTOMER} AND item_modification_id IS NOT NULL AND created_at IS NOT NULL""",
    ):
        (purchased if is_before_cutoff else held_out)[phone].add(variant)
    recommended = defaultdict(list)
    for phone, rank, variant in rows_of(
        queries.variant_recommendations(spark, data_dir(scale))
    ):
        recommended[phone].append(variant)
        assert rank == len(recommended[phone])
    assert recommended.keys() == purchased.keys()
    assert all(
        len(set(recommended[phone]) - purchased[phone]) == 10 for phone in purchased
    )

    buyer_counts = Counter(
        variant for variants in purchased.values() for variant in variants
    )
    by_popularity = sorted(
        buyer_counts, key=lambda variant: (-buyer_counts[variant], variant)
    )
    hits = baseline_hits = 0
    for phone, variants in purchased.items():
        best_sellers = [
            v for v in by_popularity[: len(variants) + 10] if v not in variants
        ][:10]
        hits += not held_out[phone].isdisjoint(recommended[phone])
        baseline_hits += not held_out[phone].isdisjoint(best_sellers)
    assert hits >= 1.2 * baseline_hits


def test_recommendations_are_limited_to_unpurchased_variants_and_ignore_orders_after_cutoff(
    spark,
):
    orders = make_df(
        spark,
        "crm_orders",
        [
            {"id": 1, "phone_key": "has all", "created_at": "2020-01-01", "shop_id": 1},
            {"id": 2, "phone_key": "has one", "created_at": "2020-01-01"},
            {"id": 3, "phone_key": "has one", "created_at": "2021-01-01"},
            {"id": 4, "phone_key": "0000000000", "created_at": "2020-01-01"},
        ],
    )
    purchases = [
        (1, 7),
        (1, 8),
        (1, 9),
        (2, 8),
        (2, 8),
        (2, None),
        (3, 9),
        (3, 5),
        (4, 6),
    ]
    lines = make_df(
        spark, "crm_item_order", [(n, *line) for n, line in enumerate(purchases)]
    )
    recommended = recommend_variants(lines, orders, date(2021, 1, 1), 10)
    assert rows_of(recommended) == [("has one", 1, 7), ("has one", 2, 9)]


def test_recommendations_are_independent_of_ranking_page_size(spark, monkeypatch):
    expected = rows_of(queries.variant_recommendations(spark, data_dir("sf0.001")))
    monkeypatch.setattr(recommendations, "_PAGE", 2)
    monkeypatch.setattr(recommendations, "_PAGES_PER_TASK", 8)
    assert (
        rows_of(queries.variant_recommendations(spark, data_dir("sf0.001"))) == expected
    )


def test_recommendation_partitions_scale_with_row_count(spark, monkeypatch):
    orders = spark.range(6_000).selectExpr(
        "id",
        "string(id) AS phone_key",
        "TIMESTAMP_NTZ '2020-01-01' AS created_at",
        "1L AS shop_id",
    )
    lines = orders.selectExpr("id AS order_id", "id AS item_modification_id")
    original_checkpointed = recommendations.checkpointed
    partition_sizes = []

    def checkpoint_and_record_sizes(df):
        result = original_checkpointed(df)
        if {"profile", "place"} <= set(result.columns):
            partition_sizes.extend(
                collect_values(result.groupBy(F.spark_partition_id()).count(), "count")
            )
        return result

    monkeypatch.setattr(recommendations, "checkpointed", checkpoint_and_record_sizes)
    monkeypatch.setattr(recommendations, "_ROWS_PER_TASK", 5_000, raising=False)
    recommended = recommend_variants(lines, orders, date(2021, 1, 1), 1)
    assert_same_rows(
        recommended.collect(), [(str(n), 1, int(n == 0)) for n in range(6_000)]
    )
    assert max(partition_sizes) <= 5_000
