"""Tests for response curves and budget allocation, on synthetic shops with known ground truth."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from shopledger.models import queries
from shopledger.models.spend import (
    allocate_budget,
    fit_linear_response,
    fit_response_curves,
)
from shopledger.schemas import COST_PER_DAY
from tests.support import data_dir, make_df, rows_of

RESPONSE_CURVE_SCHEMA = {
    "shop": "string",
    "source": "string",
    "carry_over": "double",
    "curvature": "double",
    "gain": "double",
}
DAYS = [date(2019, 1, 1) + timedelta(n) for n in range(304)]


def test_linear_fit_is_null_or_flat_for_degenerate_shops(spark):
    spend = {
        "one day": [5],
        "same spend": [5, 5],
        "no orders": [1, 2, None],
        "rising": [1, 3],
    }
    costs = [
        (DAYS[n], "s", cost, shop)
        for shop in spend
        for n, cost in enumerate(spend[shop])
    ]
    facts = [{"project_name": "rising", "created_at": DAYS[1]}] * 2
    linear_fits = fit_linear_response(
        make_df(spark, "stored_order_sales", facts), make_df(spark, COST_PER_DAY, costs)
    )
    assert rows_of(linear_fits) == [
        ("no orders", 2, 0.0, 0.0, None),
        ("one day", 1, None, None, None),
        ("rising", 2, -0.5, 0.5, 1.0),
        ("same spend", 2, None, None, None),
    ]


def test_recovers_adstock_and_saturation_parameters(spark):
    true_params = {
        "instant": (0.0, 0.75, 0.3),
        "lasting": (0.6, 0.5, 3.0),
        "useless": (0.0, 0.5, 0.0),
    }
    rng, costs, attributions = random.Random(0), [], []
    for source, (carry_over, curvature, gain) in true_params.items():
        spend = [rng.choice([0, 20, 100, 400, 900]) for _ in DAYS]
        for n, day in enumerate(DAYS):
            lagged_spend = spend[n::-1]
            adstock = np.average(
                lagged_spend, weights=carry_over ** np.arange(len(lagged_spend))
            )
            order_count = round(rng.uniform(1, 3) + gain * adstock**curvature)
            costs.append((day, source, spend[n], "shop"))
            attributions += [
                (day, f"{source} {n} {k}", source, "shop") for k in range(order_count)
            ]
    costs += [(day, "constant", 7, "shop") for day in DAYS] + [
        (DAYS[0], "new", 1, "shop")
    ]
    facts = [
        {"created_at": row[0], "order_number": row[1], "project_name": "shop"}
        for row in attributions
    ]
    curves = fit_response_curves(
        make_df(spark, "stored_order_sales", facts),
        make_df(spark, "stored_order_source", attributions),
        make_df(spark, COST_PER_DAY, costs),
    )
    fitted_params = {source: tuple(curve) for _, source, *curve in rows_of(curves)}
    assert fitted_params.keys() == true_params.keys()
    assert fitted_params["instant"] == pytest.approx(true_params["instant"], rel=0.02)
    assert fitted_params["lasting"] == pytest.approx(true_params["lasting"], rel=0.02)
    assert fitted_params["useless"][2] == pytest.approx(0, abs=0.1)


def test_fits_channels_with_short_history_or_carry_over_beyond_two_weeks(spark):
    spend = {"young": [0, 100, 400, 0, 900, 100], "pulsed": [40_000, *[0] * 39] * 7}
    costs, attributions = [], []
    for source, carry_over in (("young", 0.0), ("pulsed", 0.8)):
        for n, amount in enumerate(spend[source]):
            adstock = np.average(
                spend[source][n::-1], weights=carry_over ** np.arange(n + 1)
            )
            costs.append((DAYS[n], source, amount, "shop"))
            order_indices = range(round(adstock**0.5))
            attributions += [
                (DAYS[n], f"{source} {n} {k}", source, "shop") for k in order_indices
            ]
    facts = [
        {"created_at": row[0], "order_number": row[1], "project_name": "shop"}
        for row in attributions
    ]
    curves = fit_response_curves(
        make_df(spark, "stored_order_sales", facts),
        make_df(spark, "stored_order_source", attributions),
        make_df(spark, COST_PER_DAY, costs),
    )
    assert rows_of(curves) == [
        ("shop", "pulsed", 0.8, 0.5, pytest.approx(1, rel=0.005)),
        ("shop", "young", 0.0, 0.5, pytest.approx(1)),
    ]


def test_allocation_matches_exhaustive_search_optimum(spark):
    curves = [("shop", "strong", 0, 0.5, 1.2), ("shop", "weak", 0, 0.5, 1.0)]
    sources = ("strong", "unfitted", "weak")
    costs = [(day, source, 100, "shop") for day in DAYS for source in sources]
    costs.append((DAYS[0], "given up", 100, "shop"))
    allocation = allocate_budget(
        make_df(spark, RESPONSE_CURVE_SCHEMA, curves),
        make_df(spark, COST_PER_DAY, costs),
    )
    paused, strong, unfitted, weak = allocation.orderBy("source").collect()
    assert (paused.current_budget, paused.proposed_budget, paused.extra_orders) == (
        0,
        0,
        0,
    )
    assert (strong.month, strong.current_budget) == (date(2019, 11, 1), 3_000)
    assert (unfitted.proposed_budget, unfitted.extra_orders) == (3_000, 0)
    assert strong.proposed_budget + weak.proposed_budget == pytest.approx(6_000)
    max_uplift = max(
        30 * (1.2 * daily**0.5 + (200 - daily) ** 0.5 - 22) for daily in range(50, 151)
    )
    assert strong.extra_orders + weak.extra_orders == pytest.approx(
        max_uplift, rel=0.02
    )


def test_allocation_preserves_shop_budgets_with_non_negative_uplift(spark):
    allocation = queries.ad_budget_allocation(spark, data_dir("sf0.01")).toPandas()
    shop_totals = allocation.groupby("shop")[
        ["current_budget", "proposed_budget", "extra_orders"]
    ].sum()
    assert np.allclose(
        shop_totals.proposed_budget, shop_totals.current_budget, atol=0.05
    )
    assert (
        shop_totals.extra_orders >= -1e-3
    ).all() and shop_totals.extra_orders.sum() > 0
    assert (
        (allocation.proposed_budget / allocation.current_budget)
        .between(0.499, 1.501)
        .all()
    )
