"""Tests for Markov attribution removal effects against a brute-force solve of each removal."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest

from shopledger.models import queries
from shopledger.models.attribution import compute_removal_effects
from tests.support import assert_same_rows, data_dir, connect_duckdb, make_df, rows_of

START, WON, LOST = object(), object(), object()


def conversion_probability(paths, removed=None):
    transitions = Counter(pair for path in paths for pair in pairwise(path))
    states = list({START, WON, *(state for pair in transitions for state in pair)})
    matrix = np.zeros((len(states), len(states)))
    for (state, next_state), count in transitions.items():
        matrix[states.index(state), states.index(next_state)] = (
            0 if state == removed else count
        )
    matrix[states.index(WON), states.index(WON)] = 1
    matrix /= np.maximum(matrix.sum(axis=1, keepdims=True), 1)
    return float(
        np.linalg.matrix_power(matrix, 4_096)[states.index(START), states.index(WON)]
    )


def brute_force_attribution(input_dir):
    with connect_duckdb(input_dir) as connection:
        journeys = connection.sql("""SELECT shop, list(source ORDER BY date, source),
                      EXISTS (FROM stored_order_sales WHERE order_status = 'delivered'
                              AND project_name = shop AND order_number = order_id)
               FROM (SELECT DISTINCT * FROM stored_order_source WHERE COLUMNS(*) IS NOT NULL)
               GROUP BY shop, order_id""").fetchall()
    paths_by_shop = defaultdict(list)
    for shop, sources, delivered in journeys:
        paths_by_shop[shop].append([START, *sources, WON if delivered else LOST])
    for shop, paths in paths_by_shop.items():
        base_rate = conversion_probability(paths)
        for source, count in Counter(
            s for path in paths for s in set(path[1:-1])
        ).items():
            rate_without = conversion_probability(paths, source)
            yield shop, source, count, base_rate, rate_without, (
                1 - rate_without / base_rate if base_rate else None
            )


@pytest.mark.parametrize("scale", ["sf0.01", "awkward"])
def test_removal_effects_match_brute_force(spark, awkward_dir, scale):
    input_dir = awkward_dir if scale == "awkward" else data_dir(scale)
    assert_same_rows(
        queries.source_removal_effects(spark, input_dir).collect(),
        brute_force_attribution(input_dir),
    )


@pytest.mark.parametrize("max_sources_per_task", [500, 1])
def test_both_solvers_handle_self_loops_and_return_exact_zeros(
    spark, max_sources_per_task
):
    paths = {
        **{("a", f"won {n}"): ["gate"] for n in range(7)},
        ("a", "won late"): ["gate", "gate", "side"],
        ("a", "lost"): ["dead end"],
        ("a", "lost too"): ["dead end"],
        ("never", "lost"): ["success", ""],
    }
    touchpoints = [
        (f"2020-01-0{step + 1}", order, source, shop)
        for (shop, order), path in paths.items()
        for step, source in enumerate(path)
    ]
    facts = [
        {"project_name": shop, "order_number": order, "order_status": "delivered"}
        for shop, order in paths
        if order.startswith("won")
    ]
    effects = compute_removal_effects(
        make_df(
            spark,
            "stored_order_source",
            touchpoints * 2 + [(None, "lost", "undated", "a")],
        ),
        make_df(spark, "stored_order_sales", facts * 2),
        max_sources_per_task,
    )
    base_rate = pytest.approx(0.8)
    assert rows_of(effects) == [
        ("a", "dead end", 2, base_rate, base_rate, 0.0),
        ("a", "gate", 8, base_rate, 0.0, 1.0),
        ("a", "side", 1, base_rate, pytest.approx(0.7), pytest.approx(0.125)),
        ("never", "", 1, 0.0, 0.0, None),
        ("never", "success", 1, 0.0, 0.0, None),
    ]


def test_shop_with_600_sources_and_long_path_is_solved_exactly(spark):
    rng, outcomes = random.Random(0), [WON, LOST]
    paths = [
        [START, str(n), str(rng.randrange(600)), rng.choice(outcomes)]
        for n in range(600)
    ]
    paths += [
        [START, *map(str, range(400, 600)), WON],
        [START, *["loop"] * 200, "7", WON],
    ]
    touchpoints = [
        (date(2020, 1, 1) + timedelta(step), str(order), source, "a")
        for order, path in enumerate(paths)
        for step, source in enumerate(path[1:-1])
    ]
    facts = [
        {"project_name": "a", "order_number": order, "order_status": "delivered"}
        for order, path in enumerate(paths)
        if path[-1] is WON
    ]
    effects = compute_removal_effects(
        make_df(spark, "stored_order_source", touchpoints),
        make_df(spark, "stored_order_sales", facts),
    )
    rates = {
        row.source: (row.success_rate, row.rate_without) for row in effects.collect()
    }
    assert len(rates) == 601
    for source in ("0", "7", "450", "99", "loop"):
        expected = conversion_probability(paths), conversion_probability(paths, source)
        assert rates[source] == pytest.approx(expected, rel=1e-9)
