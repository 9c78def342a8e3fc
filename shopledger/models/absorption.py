"""Executor-side solvers for absorbing Markov chains: direct for small chains, tiled for large."""

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = "start"
SUCCESS = "success"
FAILURE = "failure"
RATES_SCHEMA = "shop string, state string, success_rate double, rate_without double"
TILE_KEY = ["shop", "i", "j"]
TILES_SCHEMA = "shop string, i long, j long, tile array<double>"


def solve_chain(transitions: pa.Table) -> pa.Table:
    """Compute one shop's success probability with and without each state.

    A single matrix inverse gives all removal effects: removing a state subtracts the probability
    of ever reaching it times the probability of success from that state.
    """
    rows = transitions.to_pylist()
    states = [
        START,
        *sorted({row["state"] for row in rows} - {START}),
        SUCCESS,
        FAILURE,
    ]
    state_index = {state: position for position, state in enumerate(states)}
    transition_matrix = np.zeros((len(states), len(states)))
    for row in rows:
        transition_matrix[state_index[row["state"]], state_index[row["next"]]] = row[
            "moves"
        ]
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)

    visits = np.linalg.inv(np.eye(len(states)) - transition_matrix)
    # Determine exact zeros from reachability instead of relying on floating-point results.
    success_rates = np.where(
        _can_reach_goal(transition_matrix, state_index[SUCCESS]),
        visits[:, state_index[SUCCESS]],
        0.0,
    )
    rates_after_removal = success_rates[0] - visits[0] / np.diag(visits) * success_rates
    for state in np.flatnonzero(rates_after_removal < 1e-9):
        if not _can_reach_goal(transition_matrix, state_index[SUCCESS], avoided=state)[
            0
        ]:
            rates_after_removal[state] = 0.0

    sources = states[1:-2]
    return pa.table(
        {
            "shop": [rows[0]["shop"]] * len(sources),
            "state": sources,
            "success_rate": np.full(len(sources), min(success_rates[0], 1.0)),
            "rate_without": rates_after_removal[1:-2],
        }
    )


def make_tile_builder(size: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that builds a square row-major tile by summing ``chance`` per ``cell``."""

    def build_tile(entries: pa.Table) -> pa.Table:
        cells = entries["cell"].to_numpy()
        probabilities = entries["chance"].to_numpy()
        return _build_tile_row(entries, np.bincount(cells, probabilities, size * size))

    return build_tile


def add_tiles(group: pa.Table) -> pa.Table:
    return _build_tile_row(group, sum(map(_tile_to_matrix, group["tile"])))


def close_tile(group: pa.Table) -> pa.Table:
    """Compute the fundamental matrix (expected visit counts) for walks within one tile.

    All terms are non-negative, so zeros stay exact.
    """
    visits = _tile_to_matrix(group["tile"][0]).copy()
    for state in range(len(visits)):
        predecessors = np.flatnonzero(visits[:, state])
        visits[predecessors] += np.outer(
            visits[predecessors, state], visits[state] / (1 - visits[state, state])
        )
    return _build_tile_row(group, visits + np.eye(len(visits)))


def multiply_tiles(group: pa.Table) -> pa.Table:
    return _build_tile_row(
        group, _tile_to_matrix(group["left"][0]) @ _tile_to_matrix(group["right"][0])
    )


def _tile_to_matrix(tile: pa.ListScalar) -> np.ndarray:
    return tile.values.to_numpy().reshape(math.isqrt(len(tile)), -1)


def _build_tile_row(group: pa.Table, tile: np.ndarray) -> pa.Table:
    return (
        group.select(TILE_KEY)
        .slice(0, 1)
        .append_column("tile", pa.array([tile.ravel()]))
    )


def _can_reach_goal(
    transition_matrix: np.ndarray, goal: int, avoided: int = -1
) -> np.ndarray:
    """Return a mask of the states that can reach ``goal`` without passing through ``avoided``."""
    state_indices = np.arange(len(transition_matrix))
    visited = frontier = state_indices == goal
    while frontier.any():
        frontier = (
            transition_matrix[:, frontier].any(axis=1)
            & ~visited
            & (state_indices != avoided)
        )
        visited = visited | frontier
    return visited
