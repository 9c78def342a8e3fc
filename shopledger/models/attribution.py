"""Multi-touch attribution: the orders a shop would lose without a traffic source.

Each order's sequence of sources is a path from the start state to success (delivered) or failure.
A shop's paths form a first-order Markov chain. A source's removal effect is the relative drop in
success rate when every path through it fails (Anderl et al., "Mapping the customer journey", 2016).
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.models import absorption
from shopledger.models.absorption import (
    FAILURE,
    RATES_SCHEMA,
    START,
    SUCCESS,
    TILE_KEY,
    TILES_SCHEMA,
)
from shopledger.operators.keys import with_group_totals
from shopledger.operators.ranking import with_position_in_group
from shopledger.session import checkpointed, written

# Prevents source names from colliding with the start and absorbing states.
_SOURCE_PREFIX = "via "
# A remaining success rate below this fraction of the baseline is rounding error and is set to zero.
_ROUNDING_TOLERANCE = 1e-11


def compute_removal_effects(
    attribution: DataFrame, facts: DataFrame, max_sources_per_task: int = 500
) -> DataFrame:
    """Return one row per shop and source, with the success rate with and without that source.

    Paths are aggregated into transition counts across the cluster. A shop with at most
    ``max_sources_per_task`` sources is solved in a single task. Larger matrices are split into
    tiles of about that size and also solved exactly, in one pass per row of tiles.
    """
    touchpoints = attribution.dropna().selectExpr(
        "shop", "order_id", "date", f"concat('{_SOURCE_PREFIX}', source) AS state"
    )
    transitions = checkpointed(_count_transitions(touchpoints.distinct(), facts))
    path_counts = checkpointed(
        touchpoints.groupBy("shop", "state").agg(
            F.countDistinct("order_id").alias("path_count")
        )
    )
    large_shops = (
        path_counts.groupBy("shop").count().filter(f"count > {max_sources_per_task}")
    )
    small_shop_transitions = transitions.join(large_shops, "shop", "left_anti")
    rates = small_shop_transitions.groupBy("shop").applyInArrow(
        absorption.solve_chain, RATES_SCHEMA
    )
    if not large_shops.isEmpty():
        large_shop_transitions = transitions.join(large_shops, "shop", "left_semi")
        rates = rates.union(
            _solve_by_block_elimination(
                large_shop_transitions, max_sources_per_task + 2
            )
        )
    return path_counts.join(rates, ["shop", "state"]).selectExpr(
        "shop",
        f"substring(state, {len(_SOURCE_PREFIX) + 1}) AS source",
        "path_count",
        "success_rate",
        "rate_without",
        "1 - try_divide(rate_without, success_rate) AS removal_effect",
    )


def _count_transitions(touchpoints: DataFrame, facts: DataFrame) -> DataFrame:
    """Count each shop's transitions from ``state`` to ``next``, as ``moves``."""
    delivered = facts.filter("order_status = 'delivered'").selectExpr(
        "project_name AS shop", "order_number AS order_id", f"'{SUCCESS}' AS ending"
    )
    # Touchpoints are deduplicated, so even a skewed order id has only one row per date and source.
    path_window = Window.partitionBy("shop", "order_id").orderBy("date", "state")
    return (
        touchpoints.join(delivered.distinct(), ["shop", "order_id"], "left")
        .withColumns(
            {
                "previous": F.lag("state", default=START).over(path_window),
                "is_last": F.lead("state").over(path_window).isNull(),
            }
        )
        .selectExpr(
            "shop",
            f"""stack(2, previous, state, state, IF(is_last, coalesce(ending, '{FAILURE}'), NULL))
                AS (state, next)""",
        )
        .filter("next IS NOT NULL")
        .groupBy("shop", "state", "next")
        .agg(F.count("*").alias("moves"))
    )


def _solve_by_block_elimination(transitions: DataFrame, tile_size: int) -> DataFrame:
    """Compute the same rates as ``solve_chain`` from a tiled matrix of expected visits.

    The start state has index 0 and success has index 1, so both are in the first row of tiles.
    """
    transition_counts = with_group_totals(
        transitions, ["shop", "state"], "next", leaving=(F.sum, "moves")
    )
    state_names = transitions.selectExpr(
        "shop", f"explode(array(state, '{SUCCESS}')) AS state"
    )
    ordering = [F.col("state") != START, F.col("state") != SUCCESS, "state"]
    states = written(
        with_position_in_group(state_names.distinct(), ["shop"], ordering).selectExpr(
            "*", "place - 1 AS row"
        )
    ).drop("place")
    probabilities = (
        transition_counts.join(states, ["shop", "state"])
        .join(states.toDF("shop", "next", "column"), ["shop", "next"])
        .selectExpr("shop", "row", "column", "moves / leaving AS chance")
    )
    # Add explicit zeros on the diagonal so that every pivot tile exists.
    entries = probabilities.union(
        states.selectExpr("shop", "row", "row", "0D")
    ).selectExpr(
        "shop",
        f"row div {tile_size} AS i",
        f"column div {tile_size} AS j",
        f"row % {tile_size} * {tile_size} + column % {tile_size} AS cell",
        "chance",
    )
    tiles = written(_apply_per_tile(entries, absorption.make_tile_builder(tile_size)))
    for pivot in range(states.agg(F.max("row")).first()[0] // tile_size + 1):
        tiles = written(_eliminate_pivot_block(tiles, pivot))

    def extract_vector(
        output_col: str, tile_filter: str, block_col: str, index_expr: str
    ) -> DataFrame:
        values = f"transform(sequence(0, {tile_size - 1}), n -> tile[{index_expr}])"
        cells = tiles.filter(tile_filter).selectExpr(
            "shop", block_col, f"posexplode({values}) AS (n, value)"
        )
        return cells.selectExpr(
            "shop", f"{block_col} * {tile_size} + n AS row", f"value AS {output_col}"
        )

    for vector in (
        extract_vector("reached", "i = 0", "j", "n"),
        extract_vector("returns", "i = j", "i", f"n * {tile_size + 1}"),
        extract_vector("success", "j = 0", "i", f"n * {tile_size} + 1"),
    ):
        states = states.join(vector, ["shop", "row"], "left")
    baseline_rates = tiles.filter("i = 0 AND j = 0").selectExpr(
        "shop", "least(tile[1], 1) AS success_rate"
    )
    return (
        states.join(baseline_rates, "shop")
        .selectExpr(
            "*", "success_rate - zeroifnull(reached / (1 + returns) * success) AS rest"
        )
        .selectExpr(
            "shop",
            "state",
            "success_rate",
            f"IF(rest > {_ROUNDING_TOLERANCE} * success_rate, rest, 0)",
        )
    )


def _eliminate_pivot_block(tiles: DataFrame, pivot: int) -> DataFrame:
    """Run one block elimination step, adding the walks that pass through the pivot tile's states."""

    def multiply_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
        tile_pairs = left.selectExpr("shop", "i", "tile AS left").join(
            right.selectExpr("shop", "j", "tile AS right"), "shop"
        )
        return _apply_per_tile(tile_pairs, absorption.multiply_tiles)

    pivot_closure = _apply_per_tile(
        tiles.filter(f"i = {pivot} AND j = {pivot}"), absorption.close_tile
    )
    pivot_column = written(multiply_blocks(tiles.filter(f"j = {pivot}"), pivot_closure))
    updates = multiply_blocks(pivot_column, tiles.filter(f"i = {pivot}"))
    return _apply_per_tile(tiles.union(updates), absorption.add_tiles)


def _apply_per_tile(df: DataFrame, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
    return df.groupBy(*TILE_KEY).applyInArrow(func, TILES_SCHEMA)
