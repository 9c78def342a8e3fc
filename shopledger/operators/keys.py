"""Join and aggregation helpers for nullable, duplicate or skewed keys."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The number of salt buckets that a hot key is spread over.
NUM_SALT_BUCKETS = 1024
# Gaps of fewer ids than this are too small to benefit from data skipping.
_MAX_ID_GAP = 1_000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, on, how)``, except that null keys match each other."""
    right = right.withColumnsRenamed({name: f"_other_{name}" for name in on})
    condition = F.expr(" AND ".join(f"`{name}` <=> _other_{name}" for name in on))
    joined = left.join(right, condition, how)
    if how in ("left_semi", "left_anti"):
        return joined
    if how == "full":
        joined = joined.withColumns(
            {name: F.coalesce(name, f"_other_{name}") for name in on}
        )
    return joined.drop(*(f"_other_{name}" for name in on))


def compute_id_ranges(df: DataFrame, column: str) -> list[tuple[int, int]]:
    """Compute ranges that cover every value of an integer column, for data skipping.

    The ranges double in width going down from the highest id, so a few old ids among many recent
    ones do not produce one range spanning the whole history. Returns at most 65 ranges.
    """
    (max_id,) = df.agg(F.max(column)).first()
    if max_id is None:
        return []
    bucket = F.expr(f"floor(log2(double({max_id}) - {column} + 1))")
    bounds = (
        df.dropna(subset=column)
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return merge_ranges(((low, high) for _, low, high in bounds), gap=_MAX_ID_GAP)


def merge_ranges(ranges: Iterable[tuple[int, int]], gap: int) -> list[tuple[int, int]]:
    """Sort ranges and merge those that are at most ``gap`` apart."""
    merged = []
    for low, high in sorted(ranges):
        if merged and low - merged[-1][1] <= gap:
            low = merged[-1][0]
            high = max(high, merged.pop()[1])
        merged.append((low, high))
    return merged


def build_range_predicate(column: str, ranges: Iterable[tuple[int, int]]) -> str:
    """Build a SQL predicate that checks whether an integer column is in any of ``ranges``."""
    predicates = (f"{column} BETWEEN {low} AND {high}" for low, high in ranges)
    return f"({' OR '.join(predicates) or '1 = 0'})"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_by``.

    Uses an aggregate instead of a window so that duplicates are combined before the shuffle.
    """
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    latest = F.expr(
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS latest"
    )
    return df.groupBy(*keys).agg(latest).selectExpr(*keys, "latest.*")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggs: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add group aggregates to each row, like a window function but with salting for skewed keys.

    Each aggregate is given as ``name=(function, column)``, with ``F.sum``, ``F.min`` or ``F.max``.
    Groups are salted by a hash of ``salt_by``, and the partial aggregates are combined and joined
    back on the salted key. ``df`` is read twice.
    """
    salted = df.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({salt_by}), {NUM_SALT_BUCKETS})")
    )
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg_func(column).alias(name) for name, (agg_func, column) in aggs.items())
    )
    group_window = Window.partitionBy(*keys)
    combined = {
        name: agg_func(name).over(group_window) for name, (agg_func, _) in aggs.items()
    }
    return join_null_safe(
        salted, partials.withColumns(combined), [*keys, "_salt"]
    ).drop("_salt")
