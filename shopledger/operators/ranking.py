"""Global running totals and ranks, computed without shuffling all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.session import checkpointed


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], sum_exprs: Mapping[str, str]
) -> tuple[DataFrame, dict]:
    """Add an inclusive running total column for each name and SQL expression in ``sum_exprs``.

    ``order_by`` must not have ties. Rows are range-partitioned, and each partition's running sum
    is offset by the subtotals of the preceding partitions. Only those subtotals, one row per
    shuffle partition, are collected to the driver. Also returns the grand totals by name.
    """
    partitioned = _partition_by_range(df, order_by)
    sums = {name: F.sum(F.expr(expr)) for name, expr in sum_exprs.items()}
    by_range = partitioned.groupBy("_range").agg(
        *(col.alias(name) for name, col in sums.items())
    )
    subtotals = {row["_range"]: row for row in by_range.collect()}
    partition_ids = range(max(subtotals, default=-1) + 1)

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running, grand_totals = {}, {}
    for name, dtype in by_range.dtypes[1:]:
        amounts = (
            subtotals[index][name] if index in subtotals else 0
            for index in partition_ids
        )
        offsets = list(accumulate(amounts, initial=0))
        offset = (
            f"CAST(array({', '.join(map(str, offsets))}) AS ARRAY<{dtype}>)[_range]"
        )
        running[name], grand_totals[name] = (
            F.expr(offset) + sums[name].over(window),
            offsets[-1],
        )
    return partitioned.withColumns(running).drop("_range"), grand_totals


def with_position_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str = "1",
) -> DataFrame:
    """Add ``place``: 1 plus the total ``weight`` of the preceding rows in the group.

    Scales to groups of any size. ``order_by`` must not have ties, and ``keys`` must not be null.
    """
    partitioned = _partition_by_range(df, [*keys, *order_by])
    frame = (Window.unboundedPreceding, -1)
    preceding_ranges = Window.partitionBy(*keys).orderBy("_range").rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*keys, "_range").orderBy(*order_by).rowsBetween(*frame)
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.expr(f"sum({weight}) AS _offset"))
        .withColumn("_offset", F.sum("_offset").over(preceding_ranges))
        .filter("_offset IS NOT NULL")
    )
    # Safe to broadcast: only a group that continues from the previous partition has an offset,
    # so there is at most one row per partition.
    joined = partitioned.join(F.broadcast(offsets), [*keys, "_range"], "left")
    prefix_sum = F.zeroifnull("_offset") + F.zeroifnull(
        F.sum(F.expr(weight)).over(preceding_rows)
    )
    return joined.withColumn("place", prefix_sum + 1).drop("_range", "_offset")


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add the partition id as ``_range``.

    The bounds are sampled, so the result is checkpointed to keep them stable across actions.
    """
    partitioned = df.repartitionByRange(*order_by)
    return checkpointed(partitioned.withColumn("_range", F.spark_partition_id()))
