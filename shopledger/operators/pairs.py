"""Exact co-occurrence counts for item pairs, such as the number of baskets with both products.

Two techniques avoid a quadratic explosion of pairs in very large groups:

* Prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007).
  Two items that share ``k`` groups still co-occur after each is excluded from its ``k - 1``
  largest groups. Those memberships generate no candidates and are only used to verify them.
* Tiling. The rest of each large group is split into tiles that are paired in separate tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.session import checkpointed

_PAIR_KEY = ["item_a", "item_b"]


def count_cooccurrences(
    members: DataFrame, min_shared: int = 1, tile_size: int = 128
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` whose ``shared`` group count is at least ``min_shared``.

    ``members`` must have distinct, non-null ``group_id`` and ``item`` pairs and is read several
    times. ``groups_a`` and ``groups_b`` are each item's total group count. ``tile_size`` affects
    only performance, not the result.
    """
    sizes = members.groupBy("group_id").agg(F.expr("count(*) AS size"))
    large_groups = checkpointed(sizes.filter(f"size > {tile_size}"))
    if large_groups.isEmpty():
        pairs = _count(
            _generate_pairs_within_tiles(_tiles(members.withColumn("tiles", F.lit(1))))
        )
    else:
        pairs = _count_with_large_groups(members, large_groups, min_shared, tile_size)

    frequent = pairs.filter(f"shared >= {min_shared}")
    totals = checkpointed(members.groupBy("item").count())
    for side in "ab":
        frequent = frequent.join(
            totals.toDF(f"item_{side}", f"groups_{side}"), f"item_{side}"
        )
    return frequent.select(*_PAIR_KEY, "shared", "groups_a", "groups_b")


def _count_with_large_groups(
    members: DataFrame, large_groups: DataFrame, min_shared: int, tile_size: int
) -> DataFrame:
    small = members.join(large_groups, "group_id", "left_anti")
    large = checkpointed(members.join(large_groups, "group_id"))
    item_window = Window.partitionBy("item").orderBy(F.desc("size"), "group_id")
    excluded = checkpointed(
        large.withColumn("place", F.row_number().over(item_window)).filter(
            f"place < {min_shared}"
        )
    )
    prefix_members = large.join(excluded, ["group_id", "item"], "left_anti")
    small_tiles = _tiles(small.withColumn("tiles", F.lit(1)))
    large_tiles = _tiles(
        prefix_members.withColumn("tiles", F.expr(f"ceil(size / {tile_size})"))
    )
    candidates = _count(
        _generate_pairs_within_tiles(small_tiles.union(large_tiles)).union(
            _generate_pairs_across_tiles(large_tiles)
        )
    )

    pairs = candidates
    excluded_ids = excluded.groupBy("item").agg(F.collect_list("group_id"))
    for side in "ab":
        pairs = pairs.join(
            excluded_ids.toDF(f"item_{side}", f"of_{side}"), f"item_{side}", "left"
        )
    groups_to_check = "array_union(coalesce(of_a, array()), coalesce(of_b, array()))"
    matches = pairs.filter(
        f"shared + size({groups_to_check}) >= {min_shared}"
    ).selectExpr(*_PAIR_KEY, f"explode({groups_to_check}) AS group_id")
    for key in _PAIR_KEY:
        matches = matches.join(
            large.withColumnRenamed("item", key), ["group_id", key], "left_semi"
        )
    counts = candidates.union(matches.selectExpr(*_PAIR_KEY, "1"))
    return counts.groupBy(*_PAIR_KEY).agg(F.sum("shared").alias("shared"))


def _tiles(members: DataFrame) -> DataFrame:
    tile = F.expr("pmod(xxhash64(item), tiles) AS tile")
    return members.groupBy("group_id", "tiles", tile).agg(
        F.expr("sort_array(collect_list(item)) AS items")
    )


def _generate_pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    return tiles.selectExpr("items", "posexplode(items) AS (place, item_a)").selectExpr(
        "item_a", "explode(slice(items, place + 2, size(items))) AS item_b"
    )


def _generate_pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    replicated_tiles = tiles.filter("tile > 0").selectExpr(
        "group_id", "items AS visitors", "explode(sequence(0, tile - 1)) AS tile"
    )
    # Each row explodes into thousands of pairs, so partitions must not be sized by input bytes.
    num_partitions = tiles.sparkSession.sparkContext.defaultParallelism
    return (
        replicated_tiles.join(tiles, ["group_id", "tile"])
        .repartition(num_partitions, "visitors", "tile")
        .selectExpr("items", "explode(visitors) AS one")
        .selectExpr("one", "explode(items) AS other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEY).agg(F.expr("count(*) AS shared"))
