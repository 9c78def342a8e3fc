"""Recommend product variants based on what similar customers have ordered.

A customer's profile is their favourite variant and its shop. It defines three peer groups: same
favourite, same shop, and all customers. A variant's score is the highest share of peers who
ordered it in any of the three. Variants are ranked once per profile, and a customer who has
purchased ``n`` of them needs only the top ``n + count``. This gives exact top-k results without
cross joining customers with the catalogue or with each other.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.phones import is_customer
from shopledger.functions.times import midnight_lit
from shopledger.operators.ranking import with_position_in_group
from shopledger.session import checkpointed

# Pseudo-count added to each group's size, so noisy scores from small groups do not dominate.
PRIOR_PEERS = 10
# Rankings are packed into arrays of this length, so most customers join to a single row.
_PAGE = 16
# Rankings with more pages than this, needed only for very large resellers, use a distributed sort.
_PAGES_PER_TASK = 10_000
# Target number of rows per aggregation task, regardless of table size.
_ROWS_PER_TASK = 1_000_000


def recommend_variants(
    lines: DataFrame, orders: DataFrame, cutoff: date, count: int
) -> DataFrame:
    """Return the top ``count`` variants that each customer had not ordered before ``cutoff``."""
    past_orders = orders.filter(
        is_customer() & (F.col("created_at") < midnight_lit(cutoff))
    )
    order_items = lines.selectExpr(
        "order_id", "item_modification_id AS variant"
    ).dropna()
    size = order_items.count()
    history = (
        _repartition_by_row_count(order_items, size, "order_id", "variant")
        .distinct()
        .join(past_orders.withColumnRenamed("id", "order_id"), "order_id")
    )
    purchases = checkpointed(
        _repartition_by_row_count(history, size, "phone_key", "variant")
        .groupBy("phone_key", "variant")
        .agg(
            F.expr("count(*) AS orders"), F.expr("max_by(shop_id, order_id) AS shop_id")
        )
    )
    customers = checkpointed(_build_profiles(purchases, size, count))
    purchases_with_profile = purchases.join(customers, "phone_key")
    purchases = checkpointed(
        purchases_with_profile.select("phone_key", "profile", "variant")
    )
    rankings = checkpointed(
        _merge_profile_rankings(
            customers, _build_peer_pages(purchases, size, customers)
        )
    )

    purchases_by_page = (
        _repartition_by_row_count(
            purchases.join(rankings, ["profile", "variant"]), size, "phone_key", "page"
        )
        .groupBy("phone_key", "page")
        .agg(F.collect_list("variant").alias("owned"))
    )
    preceding_pages_window = (
        Window.partitionBy("phone_key")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Checkpoint the aggregate, otherwise Spark cannot split the skewed join for a popular profile.
    pages = checkpointed(
        _paginate(rankings, size, "profile").selectExpr(
            "profile", "page", "entries.variant AS best"
        )
    )
    required_pages = customers.selectExpr(
        "phone_key", "profile", "explode(sequence(0, last_page)) AS page"
    )
    candidates = (
        _repartition_by_row_count(
            required_pages.join(pages, ["profile", "page"]), size, "phone_key", "page"
        )
        .join(purchases_by_page, ["phone_key", "page"], "left")
        .selectExpr(
            "phone_key", "page", "array_except(best, coalesce(owned, array())) AS new"
        )
    )
    return (
        _repartition_by_row_count(candidates, size, "phone_key")
        .withColumn(
            "before", F.zeroifnull(F.sum(F.size("new")).over(preceding_pages_window))
        )
        .selectExpr(
            "phone_key", "before", "posexplode(new) AS (position, item_modification_id)"
        )
        .selectExpr(
            "phone_key", "int(before + position + 1) AS rank", "item_modification_id"
        )
        .filter(f"rank <= {count}")
    )


def _repartition_by_row_count(df: DataFrame, size: int, *key: str) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the estimated row count ``size``.

    Spark would size partitions by compressed bytes, a poor proxy for aggregation memory use.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(size / _ROWS_PER_TASK), parallelism), *key)


def _build_profiles(purchases: DataFrame, size: int, count: int) -> DataFrame:
    """Return each customer's ``profile`` and the ``last_page`` of its ranking that they may need.

    The favourite is the most frequently ordered variant, with ties broken by popularity to get the
    largest peer group. Variants with no majority shop, such as packaging, rank last.
    """
    buyers_by_shop = purchases.groupBy("variant", "shop_id").agg(
        F.count("*").alias("buyers")
    )
    popularity = checkpointed(
        buyers_by_shop.groupBy("variant").agg(
            F.expr("sum(buyers) AS buyers"),
            F.expr("2 * max(buyers) > sum(buyers) AS particular"),
        )
    )
    return (
        _repartition_by_row_count(
            purchases.join(popularity, "variant"), size, "phone_key"
        )
        .groupBy("phone_key")
        .agg(
            F.expr("""max_by(struct(variant AS favourite, shop_id),
                          struct(particular, orders, buyers, variant)) AS profile"""),
            F.expr(f"(count(*) + {count - 1}) div {_PAGE} AS last_page"),
        )
    )


def _explode_peer_groups(df: DataFrame) -> DataFrame:
    """Explode each row into the three peer groups of its ``profile``, as ``peers``."""
    group_keys = "concat('variant ', profile.favourite), concat_ws(' ', 'shop', profile.shop_id), 'all'"
    return df.selectExpr("*", f"explode(array({group_keys})) AS peers")


def _build_peer_pages(
    purchases: DataFrame, size: int, customers: DataFrame
) -> DataFrame:
    """Rank each peer group's variants by the share of its members who ordered them.

    Rankings are paginated and truncated at the last page that any member needs.
    """
    group_stats = checkpointed(
        _explode_peer_groups(customers)
        .groupBy("peers")
        .agg(F.count("*").alias("members"), F.max("last_page").alias("last_page"))
    )
    buyer_counts = (
        _repartition_by_row_count(
            _explode_peer_groups(purchases), 3 * size, "peers", "variant"
        )
        .groupBy("peers", "variant")
        .agg(F.count("*").alias("score"))
    )
    ranked = (
        _with_page(with_position_in_group(buyer_counts, ["peers"], _ranking_order()))
        .join(group_stats, "peers")
        .filter("page <= last_page")
        .withColumn("score", F.expr(f"score / (members + {PRIOR_PEERS})"))
    )
    return checkpointed(_paginate(ranked, size, "peers"))


def _merge_profile_rankings(customers: DataFrame, peer_pages: DataFrame) -> DataFrame:
    """Merge each profile's three peer rankings, up to the last page that any of its customers needs."""
    page_limits = checkpointed(
        customers.groupBy("profile").agg(F.max("last_page").alias("last_page"))
    )

    def score_candidates(profiles: DataFrame, *key: str) -> DataFrame:
        (page_count,) = profiles.selectExpr("zeroifnull(sum(last_page + 1))").first()
        candidates = (
            _explode_peer_groups(profiles)
            .selectExpr("*", "explode(sequence(0, last_page)) AS page")
            .join(peer_pages, ["peers", "page"])
            .selectExpr("profile", "last_page", "inline(entries)")
        )
        return (
            _repartition_by_row_count(candidates, 3 * page_count * _PAGE, *key)
            .groupBy("profile", "last_page", "variant")
            .agg(F.max("score").alias("score"))
        )

    rank = F.row_number().over(Window.partitionBy("profile").orderBy(*_ranking_order()))
    small_profiles = page_limits.filter(f"last_page < {_PAGES_PER_TASK}")
    ranked = score_candidates(small_profiles, "profile").withColumn("place", rank)
    large_profiles = page_limits.filter(f"last_page >= {_PAGES_PER_TASK}")
    if not large_profiles.isEmpty():
        scored = score_candidates(large_profiles, "profile", "variant")
        ranked = ranked.unionByName(
            with_position_in_group(scored, ["profile"], _ranking_order())
        )
    return _with_page(ranked).filter("page <= last_page")


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.asc("variant")]


def _with_page(ranked: DataFrame) -> DataFrame:
    return ranked.selectExpr("*", f"(place - 1) div {_PAGE} AS page")


def _paginate(ranked: DataFrame, size: int, group_col: str) -> DataFrame:
    entries = F.expr(
        "sort_array(collect_list(struct(place, variant, score))) AS entries"
    )
    return (
        _repartition_by_row_count(ranked, size, group_col, "page")
        .groupBy(group_col, "page")
        .agg(entries)
    )
