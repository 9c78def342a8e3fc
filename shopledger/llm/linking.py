"""Connected components of similar sets, without an all-pairs comparison within each group.

Sets that are already connected need no comparison. Each bucket of an inverted index is therefore
first compared against a single centre member, which connects a near-duplicate group of any size in
linear work. All remaining pairs that span different components are then verified, so the
components are exactly those of the full similarity join.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.operators.components import connected_components
from shopledger.session import written

_TILE_MEMBERS = 1024
# Keep comparing against centres while more than _FEW_PAIRS pairs per posting remain and each
# iteration reduces the pair count to at most _PROGRESS times its previous value.
_FEW_PAIRS, _PROGRESS = 8, 0.75


class JaccardThreshold:
    """A Jaccard similarity threshold and its derived bounds, in exact integer arithmetic."""

    def __init__(self, threshold: float):
        if not 0.001 <= threshold <= 1:
            raise ValueError("the threshold must lie between 0.001 and 1")
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def is_met(self, overlap: Column, union_size: Column) -> Column:
        return (
            overlap.cast("long") * self._whole >= union_size.cast("long") * self._part
        )

    def reach(self, size: Column, overlap: Column) -> Column:
        """Return the largest set size that can match a set of ``size`` given their ``overlap``."""
        scaled_overlap = overlap.cast("long") * (self._whole + self._part)
        return F.call_function("div", scaled_overlap, F.lit(self._part)) - size


def find_similarity_components(
    postings: DataFrame, verify_pairs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the ``component`` of each linked ``node``, given postings (bucket, node, size, reach).

    Two similar nodes must share a bucket in which each node's size is at most the other's reach.
    ``verify_pairs`` filters candidate pairs (a, b) to those that are similar.
    """
    active_postings = _filter_active_postings(
        postings.withColumn("component", F.col("node"))
    )
    components, prev_pair_count = None, math.inf
    while True:
        links = verify_pairs(
            _filter_candidate_pairs(
                active_postings.withColumnRenamed("centre", "other")
            )
        )
        components = _merge_components(components, links)
        non_centres = active_postings.filter("member.node != centre.node").select(
            "bucket", "member.*"
        )
        active_postings = _filter_active_postings(
            with_component(non_centres.drop("component"), components)
        )
        remaining_pairs = F.sum(F.expr("IF(member.component = largest, 0, members)"))
        posting_count, pair_count = active_postings.agg(
            F.count("*"), remaining_pairs
        ).first()
        if not pair_count:
            return components
        if (
            pair_count <= _FEW_PAIRS * posting_count
            or pair_count > _PROGRESS * prev_pair_count
        ):
            break
        prev_pair_count = pair_count
    return _merge_components(
        components,
        verify_pairs(_filter_candidate_pairs(_join_across_components(active_postings))),
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An unlinked node is its own component."""
    labelled = df.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def with_component_id(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Add ``component_id``, the minimum ``key`` among the rows of a ``node``'s component."""
    labelled = with_component(df, components)
    component_ids = written(
        labelled.groupBy("component").agg(F.min(key).alias("component_id"))
    )
    return labelled.join(component_ids, "component").drop("component")


def _merge_components(components: DataFrame | None, links: DataFrame) -> DataFrame:
    """Merge new links into the components, recomputing only the affected components."""
    if components is None:
        return written(connected_components(links))
    for endpoint in "ab":
        labelled_links = with_component(
            links.withColumnRenamed(endpoint, "node"), components
        )
        links = labelled_links.drop("node").withColumnRenamed("component", endpoint)
    merges = written(connected_components(links))
    if merges.isEmpty():
        return components
    joined = components.join(merges.toDF("component", "merged"), "component", "left")
    new_nodes = merges.join(components, "node", "left_anti")
    relabelled = joined.selectExpr("node", "coalesce(merged, component) AS component")
    return written(relabelled.union(new_nodes))


def _filter_active_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that can still link two components, with their bucket statistics.

    ``centre`` is the member with the most slack (reach - size); ``largest`` is the bucket's
    largest component.
    """
    member = F.struct(
        F.expr("reach - size AS room"), "node", "size", "reach", "component"
    )
    members = postings.select("bucket", member.alias("member"))
    bucket_stats = written(
        members.groupBy("bucket", "member.component")
        .agg(
            F.count("*").alias("members"),
            F.min("member.size").alias("least_size"),
            F.max("member.reach").alias("most_reach"),
            F.max("member").alias("centre"),
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.sum("members").alias("members"),
            F.min("least_size").alias("least_size"),
            F.max("most_reach").alias("most_reach"),
            F.max("centre").alias("centre"),
            F.max(F.struct("members", "component"))["component"].alias("largest"),
        )
        .filter("components > 1")
    )
    return written(
        members.join(bucket_stats, "bucket")
        .filter("member.reach >= least_size AND member.size <= most_reach")
        .select("bucket", "member", "members", "centre", "largest")
    )


def _join_across_components(active_postings: DataFrame) -> DataFrame:
    """Join members outside a bucket's largest component to the whole bucket, salted by tile."""
    num_tiles = F.ceil(F.col("members") / _TILE_MEMBERS)
    minority_members = active_postings.filter("member.component != largest").select(
        "bucket", "member", F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile")
    )
    tile = F.pmod(F.xxhash64("member.node"), num_tiles).alias("tile")
    all_members = active_postings.select(
        "bucket", F.col("member").alias("other"), "largest", tile
    )
    dedup_condition = "other.component = largest OR member.node < other.node"
    return minority_members.join(all_members, ["bucket", "tile"]).filter(
        dedup_condition
    )


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("member.component != other.component")
        .filter("member.size <= other.reach AND other.size <= member.reach")
        .select(
            F.least("member.node", "other.node").alias("a"),
            F.greatest("member.node", "other.node").alias("b"),
        )
        .distinct()
    )
