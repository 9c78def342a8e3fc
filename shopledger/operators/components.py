"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", 2020. Each
iteration merges every node into its lowest-hash neighbour, removing a constant fraction of the
nodes. Even a long chain therefore takes O(log n) iterations, each on a smaller graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.session import checkpointed, written


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, given edges from ``a`` to ``b``.

    Each component is labelled with an arbitrary one of its nodes.
    """
    mappings = []
    remaining = _simplify_edges(edges)
    while not remaining.isEmpty():
        # Use each seed twice: that collapses a star of any size, while reseeding only halves it.
        mapping = checkpointed(
            _select_min_neighbours(remaining, seed=len(mappings) // 2)
        )
        mappings.append(mapping)
        for endpoint in "ab":
            relabelled = remaining.join(mapping.toDF(endpoint, "component"), endpoint)
            remaining = relabelled.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        remaining = _simplify_edges(remaining)

    labels = remaining.toDF("node", "component").limit(0)
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return written(canonical_edges.distinct())


def _select_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours.

    The edges of high-degree nodes are combined map-side.
    """
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS lesser",
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(lesser, xxhash64({seed}, lesser)) AS component"))
    )
