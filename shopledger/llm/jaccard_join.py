"""Exact Jaccard similarity join on word shingles, using vertical partitioning.

See Rong et al., "Fast and scalable distributed set similarity joins for big data analytics", 2017.
Shingles are ordered globally by ascending frequency, and that order is partitioned into fragments,
which split every document into segments. A pair's overlap is computed per fragment, and the
partial overlaps are summed.

Prefix filtering generates a candidate pair from its first common shingle, and only if enough of
both documents follows it. Frequent passages sort last, so they count towards the overlap but
generate no candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.linking import (
    JaccardThreshold,
    find_similarity_components,
    with_component_id,
)
from shopledger.llm.shingle_census import compute_shingle_stats
from shopledger.session import written


def jaccard_components(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return doc_id, n_shingles and component_id for each (doc_id, text) row.

    A text's shingles are its distinct n-grams of ``width`` words, with A-Z lower-cased; a shorter
    text is a single shingle. Two texts match if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the smallest doc_id in the row's connected component, including its own.

    Null, empty and blank texts have no shingles and match nothing. Each input row is treated
    separately and yields one output row, even if its id is duplicated. Rows with a null id match
    normally but never supply a component_id. Texts are not truncated; other columns are ignored.
    """
    jaccard = JaccardThreshold(threshold)
    shingle_sets, shared_tokens = compute_shingle_stats(documents, width)
    # Deduplicate identical shingle sets into one node, identified by their smallest row id.
    representatives = written(
        shingle_sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node"))
    )
    doc_nodes = written(
        shingle_sets.join(representatives, "digest", "left").selectExpr(
            "doc_id",
            "size",
            "coalesce(node, row) AS node",
            "IF(node = row, holders, NULL) holders",
        )
    )
    segments = _build_segments(doc_nodes, shared_tokens, jaccard)
    components = find_similarity_components(
        _build_prefix_postings(segments, jaccard),
        lambda pairs: _similar(pairs, segments, jaccard),
    )
    labeled_docs = with_component_id(doc_nodes.drop("holders"), components, "doc_id")
    return labeled_docs.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate cluster, with all its columns.

    Ties on doc_id are broken by descending text. Rows with a null id are dropped.
    """
    components = jaccard_components(documents, width, threshold)
    canonical_ids = (
        components.filter("doc_id = component_id").select("doc_id").distinct()
    )
    # Spark applies this limit of one row per id both before and after the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    return (
        documents.select("doc_id", F.struct("*").alias("row"))
        .withColumn("place", row_number)
        .filter("place = 1")
        .join(canonical_ids, "doc_id", "left_semi")
        .select("row.*")
    )


def _build_segments(
    doc_nodes: DataFrame, shared_tokens: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Build one segment per node and fragment, with sorted ``tokens`` and suffix weight ``rest``.

    ``rest`` is the total weight of this and all later segments of the node. A new fragment starts
    wherever the frequency doubles. Nodes that share too little with the whole corpus to meet the
    threshold are pruned.
    """
    tokens_by_holder = shared_tokens.groupBy(
        "holder", F.floor(F.log2("frequency")).alias("fragment")
    ).agg(
        F.collect_list(F.struct("frequency", "token", "weight")).alias("tokens"),
        F.sum("weight").alias("weight"),
    )
    node_window = Window.partitionBy("node")
    return written(
        doc_nodes.select("node", "size", F.explode("holders").alias("holder"))
        .join(tokens_by_holder, "holder")
        .withColumn("shared", F.sum("weight").over(node_window))
        .filter(jaccard.is_met(F.col("shared"), F.col("size")))
        .groupBy("node", "size", "fragment")
        .agg(
            F.sort_array(F.flatten(F.collect_list("tokens"))).alias("tokens"),
            F.sum("weight").alias("weight"),
        )
        .withColumn(
            "rest", F.sum("weight").over(node_window.orderBy(F.desc("fragment")))
        )
    )


def _build_prefix_postings(segments: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Build postings for prefix tokens, which can be the first token two similar nodes share."""
    is_in_prefix = jaccard.is_met(F.col("rest"), F.col("size"))
    token_window = Window.partitionBy("node", "fragment").orderBy("frequency", "token")
    return written(
        segments.filter(is_in_prefix)
        .select("node", "size", "fragment", "rest", F.inline("tokens"))
        .withColumn(
            "rest", F.col("rest") - F.sum("weight").over(token_window) + F.col("weight")
        )
        .filter(is_in_prefix)
        .withColumn("reach", jaccard.reach(F.col("size"), F.col("rest")))
        .select(F.col("token").alias("bucket"), "node", "size", "reach")
    )


def _similar(
    pairs: DataFrame, segments: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Sum each candidate pair's overlap across fragments and keep pairs that meet the threshold."""
    weights = F.map_from_arrays("tokens.token", "tokens.weight")
    segment_weights = segments.select("node", "fragment", "size", weights)
    common_weights = F.map_zip_with(
        "of_a", "of_b", lambda _, a, b: F.when(a == b, a).otherwise(0)
    )
    partial_overlap = F.aggregate(
        F.map_values(common_weights), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        pairs.join(segment_weights.toDF("a", "fragment", "size_a", "of_a"), "a")
        .join(
            segment_weights.toDF("b", "fragment", "size_b", "of_b"), ["b", "fragment"]
        )
        .select(
            "a",
            "b",
            F.expr("size_a + size_b AS sizes"),
            partial_overlap.alias("overlap"),
        )
        .groupBy("a", "b", "sizes")
        .agg(F.sum("overlap").alias("overlap"))
        .filter(jaccard.is_met(F.col("overlap"), F.expr("sizes - overlap")))
        .select("a", "b")
    )
