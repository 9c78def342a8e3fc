"""Document fingerprints from spot signatures.

See Theobald, Siddharth and Paepcke, "SpotSigs: robust and efficient near duplicate detection in
large web collections", 2008. Common words mark running prose and are rare in menus and listings.
Each is an anchor, and its signature is the anchor with a short chain of the content words after
it. Two sets of signatures can only be alike if their lengths are, so sets are partitioned by
length and compared only with nearby partitions. Only built-in functions run.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.columns import let, or_empty
from shopledger.llm.linking import (
    JaccardThreshold,
    find_similarity_components,
    with_component_id,
)
from shopledger.session import written

# Articles, auxiliaries and other function words of English, German, French and Spanish.
COMMON_WORDS = tuple(
    """a an the this that it is are was were be have has had of to in on for with by from as and
    der die das den dem ein eine ist sind nicht sich von zu im mit für als und
    le la les un une des du est sont pas qui que de en dans sur par pour et
    el los las una del es son no se con por para y""".split()
)


@dataclass(frozen=True)
class SpotSigsConfig:
    """A chain has ``chain_length`` content words, ``distance`` content words apart."""

    anchors: Sequence[str] = COMMON_WORDS
    chain_length: int = 2
    distance: int = 1
    bits: int = 64

    def signatures(self, text: Column) -> Column:
        """The sorted set of a whole text's signatures, as hashes of ``bits`` bits.

        Words are lower-cased runs of letters and digits. The start of the text is an anchor too,
        and chains are cut short at its end. In a text without common words, a chain starts at
        every word. A null text, or one without words, has no signatures.
        """
        words = F.regexp_extract_all(
            F.lower(or_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        return let(words, self._of_words)

    def _of_words(self, words: Column) -> Column:
        def is_anchor(word: Column) -> Column:
            return word.isin(list(self.anchors))

        def of_content(content: Column) -> Column:
            def signature(anchor: Column, passed: Column) -> Column:
                steps = range(
                    self.distance, self.distance * self.chain_length + 1, self.distance
                )
                chain = (F.get(content, passed + (step - 1)) for step in steps)
                return F.shiftrightunsigned(F.xxhash64(anchor, *chain), 64 - self.bits)

            spots = F.transform(words, lambda word, at: F.when(is_anchor(word), at))
            # Before the n-th anchor stand as many content words as its position less n.
            chains = F.transform(
                F.array_compact(spots), lambda at, n: signature(words[at], at - n)
            )
            anchored = F.array_append(chains, signature(F.lit(""), F.lit(0)))
            at_all = F.transform(
                words, lambda _, at: signature(F.lit(""), at + 1 - self.distance)
            )
            return F.when(F.size(content) < F.size(words), anchored).otherwise(at_all)

        signatures = let(F.filter(words, lambda word: ~is_anchor(word)), of_content)
        distinct = F.sort_array(F.array_distinct(signatures))
        return F.when(F.size(words) > 0, distinct).otherwise(
            F.array().cast("array<long>")
        )


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as text: hexadecimal numbers, separated by spaces."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def length_partition(size: Column, threshold: float) -> Column:
    """A class of set lengths, such that sets as alike as ``threshold`` are at most one apart."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / (1e-6 - math.log(threshold)))


def jaccard_similarity(left: Column, right: Column, threshold: float) -> Column:
    """The Jaccard similarity of two sets of signatures, or 0 if it is below ``threshold``.

    Sets whose partitions or lengths rule the threshold out are not intersected. Two empty sets
    are equal, and have likeness 1.
    """
    jaccard = JaccardThreshold(threshold)
    sizes = F.size(left), F.size(right)
    smaller = F.least(*sizes)
    larger = F.greatest(*sizes)
    is_nearby = (
        length_partition(larger, threshold) - length_partition(smaller, threshold) <= 1
    )

    def share(common: Column) -> Column:
        union = smaller + larger - common
        return F.when(jaccard.is_met(common, union), common / union).otherwise(0.0)

    common = F.size(F.array_intersect(left, right))
    return (
        F.when(larger == 0, 1.0)
        .when(is_nearby & jaccard.is_met(smaller, larger), let(common, share))
        .otherwise(0.0)
    )


def fingerprint_components(
    documents: DataFrame,
    threshold: float = 0.8,
    spots: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """For each row (doc_id, text): doc_id, n_signatures and component_id.

    ``component_id`` is the smallest doc_id that a chain of fingerprints as alike as ``threshold``
    leads to; no such link is missed. Texts without signatures link with nothing. Every row is
    answered, repeated rows too. A null id names no component, and other columns are ignored.
    """
    jaccard = JaccardThreshold(threshold)
    signed = written(
        documents.select("doc_id", spots.signatures(F.col("text")).alias("signatures"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("size", F.size("signatures").cast("long"))
        .withColumn("digest", F.unhex(F.md5(fingerprint(F.col("signatures")))))
    )
    firsts = written(
        signed.filter("size > 0").groupBy("digest").agg(F.min("row").alias("node"))
    )
    sets = written(
        signed.selectExpr("row AS node", "size", "signatures").join(
            firsts, "node", "left_semi"
        )
    )

    def verified(pairs: DataFrame) -> DataFrame:
        for end in "ab":
            pairs = pairs.join(
                sets.selectExpr(f"node AS {end}", f"signatures AS of_{end}"), end
            )
        return pairs.filter(
            jaccard_similarity(F.col("of_a"), F.col("of_b"), threshold) > 0
        ).select("a", "b")

    components = find_similarity_components(
        _build_pruned_index(sets, jaccard, threshold), verified
    )
    rows = signed.join(firsts, "digest", "left").selectExpr(
        "doc_id", "size AS n_signatures", "coalesce(node, row) AS node"
    )
    return with_component_id(rows, components, "doc_id").drop("node")


def _build_pruned_index(
    sets: DataFrame, jaccard: JaccardThreshold, threshold: float
) -> DataFrame:
    """Each set's rarest shared signatures, listed in its length partition and the next."""
    entries = sets.select("node", "size", F.explode("signatures").alias("signature"))
    shared = written(entries.groupBy("signature").count().filter("count > 1"))
    commonest_first = Window.partitionBy("node").orderBy(F.desc("count"), "signature")
    own = length_partition(F.col("size"), threshold)
    return written(
        entries.join(shared, "signature")
        .withColumn("rest", F.row_number().over(commonest_first))
        .filter(jaccard.is_met(F.col("rest"), F.col("size")))
        .withColumn("partition", F.explode(F.array(own, own + 1)))
        .withColumn("reach", jaccard.reach(F.col("size"), F.col("rest")))
        .select(
            F.xxhash64("signature", "partition").alias("bucket"),
            "node",
            "size",
            "reach",
        )
    )
