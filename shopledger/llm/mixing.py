"""Temperature mixing: how much of each source a training run samples, and in what order.

A source's weight is its token share raised to an exponent: 1 keeps the natural mix and 0 weights
all sources equally. Each source is then read as a stream of epochs, truncated at its token budget.
An epoch is a permutation of the source's blocks, so only blocks are sorted across a source, and a
source that dominates the corpus is spread over as many tasks as it has blocks.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.columns import or_empty
from shopledger.operators.ranking import with_position_in_group
from shopledger.session import written

_BISECTIONS = 50
# Sources are tiny if their combined token share is below _TINY_TOGETHER, or if each is smaller
# than _TINY_EACH times the token-weighted median source size.
_TINY_TOGETHER, _TINY_EACH = 0.1, 0.01


@dataclass(frozen=True)
class MixTarget:
    """Constraints on the mix. ``max_epochs`` takes precedence over ``entropy`` if they conflict.

    ``entropy`` is the minimum entropy of the weights, as a fraction of that of uniform weights.
    ``max_epochs`` caps the number of passes over any source. ``budget`` is the size of the mix as a
    multiple of the corpus token count; if None, it is derived from the weights by ``derive_budget``.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float | None = 1.0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1:
            raise ValueError("entropy must lie between 0 and 1")
        if self.max_epochs <= 0:
            raise ValueError("max_epochs must be positive")
        if self.budget is not None and not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be positive and at most max_epochs")


def choose_exponent(size_histogram: Mapping[int, int], target: MixTarget) -> float:
    """Return the largest exponent meeting the entropy target, raised as ``max_epochs`` requires.

    Without a budget no source has to repeat, and tiny sources are excluded from the entropy.
    """
    sizes = (
        sorted(size_histogram.items())
        if target.budget
        else _drop_tiny_sources(size_histogram)
    )
    min_entropy = target.entropy * math.log(sum(count for _, count in sizes))
    budget = (target.budget or 0) * sum(size * count for size, count in sizes)

    def compute_weights(exponent: float) -> list[float]:
        total = sum(count * size**exponent for size, count in sizes)
        return [size**exponent / total for size, _ in sizes]

    def is_too_uniform(exponent: float) -> bool:
        weights = compute_weights(exponent)
        entropy = -sum(
            count * weight * math.log(weight)
            for weight, (_, count) in zip(weights, sizes)
        )
        return (
            entropy >= min_entropy
            or budget * weights[0] / sizes[0][0] > target.max_epochs
        )

    return _bisect_boundary(is_too_uniform)


def derive_budget(size_histogram: Mapping[int, int], exponent: float) -> float:
    """Return the per-epoch token budget at which only overrepresented sources are downsampled.

    A source is overrepresented if its token share exceeds its weight, ignoring tiny sources.
    The largest remaining source is allocated exactly its size. Smaller ones are capped at their
    size, which redistributes their excess weight across all sources.
    """
    sizes = _drop_tiny_sources(size_histogram)
    total_tokens = sum(size * count for size, count in sizes)
    total_weight = sum(size**exponent * count for size, count in sizes)
    fully_sampled_sizes = [
        size
        for size, _ in sizes
        if size / total_tokens <= size**exponent / total_weight
    ]
    scale = max(fully_sampled_sizes, default=sizes[0][0]) ** (1 - exponent)
    return scale * sum(size**exponent * count for size, count in size_histogram.items())


def plan_mix(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Build a plan with one row for each time a document (doc_id, source, text) is sampled.

    Returns doc_id, source, n_tokens, epoch, block, offset (preceding tokens in the source's
    stream), position (0 to 1; sorting by it interleaves the sources evenly), and the source's
    weight, budget and exponent. A document is sampled if its midpoint falls within the budget, so
    a source deviates from its budget by at most half a document.

    ``tokens`` is the per-row token count; by default the word count plus one end-of-text token.
    Every row counts as at least one token, including null and empty texts. A null source is
    treated as a separate source. Rows with the same doc_id and source (null-safe) count as one
    document. Empty input produces empty output.
    """
    if tokens is None:
        tokens = F.regexp_count(or_empty("text"), F.lit(r"\S+")) + 1
    doc_sizes = written(
        documents.select(
            "doc_id", "source", F.greatest(tokens, F.lit(1)).alias("n_tokens")
        )
        .groupBy("doc_id", "source")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("stream", F.to_json(F.struct("source")))
    )
    sources = _compute_source_budgets(doc_sizes, target)

    num_blocks = F.ceil(F.col("source_tokens") / block_tokens)
    doc_blocks = doc_sizes.join(
        sources.select("stream", "source_tokens"), "stream"
    ).select(
        *doc_sizes.columns,
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), num_blocks).alias("block"),
    )
    block_epochs = (
        doc_blocks.groupBy("stream", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .join(sources.filter("budget > 0"), "stream")
        .withColumn(
            "epoch",
            F.explode(F.expr("sequence(0, int((budget - 1) div source_tokens))")),
        )
    )
    permutation = [
        "epoch",
        F.xxhash64(F.lit(seed), "stream", "epoch", "block"),
        "block",
    ]
    block_positions = with_position_in_group(
        block_epochs, ["stream"], permutation, "block_tokens"
    )

    block_window = Window.partitionBy("stream", "block", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "epoch", "doc_id"), "doc_id"
    )
    offset = (
        F.col("place") - 1 + F.sum("n_tokens").over(block_window) - F.col("n_tokens")
    )
    return (
        doc_blocks.join(block_positions.filter("place <= budget"), ["stream", "block"])
        .withColumn("offset", offset)
        .withColumn("position", F.expr("(offset + n_tokens / 2) / budget"))
        .filter("position <= 1")
        .select(
            *("doc_id", "source", "n_tokens", "epoch", "block", "offset", "position"),
            *("weight", "budget", "exponent"),
        )
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``documents``, with all its columns, once per occurrence in ``plan``."""
    join_condition = F.expr(
        "document.doc_id <=> plan.doc_id AND document.source <=> plan.source"
    )
    plan_keys = plan.select("doc_id", "source").alias("plan")
    return (
        documents.alias("document").join(plan_keys, join_condition).select("document.*")
    )


def _compute_source_budgets(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's weight and token budget.

    Only distinct source sizes are collected to the driver: fewer than sqrt(2 * corpus tokens).
    """
    sources = written(
        doc_sizes.groupBy("stream").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    size_histogram = dict(
        sorted(sources.groupBy("source_tokens").count().collect())
    ) or {1: 1}
    exponent = choose_exponent(size_histogram, target)
    corpus_tokens = sum(size * count for size, count in size_histogram.items())
    total_weight = sum(size**exponent * count for size, count in size_histogram.items())
    weight = F.pow("source_tokens", exponent) / total_weight
    if target.budget is None:
        total_budget = target.max_epochs * derive_budget(size_histogram, exponent)
    else:
        total_budget = target.budget * corpus_tokens
    budget = F.least(
        F.round(weight * total_budget).cast("long"),
        F.floor(F.col("source_tokens") * target.max_epochs),
    )
    return sources.withColumns(
        {"weight": weight, "budget": budget, "exponent": F.lit(exponent)}
    )


def _drop_tiny_sources(size_histogram: Mapping[int, int]) -> list[tuple[int, int]]:
    """Return sorted (size, source count) pairs, excluding sources too small to affect the mix."""
    sizes = sorted(size_histogram.items())
    cumulative = list(accumulate(size * count for size, count in sizes))
    min_size, median = (
        sizes[bisect_left(cumulative, q * cumulative[-1])][0]
        for q in (_TINY_TOGETHER, 0.5)
    )
    return [
        (size, count)
        for size, count in sizes
        if size >= max(min_size, _TINY_EACH * median)
    ]


def _bisect_boundary(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the point at which ``predicate`` becomes false."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        low, high = (middle, high) if predicate(middle) else (low, middle)
    return high
