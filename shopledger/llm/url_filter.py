"""Judging URLs by rules, and by two character models where no rule applies.

One Markov model learns the URLs that are known to be allowed and one those known to be blocked.
Each predicts a character from as long a context as it has seen, with Witten-Bell smoothing over
the shorter ones. A URL's log-likelihood difference per character is calibrated on known URLs that
the models did not learn from. Only built-in functions run, and the models stay tables.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.calibration import calibrate
from shopledger.llm.columns import ascii_lower, or_empty
from shopledger.session import written

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# What the models predict: printable ASCII without capitals, a space for all else, and the end.
_ALPHABET_SIZE = 94 - 26 + 2
_START, _END = "\x02", "\x03"
_CALIBRATION_FOLDS = 5


class UrlRule(NamedTuple):
    """A verdict for a host and its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """For each row (page_id, url): those two, host, path, and the longest fitting rule's verdict.

    Of equally long rules one that blocks wins. ``rule`` and ``verdict`` are null if none fits. A
    null URL or one without ``://`` has an empty host and path.
    """
    if unknown := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    parts = pages.select(
        "page_id",
        "url",
        ascii_lower(F.regexp_extract(or_empty("url"), _HOST_PATH_PATTERN, 1)).alias(
            "host"
        ),
        F.regexp_extract(or_empty("url"), _HOST_PATH_PATTERN, 2).alias("path"),
    )

    def ruling(rule: UrlRule) -> Column:
        is_within = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        outcome = F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        return F.when(is_within & F.col("path").startswith(rule.path), outcome)

    ranked = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    first = F.coalesce(*map(ruling, ranked), F.lit(None).cast("array<string>"))
    return parts.withColumns({"rule": first[0], "verdict": first[1]})


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], threshold: float = 0.5, order: int = 4
) -> DataFrame:
    """Judge each row (page_id, url) by ``rules``, or else by models of the URLs that they fit.

    Returns page_id, url, host, path, rule, verdict, log_ratio and block_probability. Without a
    rule, a URL is blocked if its probability is above ``threshold``; a tie is allowed. A null URL
    is scored as an empty one. Every row is answered, repeated rows and null ids too, and other
    columns are ignored.
    """
    ruled = apply_rules(pages, rules)
    scores = score_urls(ruled, order).withColumnRenamed("url", "scored_url")
    modelled = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        ruled.join(scores, or_empty("url") == F.col("scored_url"))
        .withColumn("verdict", F.coalesce("verdict", modelled))
        .drop("scored_url")
    )


def score_urls(urls: DataFrame, order: int = 4) -> DataFrame:
    """For rows (url, verdict: allow, block or null), each distinct URL's two scores.

    ``log_ratio`` is the natural log-likelihood per character as blocked, less that as allowed,
    with contexts of up to ``order`` characters. ``block_probability`` is its calibration, and 0.5
    if nothing is known. A URL counts once however often it comes, as blocked if any row says so.
    """
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    distinct = written(
        urls.groupBy(or_empty("url").alias("url"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumns(
            {"url_id": F.monotonically_increasing_id(), "held_out": is_held_out}
        )
    )
    grams = distinct.withColumn("gram", F.explode(_char_ngrams(F.col("url"), order)))
    tallies = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (BLOCK, ALLOW)
    ]
    taught = grams.withColumn("verdict", F.when(~F.col("held_out"), F.col("verdict")))
    counts = written(taught.groupBy("gram").agg(*tallies))

    per_url = (
        grams.join(written(_compute_ngram_log_ratios(counts, order)), "gram")
        .groupBy("url_id")
        .agg(F.round(F.avg("log_ratio"), 9).alias("log_ratio"))
    )
    scored = written(distinct.join(per_url, "url_id"))
    # Smoothing bounds the ratios, and with them the number of these bins.
    known = scored.filter(F.col("held_out") & F.col("verdict").isin(*VERDICTS))
    calibration = calibrate(
        known.groupBy(F.round("log_ratio", 2)).agg(*tallies).collect()
    )
    probability = calibration.probability(F.col("log_ratio"))
    return scored.select("url", "log_ratio", probability.alias("block_probability"))


def _char_ngrams(url: Column, order: int) -> Column:
    """Each character of a URL, and its end, together with the ``order`` characters before it."""
    folded = F.lower(F.regexp_replace(url, r"[^\x21-\x7E]", " "))
    padded = F.concat(F.lit(_START * order), folded, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"), 1)


def _compute_ngram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Each gram's log-probability of its last character as blocked, less that as allowed."""
    levels = counts.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    ).withColumns(
        {
            "context": F.expr(f"substring(gram, {order + 1} - depth, depth)"),
            "symbol": F.substring("gram", -1, 1),
        }
    )

    def followers(verdict: str) -> Column:
        """What follows a context in one model; at most one entry per letter of the alphabet."""
        seen = F.collect_list(F.when(F.col(verdict) > 0, F.struct("symbol", verdict)))
        return F.struct(
            F.map_from_entries(seen).alias("counts"), F.sum(verdict).alias("total")
        )

    contexts = written(
        levels.filter(F.col(ALLOW) + F.col(BLOCK) > 0)
        .groupBy("context", "symbol")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS))
        .groupBy("context")
        .agg(*(followers(verdict).alias(verdict) for verdict in VERDICTS))
    )

    def probability(verdict: str) -> Column:
        """Each context keeps as much for the shorter ones as it has seen distinct followers."""
        kinds = F.size(f"{verdict}.counts")
        seen = F.zeroifnull(F.try_element_at(f"{verdict}.counts", F.col("symbol")))
        own, left = (
            F.try_divide(x, F.col(f"{verdict}.total") + kinds) for x in (seen, kinds)
        )
        estimate = F.lit(1 / _ALPHABET_SIZE)
        for depth in range(order + 1):
            share, rest = (
                F.max(F.when(F.col("depth") == depth, x)) for x in (own, left)
            )
            estimate = F.zeroifnull(share) + F.coalesce(rest, F.lit(1.0)) * estimate
        return estimate

    return (
        levels.drop(*VERDICTS)
        .join(contexts, "context", "left")
        .groupBy("gram")
        .agg(F.log(probability(BLOCK) / probability(ALLOW)).alias("log_ratio"))
    )
