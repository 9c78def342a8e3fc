"""Main text extraction from web pages using per-host voting on DOM paths.

Scoring a page in isolation is unreliable, for example when a teaser is longer than a short
article. Since a host builds its pages from a few templates, each page votes for the paths of its
top-scoring containers. The votes are summed per host, and a second pass extracts each page's text
using its host's top paths. Only votes are grouped by host, never full pages.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopledger.llm.columns import ascii_lower, or_empty
from shopledger.llm.html_outline import Outline
from shopledger.session import written

_VOTES_SCHEMA = pa.schema(
    {"host": pa.string(), "path": pa.string(), "digest": pa.int64(), "vote": pa.int64()}
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "path": pa.string(),
    }
)
# Votes are integers so that sums do not depend on aggregation order.
_FULL_VOTE = 1000
# A page's vote is split among the containers that reach this fraction of its top score.
_CANDIDATE_SCORE_RATIO = 0.75


def select_host_paths(
    pages: DataFrame, min_share: float = 0.1, min_pages: int = 2
) -> DataFrame:
    """Return each ``host`` and its content ``paths``, ranked by votes, from rows of (url, html).

    A path needs at least ``min_share`` of its host's votes and ``min_pages`` pages' worth of votes,
    so a host has at most ``1 / min_share`` paths. Votes are deduplicated by path and text, so
    duplicate pages and site-wide notices add no weight. Ties go to the deeper path.
    """
    votes = written(
        _with_host(pages)
        .where("host != ''")
        .select("host", "html")
        .mapInArrow(_cast_votes, from_arrow_schema(_VOTES_SCHEMA))
        .groupBy("host", "path", "digest")
        .agg(F.max("vote").alias("vote"))
        .groupBy("host", "path")
        .agg(F.sum("vote").alias("votes"))
    )
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    ranked_paths = F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)
    return (
        votes.where(F.col("votes") >= min_pages * _FULL_VOTE)
        .join(host_totals, "host")
        .where(F.col("votes") >= min_share * F.col("total"))
        .groupBy("host")
        .agg(ranked_paths["path"].alias("paths"))
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the main text from rows of (page_id, url, html).

    Returns page_id, url, ``text`` and the ``path`` the text was extracted from.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms,
    scripts and comments. HTML entities are decoded, whitespace within a block is collapsed, and
    blocks are separated by a blank line. ``paths`` defaults to ``select_host_paths(pages)``.

    Each page uses the highest-ranked host path it contains. If none matches, or the URL is null or
    has no host, it falls back to its own top-scoring container. Null or empty HTML, or a page with
    no article, yields empty text and a null path. Every input row is parsed in full and produces
    an output row, including duplicates and rows with null ids. Other columns are ignored.
    """
    # Materialize the paths so Spark can broadcast them if small, or split skewed hosts otherwise.
    host_paths = written(
        select_host_paths(pages) if paths is None else paths.select("host", "paths")
    )
    return (
        _with_host(pages.select("page_id", "url", "html"))
        .join(host_paths, "host", "left")
        .select(F.col("page_id").cast("long"), "url", "html", "paths")
        .mapInArrow(_extract, from_arrow_schema(_EXTRACTED_SCHEMA))
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = ascii_lower(F.regexp_extract(or_empty("url"), "://([^/?#]*)", 1))
    return pages.withColumn("host", host)


def _cast_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = Outline(html.as_py() or "")
            scores = page.scores()
            min_score = _CANDIDATE_SCORE_RATIO * max(scores.values(), default=0)
            candidates = {
                path: score for path, score in scores.items() if score >= min_score > 0
            }
            total_score = sum(candidates.values())
            for path, score in candidates.items():
                digest = xxhash.xxh3_64_intdigest(page.text(path).encode()) >> 1
                vote = round(_FULL_VOTE * score / total_score)
                votes.append(
                    {"host": host, "path": path, "digest": digest, "vote": vote}
                )
        yield pa.RecordBatch.from_pylist(votes, _VOTES_SCHEMA)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, selected_paths = [], []
        for html, host_paths in zip(batch["html"], batch["paths"].to_pylist()):
            page = Outline(html.as_py() or "")
            scores = page.scores()
            fallback_path = max(scores, key=scores.get, default=None)
            path = next(
                (path for path in host_paths or () if path in scores), fallback_path
            )
            texts.append(page.text(path) if path else "")
            selected_paths.append(path)
        yield pa.record_batch(
            [batch["page_id"], batch["url"], texts, selected_paths], _EXTRACTED_SCHEMA
        )
