"""Tests for URL filter rules and character n-gram models. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from shopledger.llm import queries, sql
from shopledger.llm.url_filter import ALLOW, BLOCK, apply_rules, filter_urls, score_urls
from tests.llm.corpus import query_duckdb, sample, with_conflicting_columns
from tests.support import data_dir, make_df, sort_rows, rows_of

PAGE_SCHEMA = {"page_id": "bigint", "url": "string"}


def pages(spark, rows):
    return with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows))


def log_likelihood(training_urls, url, order=4):
    def iter_ngrams(text):
        padded = "\2" * order + text + "\3"
        for pos in range(order, len(padded)):
            yield [padded[pos - depth : pos] for depth in range(order + 1)], padded[pos]

    counts_by_context = defaultdict(Counter)
    for contexts, symbol in (
        ngram for text in training_urls for ngram in iter_ngrams(text)
    ):
        for context in contexts:
            counts_by_context[context][symbol] += 1
    log_probs = []
    for contexts, symbol in iter_ngrams(url):
        prob = 1 / 70
        for counts in filter(None, map(counts_by_context.get, contexts)):
            prob = (counts[symbol] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(prob))
    return mean(log_probs)


def test_applies_longest_rule_matching_whole_domain_labels(spark):
    expected = {
        "http://WWW.Example.ORG/en/12?x": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/es/#/en": ("example.org", "/es/", "example.org/es/", BLOCK),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "x://com/fr/?to=http://a.com/de/": ("com", "/fr/", "com/fr/", ALLOW),
        "http://É.telecom/de/": ("É.telecom", "/de/", None, None),
        "http://a.org?/": ("a.org", "", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result = apply_rules(pages(spark, enumerate(expected)), queries.URL_RULES)
    assert {row.url: row[2:] for row in result.collect()} == expected


def test_sample_page_rule_verdicts_match_sql(spark):
    verdicts = queries.url_verdicts(spark, data_dir("sf0.001")).collect()
    assert {row.verdict for row in verdicts} == {ALLOW, BLOCK}
    actual = [(*row[:4], row.rule and row.verdict) for row in verdicts]
    assert sort_rows(actual) == sort_rows(
        query_duckdb(sql.URL_RULE_VERDICTS, pages=sample("pages"))
    )


def test_scores_match_reference_model_and_classify_unseen_urls(spark):
    rng = random.Random(0)
    stems = {
        ALLOW: ["news", "library", "science", "garden"],
        BLOCK: ["casino", "pills", "xx7-win"],
    }
    labels = {
        f"http://{rng.choice(parts)}{rng.choice(parts)}.example/{rng.randrange(10**5)}": verdict
        for verdict, parts in stems.items()
        for _ in range(200)
    }
    rows = [
        (url, verdict if n % 4 else None)
        for n, (url, verdict) in enumerate(labels.items())
    ]
    urls = make_df(spark, {"url": "string", "verdict": "string"}, rows + rows[:2] * 200)
    scores = {row.url: row for row in score_urls(urls).collect()}
    unseen = [url for url, verdict in rows if verdict is None]
    assert all(
        abs(scores[url].block_probability - (labels[url] == BLOCK)) < 0.3
        for url in unseen
    )

    train_set = set(rows_of(urls.filter("pmod(xxhash64(url), 5) != 0")))
    allowed, blocked = (
        [url for url, label in train_set if label == verdict] for verdict in stems
    )
    for url in unseen[::20]:
        ratio = log_likelihood(blocked, url) - log_likelihood(allowed, url)
        assert scores[url].log_ratio == pytest.approx(ratio, abs=1e-8)


def test_edge_case_rows_are_allowed_without_rules(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "http://я/\n😀"),
        *[(3, "http://a/" + "b" * 100_000)] * 2,
    ]
    result = filter_urls(pages(spark, rows), [])
    assert rows_of(result, "page_id", "verdict", "block_probability") == [
        (page_id, ALLOW, 0.5) for page_id in (1, 2, 3, 3, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(filter_urls(pages(spark, []), queries.URL_RULES)) == []
