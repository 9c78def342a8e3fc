"""Tests for SpotSigs signatures against a pure-Python reference implementation."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopledger.llm.spot_signatures import (
    COMMON_WORDS,
    SpotSigsConfig,
    fingerprint,
    fingerprint_components,
    jaccard_similarity,
)
from tests.llm.corpus import documents, label_connected_components, words
from tests.support import make_df, sort_rows, get_query_plan, rows_of


def spots(text, length=2, distance=1):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    content = [word for word in tokens if word not in COMMON_WORDS]
    if content == tokens:
        return {
            ("", *tokens[n : n + distance * length : distance])
            for n in range(len(tokens))
        }
    anchors, content_index = [("", 0)], 0
    for word in tokens:
        if word in COMMON_WORDS:
            anchors.append((word, content_index))
        else:
            content_index += 1
    return {
        (x, *content[n + distance - 1 : n + distance * length : distance])
        for x, n in anchors
    }


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def generate_prose(count, seed):
    rng = random.Random(seed)
    return [rng.choice(["the", "Of", "is,", word, word]) for word in words(count, seed)]


@pytest.mark.parametrize("length, distance, threshold", [(2, 1, 0.01), (3, 2, 0.5)])
def test_signature_jaccard_similarity_matches_reference(
    spark, length, distance, threshold
):
    base = generate_prose(200, 0)
    texts = [
        None,
        "",
        "?!",
        "the",
        "no anchor here",
        "NO ANCHOR, here!",
        "the ÉTÉ",
        "The été",
    ]
    texts += map(
        " ".join, (base, base[:150], base[:90], base[50:] + generate_prose(50, 1))
    )
    pairs = make_df(spark, {"a": "string", "b": "string"}, combinations(texts, 2))
    a, b = (
        SpotSigsConfig(chain_length=length, distance=distance).signatures(F.col(x))
        for x in "ab"
    )
    result = pairs.select(
        "a", "b", jaccard_similarity(a, b, threshold), fingerprint(a) == fingerprint(b)
    )
    assert "Python" not in get_query_plan(result)
    for left, right, similarity, same_fingerprint in result.collect():
        expected = jaccard(
            spots(left, length, distance), spots(right, length, distance)
        )
        assert (similarity, same_fingerprint) == (
            expected * (expected >= threshold),
            expected == 1,
        )


def test_signatures_cover_entire_text_without_anchors(spark):
    text = words(100, 0)
    same_prefix = text[:2] + words(98, 1)
    different_prefix = ["другое", *text[1:]]
    rows = [
        (" ".join(text), " ".join(other)) for other in (same_prefix, different_prefix)
    ]
    a, b = (SpotSigsConfig().signatures(F.col(x)) for x in "ab")
    pairs = make_df(spark, {"a": "string", "b": "string"}, rows)
    result = pairs.select(F.size(a), jaccard_similarity(a, b, 0.001))
    assert rows_of(result) == [(100, 1 / 199), (100, 99 / 101)]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(0)
    long_doc = generate_prose(200_000, 99)
    excerpts = [
        generate_prose(300, n % 12)[rng.randint(0, 60) : rng.randint(120, 300)]
        for n in range(60)
    ]
    texts = [
        None,
        "",
        "",
        *map(" ".join, [*excerpts, excerpts[0], long_doc, long_doc[20_000:]]),
    ]
    signatures = list(map(spots, texts))
    pairs = combinations(range(len(signatures)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if signatures[a] and jaccard(signatures[a], signatures[b]) >= 0.8
    ]
    labels = label_connected_components(range(len(signatures)), edges)
    expected = [(n, len(signatures[n]), labels[n]) for n in [*labels, 3]] + [
        (None, len(signatures[3]), 3)
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    assert len(edges) > 10
    assert rows_of(fingerprint_components(documents(spark, rows))) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(fingerprint_components(documents(spark, []))) == []
