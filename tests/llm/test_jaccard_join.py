"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest

from shopledger.llm import jaccard_join, linking, queries, shingle_census, sql
from shopledger.llm.jaccard_join import jaccard_components
from tests.llm.corpus import (
    query_duckdb,
    documents,
    label_connected_components,
    sample,
    words,
    words_of,
)
from tests.support import data_dir, sort_rows, rows_of


def brute_force_clusters(texts, width=5, percent=80):
    shingle_sets = [
        {
            tuple(tokens[n : n + width])
            for n in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in map(words_of, texts)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = label_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingles), component_ids[n]) for n, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("fan_out", [shingle_census._FAN_OUT, 7])
def test_sample_corpus_matches_reference_sql_regardless_of_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(shingle_census, "_FAN_OUT", fan_out)
    expected = sort_rows(
        query_duckdb(sql.NEAR_DUPLICATE_DOCUMENTS, documents=sample("documents"))
    )
    assert (
        rows_of(queries.near_duplicate_documents(spark, data_dir("sf0.001")))
        == expected
    )
    assert any(doc_id != component for doc_id, _, component in expected)


def test_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    base = words(104, 0)
    chain = words(200, 1)
    long_doc = words(400_000, 2)
    texts = [
        *(
            None,
            "",
            " \t\r\n",
            "",
            "Two words",
            "two\x0bWORDS",
            "two words more",
            "É x",
            "é x",
        ),
        *(
            "a\xa0b",
            "a b",
            "x " * 50,
            "x " * 5,
            "x " * 4,
            "\0",
            "\0\0",
            "y" * 99,
            "y" * 98 + "z",
        ),
        # Similarity to the first text: the second is exactly at the threshold, the third just below.
        *map(" ".join, (base, base[:84], base[21:])),
        *(" ".join(chain[start : start + 104]) for start in range(90, -1, -10)),
        *map(
            " ".join,
            (long_doc, long_doc[60_000:], long_doc[:200_000] + words(200_000, 3)),
        ),
    ]
    extra_rows = [(4, "Two words"), (None, "two words"), (None, "alone")]
    result_df = jaccard_components(documents(spark, [*enumerate(texts), *extra_rows]))
    expected = [*brute_force_clusters(texts), (4, 1, 4), (None, 1, 4), (None, 1, None)]
    assert rows_of(result_df) == sort_rows(expected)


def test_join_is_exact_without_rare_shingles(spark, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_MEMBERS", 8)
    rng, vocabulary = random.Random(0), words(18, 0)
    texts = [" ".join(rng.sample(vocabulary, rng.randint(6, 11))) for _ in range(120)]
    expected = brute_force_clusters(texts, width=1, percent=65)
    assert 20 < len({component for *_, component in expected}) < 110
    assert (
        rows_of(jaccard_components(documents(spark, enumerate(texts)), 1, 0.65))
        == expected
    )


def test_comparisons_stay_linear_for_large_cluster_and_frequent_passage(
    spark, monkeypatch
):
    pair_counts = []
    original_similar = jaccard_join._similar

    def similar_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_similar", similar_spy)
    base, passage = words(150, 0), words(100, 1)
    near_duplicates = [
        [*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]] for n in range(600)
    ]
    texts = (
        near_duplicates
        + [base] * 600
        + [passage + words(20, n + 2) for n in range(600)]
    )
    result_df = jaccard_components(documents(spark, enumerate(map(" ".join, texts))))
    assert rows_of(result_df, "doc_id", "component_id") == [
        (n, n * (n >= 1200)) for n in range(1800)
    ]
    assert sum(pair_counts) < 3 * len(near_duplicates)


def test_empty_input_returns_no_rows(spark):
    assert rows_of(jaccard_components(documents(spark, []))) == []
