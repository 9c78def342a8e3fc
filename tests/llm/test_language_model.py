"""Tests for the maximum-entropy language model: exact counts, normalization and held-out scores."""

import math
import pickle
import random
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shopledger.llm import language_model, maxent, queries, sql
from shopledger.llm.language_model import score_documents, train_language_model
from shopledger.llm.maxent import FrequencyClasses, MaxEnt, Settings, zero_weights
from tests.llm.corpus import query_duckdb, documents, sample, words, words_of
from tests.support import assert_same_rows, data_dir, rows_of

SMALL_SETTINGS = Settings(classes=4, hash_bits=12, step_tokens=256)


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(spark):
    table = sample("documents")
    held_out = [
        zlib.crc32(str(n).encode()) % 7 == 2 for n in table["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": table["doc_id"], "held_out": held_out})
    scored_rows = queries.language_model_scores(spark, data_dir("sf0.001")).collect()
    expected = query_duckdb(sql.UNIGRAM_SCORES, documents=table, folds=folds)
    assert_same_rows([row[:6] for row in scored_rows], expected)
    held_out_rows = [row for row in scored_rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain > 0.1


def test_learns_word_order_and_skip_grams_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_TOKENS_PER_TASK", 4_000)
    monkeypatch.setattr(language_model, "_FAN_IN", 2)
    rng = random.Random(0)

    def make_sentence():
        topic = rng.choice("ab")
        return f"open{topic} {rng.choice('xyz')} close{topic}"

    texts = [" ".join(make_sentence() for _ in range(20)) for _ in range(400)]
    model = train_language_model(
        documents(spark, enumerate(texts)), SMALL_SETTINGS, rounds=2
    )
    eval_texts = ["opena x closea", "opena x closeb", "closea opena x"]
    scored_df = score_documents(documents(spark, enumerate(eval_texts)), model)
    correct, wrong_skip_gram, wrong_order = scored_df.orderBy("doc_id").collect()
    assert correct.base_score == pytest.approx(wrong_order.base_score)
    assert correct.score > max(wrong_skip_gram.score, wrong_order.score) + 1


@pytest.mark.parametrize("lexicon_words", [1 << 20, 100])
def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(
    spark, lexicon_words
):
    frequent_texts = [" ".join(words(1_500, 0))] * 40
    texts = frequent_texts + ["reading writing", "singing dancing"] * 30
    corpus_df = documents(spark, enumerate(texts))
    model = train_language_model(corpus_df, rounds=1, lexicon_words=lexicon_words)
    eval_texts = ["reading writing", "reading dancing", "singing writing"]
    scored_df = score_documents(documents(spark, enumerate(eval_texts)), model)
    correct, *incorrect = scored_df.orderBy("doc_id").collect()
    assert all(correct.base_score == pytest.approx(row.base_score) for row in incorrect)
    assert all(correct.score > row.score + 0.5 for row in incorrect)


@pytest.mark.parametrize("parts", [2, 3, 16])
def test_next_word_probabilities_sum_to_one(parts):
    settings = Settings(classes=parts, hash_bits=10)
    classes = FrequencyClasses([(90_000, 1), (700, 9), (5, 300), (1, 5_000)], parts)
    weights = np.random.default_rng(0).standard_normal(
        (settings.rows, parts), np.float32
    )
    next_words = np.arange(classes.known + classes.spare)
    bigrams = np.column_stack([np.full_like(next_words, 7), next_words]).ravel()
    log_probs = MaxEnt(settings, classes, weights).log_probabilities(
        bigrams, np.full_like(next_words, 2)
    )
    assert np.exp(log_probs[1::2]).sum() == pytest.approx(1, abs=1e-5)


def test_weight_table_scales_with_corpus_unless_size_is_explicit():
    small, large, huge = (Settings().sized_for(10**power).rows for power in (6, 9, 12))
    assert small < large < huge
    assert SMALL_SETTINGS.sized_for(10**12) == SMALL_SETTINGS


def test_text_probabilities_sum_to_almost_one(spark):
    texts = ["", "a", "b", "a b", "a", ""] * 200
    model = train_language_model(
        documents(spark, enumerate(texts)), SMALL_SETTINGS, rounds=1
    )
    eval_texts = [
        " ".join(f"{n:b}"[1:].translate({48: "a", 49: "b"})) for n in range(1, 256)
    ]
    scored_rows = score_documents(
        documents(spark, enumerate(eval_texts)), model
    ).collect()
    assert 0.98 < sum(10**row.score for row in scored_rows) <= 1


def test_counts_are_exact_for_edge_cases_and_out_of_lexicon_words(spark):
    long_text = " ".join(words(3_000, 0) * 70)
    rows = [
        (1, None),
        (2, ""),
        *[(3, "A a\tÉ é")] * 2,
        (None, "a " + "z" * 999),
        (4, long_text),
    ]
    model = train_language_model(documents(spark, rows), rounds=1, lexicon_words=100)
    counts = Counter(word for _, text in rows for word in [*words_of(text), None])
    total = counts.total() + len(counts) + 1
    rows.append((5, "a unseen"))
    expected = []
    for doc_id, text in rows:
        frequencies = [counts[word] for word in [*words_of(text), None]]
        base_score = sum(math.log10((count + 1) / total) for count in frequencies)
        expected.append(
            (doc_id, len(frequencies), sum(map(bool, frequencies)), base_score)
        )
    scored_rows = score_documents(documents(spark, rows), model).collect()
    assert_same_rows([row[:4] for row in scored_rows], expected)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_empty_corpus_produces_uniform_model(spark):
    model = train_language_model(documents(spark, []), SMALL_SETTINGS, rounds=1)
    assert rows_of(score_documents(documents(spark, []), model)) == []
    scored_df = score_documents(documents(spark, [(1, "a")]), model)
    assert rows_of(scored_df) == [(1, 2, 0, 0.0, pytest.approx(2 * math.log10(1 / 16)))]


def test_training_does_not_collect_full_weight_table(spark):
    corpus_df = documents(spark, enumerate(["a b c"] * 10))
    # Warm up so that module imports are excluded from the memory measurement.
    train_language_model(corpus_df, SMALL_SETTINGS, rounds=1)
    tracemalloc.start()
    try:
        model = train_language_model(corpus_df, rounds=1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < zero_weights(model.settings).nbytes / 2


def test_lexicon_contains_only_most_frequent_words(spark):
    corpus_df = documents(
        spark, enumerate([" ".join(words(500, 0)), " ".join(words(300, 1) * 2)])
    )
    model = train_language_model(corpus_df, SMALL_SETTINGS, rounds=1, lexicon_words=400)
    hashes, _, ranks = np.array(rows_of(model.vocabulary)).T
    assert np.array_equal(
        model.lexicon.value.look_up(hashes), np.where(ranks < 400, ranks, -1)
    )


@pytest.mark.parametrize("parts", [3, 16])
def test_gradients_are_summed_by_row_in_small_blocks(parts):
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 20_000, 8_192)
    errors = rng.standard_normal((len(rows), parts), np.float32)
    expected = np.zeros((20_000, parts))
    np.add.at(expected, rows, errors)
    blocks = list(maxent._sum_errors_by_row(rows, errors, (errors**2).mean(axis=1)))
    unique_rows, sums, mean_squares = map(np.concatenate, zip(*blocks))
    assert len(blocks) > 2 and sorted(unique_rows) == sorted(set(rows))
    assert np.allclose(sums, expected[unique_rows], atol=1e-5)
    assert np.allclose(
        mean_squares, (expected[unique_rows] ** 2).mean(axis=1), atol=1e-5
    )


def test_total_broadcast_size_for_small_corpus_is_below_weight_table_size(
    spark, monkeypatch
):
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    corpus_df = documents(spark, [(n, " ".join(words(300, n))) for n in range(50)])
    model = train_language_model(corpus_df)
    assert 0 < sum(broadcast_sizes) < zero_weights(model.settings).nbytes / 2


@pytest.mark.parametrize("dtype", [np.float16, np.float32])
def test_compressed_weights_round_trip_losslessly(dtype):
    weights = np.random.default_rng(0).standard_normal((100, 17)).astype(dtype)
    weights[0, :4] = -0.0, np.inf, np.nan, np.finfo(dtype).smallest_subnormal
    for original in (weights[:, :-1], weights[:, -1]):
        restored = pickle.loads(pickle.dumps(language_model._CompressedArray(original)))
        assert (restored.dtype, restored.shape) == (original.dtype, original.shape)
        assert restored.tobytes() == original.tobytes()


def test_bucketed_lookup_scores_match_lexicon_lookup_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_BLOCK_TEXTS", 3)
    monkeypatch.setattr(language_model, "_BUCKET_WORDS", 100)
    texts = [" ".join(words(30, n) * 2 + words(5, 0)) for n in range(60)]
    model = train_language_model(
        documents(spark, enumerate(texts[:40])), SMALL_SETTINGS, rounds=1
    )
    small_lexicon = spark.sparkContext.broadcast(
        language_model._Lexicon(model.vocabulary, 3)
    )
    for eval_texts in ([*texts, None, "", "unseen " * 500], ["unseen"]):
        corpus_df = documents(spark, enumerate(eval_texts))
        scored_df = score_documents(corpus_df, replace(model, lexicon=small_lexicon))
        assert_same_rows(rows_of(scored_df), rows_of(score_documents(corpus_df, model)))
