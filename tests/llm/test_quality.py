"""Tests for the compression-based classifier and its calibration, evaluated on held-out labels."""

import math
from statistics import mean

import pytest
from pyspark.sql import functions as F

from shopledger.llm import queries
from shopledger.llm.calibration import calibrate
from shopledger.llm.quality import fit_quality_model, filter_by_quality
from tests.llm.corpus import documents, sample, words
from tests.support import data_dir, make_df, rows_of, collect_values

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def test_calibration_recovers_logistic_curve_and_stays_finite():
    probabilities = {x / 10: 1 / (1 + math.exp(1 - 3 * x / 10)) for x in range(-20, 21)}
    curve = calibrate([(x, 1e5 * p, 1e5 * (1 - p)) for x, p in probabilities.items()])
    assert (curve.intercept, *curve.slopes) == pytest.approx((-1, 3), rel=1e-3)
    assert 0 < calibrate([(-1, 0, 9), (1, 9, 0)]).slopes[0] < 5
    single_class_curve = calibrate([(1, 9, 0), (2, 9, 0)])
    assert (
        0 < single_class_curve.intercept < 5
        and single_class_curve.slopes == pytest.approx((0,))
    )


def test_predicts_held_out_labels(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in sample("labels", "sf0.01").to_pylist()
    }
    scored_rows = queries.quality_scores(spark, data_dir("sf0.01")).collect()
    assert len(scored_rows) == len(sample("documents", "sf0.01"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    held_out = [
        (row, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert mean(row.predicted == label for row, label in held_out) >= 0.95
    assert mean(not row.predicted for row, label in held_out if label == 0) >= 0.75
    assert mean((row.score - label) ** 2 for row, label in held_out) < 0.04


def test_filters_edge_case_rows_by_full_text(spark):
    def make_good_text(seed, count=80):
        return " ".join(words(count, seed))

    def make_bad_text(seed, count=80):
        return "!! ".join(words(count, seed)).upper()

    rows = [
        (n, (make_good_text if n % 2 else make_bad_text)(n)) for n in range(200)
    ] * 2 + [(200, None), (None, "x")]
    labels = [(n, n % 2) for n in range(300)] * 2 + [(0, 1), (None, 1), (1, None)]
    model = fit_quality_model(
        documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels)
    )
    eval_docs = [
        (1, None),
        (2, ""),
        (3, make_good_text(900) + make_bad_text(901, 100_000)),
        (4, make_good_text(902, 100_000)),
    ]
    eval_docs = documents(spark, eval_docs + [(None, make_good_text(903))] * 2)
    filtered_df = filter_by_quality(eval_docs, model, 0.3)
    assert filtered_df.columns == eval_docs.columns and collect_values(
        filtered_df, "doc_id"
    ) == [4, None, None]


def test_nonempty_text_scores_one_half_without_training_data(spark):
    model = fit_quality_model(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    scored_df = documents(spark, [(1, "a"), (2, "")]).select(
        "doc_id", model.score(F.col("text"))
    )
    assert rows_of(scored_df) == [(1, 0.5), (2, 0.0)]
    assert rows_of(filter_by_quality(documents(spark, []), model, 0.3)) == []
