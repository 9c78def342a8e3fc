"""Tests for temperature mixing: exponent selection and how closely plans match target weights."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from shopledger.llm.mixing import MixTarget, apply_mix, choose_exponent, plan_mix
from tests.llm.corpus import documents
from tests.support import rows_of

SIZES = {90_000: 1, 4_000: 2, 500: 4}


def weights(exponent):
    raw_weights = [
        size**exponent for size, count in SIZES.items() for _ in range(count)
    ]
    return [weight / sum(raw_weights) for weight in raw_weights]


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    uncapped_weights = weights(
        choose_exponent(SIZES, MixTarget(entropy=0.8, max_epochs=100))
    )
    assert -sum(w * math.log(w) for w in uncapped_weights) == pytest.approx(
        0.8 * math.log(7)
    )
    capped_weights = weights(
        choose_exponent(SIZES, MixTarget(entropy=0.8, max_epochs=3))
    )
    assert capped_weights[-1] * 100_000 / 500 == pytest.approx(3)
    assert choose_exponent(SIZES, MixTarget(entropy=0.1)) == 1
    assert choose_exponent({7: 1}, MixTarget()) == 1


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(max_epochs=1, budget=2)


def test_samples_each_source_by_epoch_up_to_its_budget(spark):
    sources = ["hot"] * 2000 + ["warm"] * 300 + [None] * 40 + [""] * 60
    rows = [(n, "word " * (n % 20), source) for n, source in enumerate(sources)]
    plan_df = plan_mix(
        documents(spark, rows), MixTarget(0.9, max_epochs=2.5), block_tokens=300
    )
    streams = defaultdict(list)
    tokens_by_source = Counter()
    for row in sorted(plan_df.collect(), key=lambda row: row.position):
        streams[row.source].append(row)
    for n, _, source in rows:
        tokens_by_source[source] += n % 20 + 1

    exponent = streams["hot"][0].exponent
    total_weight = sum(tokens**exponent for tokens in tokens_by_source.values())
    assert 0 < exponent < 1 and streams.keys() == tokens_by_source.keys()
    for source, stream in streams.items():
        *offsets, sampled_tokens = accumulate(
            (row.n_tokens for row in stream), initial=0
        )
        assert [row.offset for row in stream] == offsets
        assert stream[0].weight == pytest.approx(
            tokens_by_source[source] ** exponent / total_weight
        )
        assert sampled_tokens == pytest.approx(
            stream[0].weight * tokens_by_source.total(), abs=11
        )
        doc_counts = Counter(row.doc_id for row in stream)
        counts = [doc_counts[n] for n, _, doc_source in rows if doc_source == source]
        assert max(counts) - min(counts) <= 1
    assert streams[None][0].budget == pytest.approx(2.5 * tokens_by_source[None], abs=1)
    first_epoch, second_epoch = (
        [row.doc_id for row in streams[None] if row.epoch == n] for n in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_preserves_edge_case_rows_and_all_columns(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        *[(3, "x y", None)] * 2,
        (None, "x " * 300_000, "b"),
    ]
    docs_df = documents(spark, rows)
    mixed_df = apply_mix(docs_df, plan_mix(docs_df, MixTarget(max_epochs=2, budget=2)))
    assert mixed_df.columns == docs_df.columns and rows_of(mixed_df) == rows_of(
        docs_df.union(docs_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(plan_mix(documents(spark, []))) == []
