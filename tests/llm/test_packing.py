"""Tests for tokenization and sequence packing, using exact round trips and known optima."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopledger.llm import queries, tokenizing
from shopledger.llm.cutting_stock import solve_cutting_stock
from shopledger.llm.packing import assemble_sequences, pack_pieces
from shopledger.llm.tokenizing import Encoder, tokenize_into_pieces
from tests.llm.corpus import documents, sample, with_conflicting_columns, words
from tests.support import data_dir, rows_of

FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x0b\x1c\x85\xa0\u2003\u3000'sé7я語<!😀\0",
    "<|endoftext|>",
    "the",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_packed_lengths(plan):
    return Counter(
        length for pattern, count in plan.items() for length in pattern * count
    )


def assert_no_gaps(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        *offsets, n_tokens = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and n_tokens <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 8_000)
    encoder = Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    @settings(max_examples=200, deadline=None, derandomize=True, database=None)
    @given(TEXTS)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets)[1:-1]
        ] == expected

    assert_matches_tokenizer()


def test_column_generation_finds_optimum_that_greedy_packing_misses():
    # The classic worst case for first-fit decreasing, which needs 11/9 of the optimal sequence count.
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(solve_cutting_stock(histogram, 100, max_pricings=0).values()) == 1100
    plan = solve_cutting_stock(histogram, 100)
    assert sum(plan.values()) == 900 and count_packed_lengths(plan) == histogram


def test_repacks_split_sequences_near_optimally():
    rng, histogram = random.Random(0), Counter()
    for _ in range(20_000):
        first_length = rng.randint(70, 120)
        second_length = rng.randint(64, 72)
        histogram.update(
            [first_length, second_length, 256 - first_length - second_length]
        )
    plan = solve_cutting_stock(histogram, 256)
    assert count_packed_lengths(plan) == histogram and sum(plan.values()) <= 20_040


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 500)))
def test_plan_packs_every_piece_exactly_once(histogram):
    plan = solve_cutting_stock(histogram, 40)
    assert count_packed_lengths(plan) == histogram and all(
        sum(pattern) <= 40 for pattern in plan
    )


def test_packs_entire_sample_corpus_with_little_padding(spark):
    pieces = queries.packed_pieces(spark, data_dir("sf0.001")).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for row in sample("documents").to_pylist():
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected.append(
                (row["doc_id"], start, len(piece), zlib.crc32(piece), len(ids))
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert sum(piece.length for piece in pieces) >= 0.98 * 1024 * assert_no_gaps(
        pieces, 1024
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [(1, None), (2, ""), (None, "no id"), (3, " ".join(words(9_000, 0)))]
    rows += [(4, "a row that is repeated")] * 300
    pieces_df = tokenize_into_pieces(documents(spark, rows), tokenizer_path(), 48)
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df).withColumn("offset", pieces_df.start), 48
    )
    packed_rows = packed_df.collect()
    sequences = {
        row[0]: row for row in assemble_sequences(packed_df, 48, pad_id=7).collect()
    }
    assert (
        len(sequences) == assert_no_gaps(packed_rows, 48)
        and packed_rows[0].rank == "extra"
    )

    ids_by_doc = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.start):
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        ids_by_doc[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for (doc_id, text), count in Counter(rows).items():
        assert ids_by_doc[doc_id] == [*tokenizer.encode(text or "").ids, 0] * count
    for _, id_bytes, lengths in sequences.values():
        n_tokens = sum(lengths)
        padding = [] if n_tokens.bit_count() == 1 else [7] * (48 - n_tokens)
        assert np.frombuffer(id_bytes, "<u4")[n_tokens:].tolist() == padding


def test_empty_input_returns_no_pieces(spark):
    assert (
        rows_of(
            pack_pieces(
                tokenize_into_pieces(documents(spark, []), tokenizer_path(), 8), 8
            )
        )
        == []
    )
