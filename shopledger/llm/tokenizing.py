"""Tokenize documents and split their token IDs into pieces of bounded length."""

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
    text_bytes,
)

_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
_BATCH_BYTES = 4 << 20
_MEMO_BYTES = 48 << 20
_WORDS_PER_CALL = 128
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_piece_tokens: int,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each (doc_id, text) row, append EOS and split every ``max_piece_tokens`` tokens.

    Returns doc_id, start, length, doc_tokens and ``ids`` (packed as little-endian uint32). Null or
    empty text yields only ``eos_token_id``. Every row is encoded without truncation, including
    duplicates and rows with null IDs. Other columns are ignored. ``tokenizer_path`` is read only
    on the driver.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers keep the broadcast value between tasks, so the encoder and its cache are reused.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        for batch in split_text_batches(batches, _BATCH_BYTES):
            ids, offsets = broadcast.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4", copy=False)
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // max_piece_tokens)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = concat_ranges(0, piece_counts) * max_piece_tokens
            lengths = np.minimum(doc_tokens[doc_indices] - starts, max_piece_tokens)
            piece_bytes = _slice_bytes(ids, 4 * lengths_to_offsets(lengths)).cast(
                pa.binary()
            )
            yield pa.record_batch(
                [
                    batch["doc_id"].take(doc_indices),
                    starts,
                    lengths,
                    doc_tokens[doc_indices],
                    piece_bytes,
                ],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, _PIECES
    )


class Encoder:
    """A tokenizer wrapper that caches token IDs per word when doing so cannot change the output.

    A plain byte-level tokenizer always starts a new token at the space before a word. Texts are
    split at those spaces, and only words missing from a size-bounded cache go to the tokenizer.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._is_wordwise = _is_plain_byte_level(config)

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[list(_SPACE_LEADS)] = False
        for token in config["added_tokens"]:
            content = token["content"].encode()
            self._token_bytes[token["id"]], self._opens_word[content[0]] = (
                len(content),
                False,
            )

        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, text_offsets = text_bytes(texts)
        if not self._is_wordwise:
            return self._encode_each(_slice_bytes(data, text_offsets))
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _slice_bytes(data, word_offsets).dictionary_encode()
        ids, starts, lengths = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = lengths[codes]
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids[concat_ranges(starts[codes], lengths)], token_offsets

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == 0x20)
        is_word_start[space_positions] = self._opens_word[data[space_positions + 1]]
        return is_word_start

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up distinct ``words`` in the cache, encoding any misses.

        Returns a token ID buffer and each word's start and length within it.
        """
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        new_ids, new_offsets = self._encode_words(new_words)
        ids = np.concatenate([self._ids, new_ids])
        offsets = np.concatenate([self._bounds, len(self._ids) + new_offsets[1:]])
        if (
            self._words.nbytes + new_words.nbytes + ids.nbytes + offsets.nbytes
            <= _MEMO_BYTES
        ):
            self._words, self._ids, self._bounds = (
                pa.concat_arrays([self._words, new_words]),
                ids,
                offsets,
            )
        return (
            ids,
            offsets[cache_indices],
            offsets[cache_indices + 1] - offsets[cache_indices],
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, then recover the word boundaries from token byte lengths."""
        data, offsets = text_bytes(words)
        joins_previous = self._word_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        joins_previous[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_each(
            _slice_bytes(data, offsets[np.append(~joins_previous, True)])
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one text per call so that the tokenizer uses only this task's core."""
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text.decode(errors="replace")], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )


def _slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
