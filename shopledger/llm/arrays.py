"""NumPy and Arrow helpers for processing text batches on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20
BATCH_ROWS = 1 << 12


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``text`` and ``BATCH_ROWS`` rows.

    Individual texts are never split.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts, _ = find_runs(
            lengths_to_offsets(lengths)[:-1] // target_bytes
            + np.arange(len(lengths)) // BATCH_ROWS
        )
        for start, end in pairwise([*starts, len(lengths)]):
            yield batch.slice(start, end - start)
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedBatch:
    """A batch of texts tokenized on ASCII whitespace, with A-Z lowercased."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(pc.ascii_lower(texts))
        # Insert a space before each text, and pad the end so 8-byte reads stay in bounds.
        self._data = np.insert(
            data, np.concatenate([offsets, np.full(8, len(data))]), 0x20
        )
        is_space = (self._data == 0x20) | (self._data - np.uint8(0x09) <= 0x0D - 0x09)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2].copy()
        self.counts = np.diff(
            np.searchsorted(self._starts, offsets + np.arange(len(offsets)))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed by summing its 8-byte chunk hashes."""
        hashes = self._chunk_hashes(self._starts, self._ends)
        extra_chunks = (self._ends - self._starts - 1) >> 3
        long_tokens = np.flatnonzero(extra_chunks)
        token_indices = np.repeat(long_tokens, extra_chunks[long_tokens])
        starts = self._starts[token_indices] + 8 * concat_ranges(
            1, extra_chunks[long_tokens]
        )
        np.add.at(
            hashes, token_indices, self._chunk_hashes(starts, self._ends[token_indices])
        )
        return hashes

    def _chunk_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        chunks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))[
            starts
        ]
        remaining_bytes = (ends - starts).view(np.uint64)
        chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
        return mix64(mix64(chunks) + remaining_bytes)
