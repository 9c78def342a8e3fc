"""Numerical routines for a hashed maximum-entropy model with a class-factored softmax.

See Goodman, "Classes for fast maximum entropy training", 2001, and Mikolov et al., "Strategies
for training large scale neural network language models", 2011. A word is predicted hierarchically:
its frequency class, then a subclass, and so on down to a single word. At each level a feature
selects one hashed row of weights, so a token accesses only a few short rows of the table.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from shopledger.llm.arrays import lengths_to_offsets, mix64, concat_ranges, find_runs

# Damps a row's first updates, so that a feature seen only once or twice has little effect.
_INITIAL_ACCUMULATOR = 4.0
_MAX_LOGIT = 40.0
_MIN_HASH_BITS = 18
_ROWS_PER_ROOT_TOKEN = 32
_CACHE_LINE_BYTES = 64
# Small enough for a block to stay in the CPU cache between operations.
_BLOCK_ROWS = 3072
# Every batch uses the upper levels, so their splits are cached, up to this many subclasses in total.
_MAX_CACHED_PARTS = 1 << 19


@dataclass(frozen=True)
class Settings:
    """Model dimensions and training hyperparameters.

    ``classes`` is the branching factor at each level. A template lists the backward offsets of a
    feature's context words: (1,) is a bigram, (1, 2) a trigram, and (2,) a skip-gram. Each template
    hashes into ``2 ** hash_bits`` rows; by default this is derived from the training token count.
    """

    classes: int = 16
    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    hash_bits: int | None = None
    learning_rate: float = 0.25
    step_tokens: int = 8192

    @property
    def rows(self) -> int:
        return len(self.templates) << self.hash_bits

    def sized_for(self, num_tokens: int) -> "Settings":
        """Return settings with ``hash_bits`` derived from the token count, unless already set.

        Each task holds the whole table, so it grows only with the square root of the token count.
        """
        if self.hash_bits is not None:
            return self
        bits = round(math.log2(_ROWS_PER_ROOT_TOKEN * math.sqrt(num_tokens + 1)))
        return replace(self, hash_bits=max(bits, _MIN_HASH_BITS))


class FrequencyClasses:
    """A hierarchy of word classes, with words identified by descending frequency rank.

    A class is a range of ranks, split into ``classes`` subclasses of roughly equal mass. A word's
    mass is its count plus one. The hierarchy is derived from ``count_histogram``, pairs of (count,
    number of words with that count), so nothing is stored per word. The ``spare`` ranks after the
    ``known`` ranks are reserved for out-of-vocabulary words.
    """

    def __init__(self, count_histogram: Iterable[tuple[int, int]], classes: int):
        self.classes, self.spare = classes, classes**2
        self._counts, num_words = np.array(
            [*sorted(count_histogram, reverse=True), (0, self.spare)]
        ).T
        self._ranks, self._masses = lengths_to_offsets(num_words), lengths_to_offsets(
            num_words * (self._counts + 1)
        )
        self.known = int(self._ranks[-2])

    def counts(self, ranks: np.ndarray) -> np.ndarray:
        return self._counts[np.searchsorted(self._ranks, ranks, "right") - 1]

    def steps(self, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per level, the indices of the tokens that reach it, each token's class and target
        subclass, and each class's hash and subclass log priors.
        """
        words, word_indices = np.unique(ranks, return_inverse=True)
        tokens = np.arange(len(ranks))
        lows = self._ranks[:1]
        highs = self._ranks[-1:]
        upper_levels = iter(self._upper_levels)
        while len(tokens):
            starts, ends, hashes, biases = next(upper_levels, None) or self._level(
                lows, highs
            )
            subclasses = np.searchsorted(starts, words, "right") - 1
            classes, targets = np.divmod(subclasses, self.classes)
            yield tokens, classes.take(word_indices), targets.take(
                word_indices
            ), hashes, biases

            is_internal = ends[subclasses] - starts[subclasses] > 1
            remaining = np.flatnonzero(is_internal.take(word_indices))
            tokens = tokens.take(remaining)
            word_indices = (np.cumsum(is_internal) - 1).take(
                word_indices.take(remaining)
            )
            words = words[is_internal]
            subclasses = subclasses[is_internal]
            subclasses = subclasses[find_runs(subclasses)[0]]
            lows, highs = starts[subclasses], ends[subclasses]

    @cached_property
    def _upper_levels(self) -> list[tuple[np.ndarray, ...]]:
        levels = []
        capacity = _MAX_CACHED_PARTS // self.classes
        lows, highs = self._ranks[:1], self._ranks[-1:]
        while 0 < len(lows) <= capacity:
            levels.append(self._level(lows, highs))
            capacity -= len(lows)
            starts, ends, *_ = levels[-1]
            is_internal = ends - starts > 1
            lows = starts[is_internal]
            highs = ends[is_internal]
        return levels

    def _level(self, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return subclass start and end ranks, and each class's hash and subclass log priors."""
        bounds = self._cut(lows, highs)
        masses = np.diff(self._mass_below(bounds)).astype(np.float32)
        biases = np.log(np.maximum(masses / masses.sum(axis=1, keepdims=True), 1e-30))
        hashes = mix64(mix64(lows) + highs.astype(np.uint64))
        return bounds[:, :-1].ravel(), bounds[:, 1:].ravel(), hashes, biases

    def _cut(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Return each range's subclass boundaries. A subclass is empty only if no words remain."""
        indices = np.arange(self.classes + 1)
        low_mass = self._mass_below(lows)[:, None]
        high_mass = self._mass_below(highs)[:, None]
        quantiles = np.interp(
            low_mass + (high_mass - low_mass) / self.classes * indices,
            self._masses,
            self._ranks,
        )
        increasing_bounds = (
            np.maximum.accumulate(np.rint(quantiles).astype(np.int64) - indices, axis=1)
            + indices
        )
        return np.minimum(increasing_bounds, highs[:, None])

    def _mass_below(self, ranks: np.ndarray) -> np.ndarray:
        return np.interp(ranks, self._ranks, self._masses)


def zero_weights(settings: Settings) -> np.ndarray:
    """Allocate a zeroed weight table, cache-line aligned so that a row takes one memory read."""
    num_bytes = settings.rows * settings.classes * 4
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return (
        buffer[start : start + num_bytes]
        .view(np.float32)
        .reshape(settings.rows, settings.classes)
    )


class MaxEnt:
    """Learned weights on top of a fixed unigram prior. An untrained model predicts the prior."""

    def __init__(
        self, settings: Settings, classes: FrequencyClasses, weights: np.ndarray
    ):
        self.settings = settings
        self.classes = classes
        self.weights = weights

    def log_probabilities(self, ranks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each token, for texts of the given lengths."""
        log_probs = np.zeros(len(ranks))
        for tokens, _, scores, totals, targets in self._predictions(ranks, lengths):
            log_probs[tokens] += np.log(scores.take(targets) / totals)
        return log_probs

    def learn(
        self, ranks: np.ndarray, lengths: np.ndarray, accumulator: np.ndarray
    ) -> None:
        """Apply AdaGrad updates in place. ``accumulator`` sums each row's squared gradients."""
        settings = self.settings
        row_dtype = np.dtype((np.void, self.weights.strides[0]))
        template_tables = list(
            zip(self._by_template(self.weights), self._by_template(accumulator))
        )
        for _, rows, errors, totals, targets in self._predictions(ranks, lengths):
            errors /= totals.repeat(settings.classes).reshape(errors.shape)
            errors.ravel()[targets] -= 1
            squared_errors = _mean_squares(errors)
            for template_rows, (weights, template_accumulator) in zip(
                rows, template_tables
            ):
                for unique_rows, gradient, squares in _sum_errors_by_row(
                    template_rows, errors, squared_errors
                ):
                    template_accumulator[unique_rows] = total = (
                        template_accumulator.take(unique_rows) + squares
                    )
                    rates = -settings.learning_rate / np.sqrt(
                        _INITIAL_ACCUMULATOR + total
                    )
                    updated = np.einsum("ij,i->ij", gradient, rates)
                    updated += weights.take(
                        unique_rows, axis=0, out=gradient, mode="clip"
                    )
                    weights.view(row_dtype).put(unique_rows, updated.view(row_dtype))

    def _predictions(
        self, ranks: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per level and mini-batch, the token indices, their weight rows by template, the
        unnormalized subclass probabilities, their sums, and the flat index of each target.
        """
        settings = self.settings
        features = self._features(ranks, lengths)
        template_tables = self._by_template(self.weights)
        ones = np.ones(settings.classes, np.float32)
        for tokens, classes, targets, hashes, biases in self.classes.steps(ranks):
            # Use a separate odd multiplier per class so hash collisions do not repeat across classes.
            multipliers = hashes | np.uint64(1)
            for batch in _chunk_slices(len(tokens), settings.step_tokens):
                keys = features.take(tokens[batch], axis=1)
                keys *= multipliers.take(classes[batch])
                keys >>= np.uint64(64 - settings.hash_bits)
                rows = keys.view(np.int64)
                scores = biases.take(classes[batch], axis=0)
                for block in _chunk_slices(len(scores), _BLOCK_ROWS):
                    logits = scores[block]
                    for template_rows, weights in zip(rows[:, block], template_tables):
                        logits += weights.take(template_rows, axis=0, mode="clip")
                    np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
                row_offsets = np.arange(0, scores.size, settings.classes)
                yield tokens[batch], rows, scores, scores @ ones, row_offsets + targets[
                    batch
                ]

    def _by_template(self, table: np.ndarray) -> list[np.ndarray]:
        return [
            table[rows]
            for rows in _chunk_slices(len(table), 1 << self.settings.hash_bits)
        ]

    def _features(self, ranks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each template at each token. Context before the start of a text is zero-padded."""
        positions = concat_ranges(0, lengths)
        symbols = ranks.astype(np.uint64) + np.uint64(1)
        features = np.zeros((len(self.settings.templates), len(ranks)), np.uint64)
        for feature, distances in zip(features, self.settings.templates):
            for distance in distances:
                feature[:] = mix64(
                    feature + np.roll(symbols, distance) * (positions >= distance)
                )
        return features


def _chunk_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _mean_squares(values: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", values, values) / values.shape[1]


def _sum_errors_by_row(
    rows: np.ndarray, errors: np.ndarray, squared_errors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of distinct ``rows``, with each row's summed error and its mean square."""
    bits = len(rows).bit_length()
    keys = np.sort(rows << bits | np.arange(len(rows)))
    rows, tokens = keys >> bits, keys & ((1 << bits) - 1)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = rows[1:] != rows[:-1]
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]

    last_indices = np.flatnonzero(is_last & ~is_first)
    earlier_indices = np.flatnonzero(~is_last)
    group_ids = np.cumsum(is_first.take(earlier_indices)) - 1
    sums, terms = (
        errors.take(tokens.take(indices), axis=0)
        for indices in (last_indices, earlier_indices)
    )
    # View the values as complex numbers to add two columns at a time.
    view_dtype = np.float32 if errors.shape[1] % 2 else np.complex64
    for total, term in zip(sums.view(view_dtype).T, terms.view(view_dtype).T):
        np.add.at(total, group_ids, term)
    yield rows.take(last_indices), sums, _mean_squares(sums)

    singletons = np.flatnonzero(is_first & is_last)
    rows, tokens = rows.take(singletons), tokens.take(singletons)
    for block in _chunk_slices(len(singletons), _BLOCK_ROWS):
        yield rows[block], errors.take(tokens[block], axis=0), squared_errors.take(
            tokens[block]
        )
