"""Train a maximum-entropy language model on a full corpus and score texts with it.

A text is tokenized into words, with A-Z lower-cased, plus one end token. Every vocabulary word,
however rare, is predicted from the preceding words and keeps its own id in the context features of
the following words. Words are identified by 64-bit hashes, and within the model by frequency rank.

The vocabulary is a DataFrame of any size. Only its most frequent words are broadcast; the ranks of
the rest are looked up with a join. Training uses iterative parameter mixing: in each round, tasks
take gradient steps on their own partition from the same weights, and their updates are averaged.
"""

import math
import tempfile
from collections.abc import Buffer, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.arrays import (
    TokenizedBatch,
    lengths_to_offsets,
    find_runs,
    split_text_batches,
    text_bytes,
)
from shopledger.llm.maxent import FrequencyClasses, MaxEnt, Settings, zero_weights
from shopledger.operators.ranking import compute_running_totals
from shopledger.session import new_scratch_path, written

# The hash of the end token.
_END = 0
# Each task emits every weight row, so scale its input: this many tokens per this many rows.
_TOKENS_PER_TASK = 4_000_000
_ROWS_PER_TASK = 1 << 20
# Number of weight shards, and number of task updates averaged per tree aggregation step.
_SHARDS, _FAN_IN = 32, 64
# Rare word lookups: texts per block, and approximate words per bucket.
_BLOCK_TEXTS, _BUCKET_WORDS = 1 << 11, 1 << 18
_UPDATES = "task long, shard long, gained binary, change binary"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class LanguageModel:
    """A trained maximum-entropy language model.

    ``vocabulary`` has every word's count and rank, and ``lexicon`` is the subset broadcast to
    tasks. ``weights`` holds the consecutive shards of the weight matrix.
    """

    settings: Settings
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Broadcast
    classes: FrequencyClasses
    weights: list[Broadcast]


def train_language_model(
    documents: DataFrame,
    settings: Settings = Settings(),
    rounds: int = 3,
    lexicon_words: int = 1 << 20,
) -> LanguageModel:
    """Build the vocabulary and train the model, using each full ``text`` in one of ``rounds`` rounds.

    At most ``lexicon_words`` words are collected and broadcast; the rest are looked up with a join
    and trained the same way. A null or empty text contains only the end token, and duplicate rows
    count each time. Empty input gives a model with an empty vocabulary.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    with _shuffle_cleanup(spark):
        batch_counts = texts.mapInArrow(_count_words, "word long, count long")
        word_counts = written(
            batch_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
    ranked_words, _ = compute_running_totals(
        word_counts, [F.desc("count"), "word"], {"place": "1"}
    )
    with _shuffle_cleanup(spark):
        vocabulary = written(
            ranked_words.selectExpr("word", "count", "place - 1 AS rank")
        )
    # Safe to collect: there are fewer than sqrt(2 * train_tokens) distinct counts.
    count_histogram = (
        vocabulary.groupBy(F.col("count").alias("times")).count().collect()
    )
    train_tokens = sum(
        frequency * num_words for frequency, num_words in count_histogram
    )
    settings = settings.sized_for(train_tokens)
    classes = FrequencyClasses(count_histogram, settings.classes)
    lexicon = spark.sparkContext.broadcast(_Lexicon(vocabulary, lexicon_words))
    pa.default_memory_pool().release_unused()

    texts_with_round = texts.withColumn(
        "round", F.pmod(F.xxhash64("text"), F.lit(rounds))
    )
    encoded = _encode_texts(texts_with_round, vocabulary, lexicon, classes)
    tokens_per_task = _TOKENS_PER_TASK * math.ceil(settings.rows / _ROWS_PER_TASK)
    num_tasks = max(math.ceil(train_tokens / rounds / tokens_per_task), 1)
    weights = _train_weights(encoded, settings, classes, rounds, num_tasks)
    return LanguageModel(
        settings, vocabulary, train_tokens, classes.known, lexicon, classes, weights
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and score for each (doc_id, text) row.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is that of a
    unigram model with add-one smoothing. A null or empty text contains only the end token. Every
    row is scored, including duplicates and null ids. Other columns are ignored.
    """
    settings = model.settings
    classes = model.classes
    shards = model.weights
    smoothed_total = model.train_tokens + model.distinct_tokens + 1

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.concatenate(
            [shard.value for shard in shards], out=zero_weights(settings)
        )
        maxent = MaxEnt(settings, classes, weights)
        for batch, ranks, lengths in _decode_batches(batches):
            counts = classes.counts(ranks)
            log_probs = maxent.log_probabilities(ranks, lengths)
            starts = lengths_to_offsets(lengths)[:-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "base_score": np.add.reduceat(
                        np.log10((counts + 1) / smoothed_total), starts
                    ),
                    "score": np.add.reduceat(log_probs, starts) / math.log(10),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return _encode_texts(texts, model.vocabulary, model.lexicon, classes).mapInArrow(
        score_batches, _SCORES
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete shuffle files after each action so they do not accumulate."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token and the token count of each text."""
    words = TokenizedBatch(texts)
    return (
        np.insert(words.hashes().view(np.int64), np.cumsum(words.counts), _END),
        words.counts + 1,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 8 << 20):
        words, counts = np.unique(_hash_tokens(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"word": words, "count": counts})


class _Lexicon:
    """Rank lookup table for the ``size`` most frequent words. Tasks index it by hash prefix."""

    def __init__(self, vocabulary: DataFrame, size: int):
        frequent_words = vocabulary.filter(F.col("rank") < size)
        self._table = frequent_words.selectExpr("word", "int(rank) AS rank").toArrow()

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """The sorted word hashes, their ranks, each prefix's start offset, and the prefix shift."""
        words, ranks = (column.to_numpy() for column in self._table.columns)
        order = words.argsort()
        bits = (len(words) // 2 + 1).bit_length()
        # Append a sentinel so that every search terminates.
        words = np.append(words[order], np.iinfo(np.int64).max)
        starts = words.searchsorted(np.arange(1 << bits) << (64 - bits)).astype(
            np.int32
        )
        return words, np.append(ranks[order], np.int32(-1)), starts, 64 - bits

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """Return each token's rank, or -1 if it is not in the lexicon."""
        known_words, ranks, starts, shift = self._index
        positions = starts.take((words >> shift) & (len(starts) - 1)).astype(np.intp)
        pending = np.flatnonzero(known_words.take(positions) < words)
        while len(pending):
            positions[pending] += 1
            pending = pending[known_words.take(positions[pending]) < words[pending]]
        return np.where(known_words.take(positions) == words, ranks.take(positions), -1)


def _encode_texts(
    texts: DataFrame,
    vocabulary: DataFrame,
    lexicon: Broadcast,
    classes: FrequencyClasses,
) -> DataFrame:
    """Replace ``text`` with the lexicon ranks of its tokens, serialized as bytes.

    ``rare`` lists the ranks of tokens missing from the lexicon, and is null if there are none.
    """
    passthrough_schema = texts.drop("text").schema

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words, lengths = _hash_tokens(batch["text"])
            ranks, offsets = lexicon.value.look_up(words), lengths_to_offsets(lengths)
            missing = np.flatnonzero(ranks < 0)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_schema.names},
                    "text": [
                        ranks[start:end].tobytes() for start, end in pairwise(offsets)
                    ],
                    "rare": pa.ListArray.from_arrays(
                        missing.searchsorted(offsets), words[missing]
                    ),
                }
            )

    encoded = texts.mapInArrow(
        encode_batches, f"{passthrough_schema.toDDL()}, text binary, rare array<long>"
    )
    encoded_rows = written(encoded.withColumn("row", F.monotonically_increasing_id()))
    with _shuffle_cleanup(texts.sparkSession):
        rare_ranks = written(_lookup_rare_ranks(encoded_rows, vocabulary, classes))
    return encoded_rows.drop("rare").join(rare_ranks, "row", "left")


def _lookup_rare_ranks(
    encoded_rows: DataFrame, vocabulary: DataFrame, classes: FrequencyClasses
) -> DataFrame:
    """Map ``rare`` words to ranks for each ``row`` that has any.

    Out-of-vocabulary words get spare ranks. Each block of texts sends one deduplicated list of
    words to each vocabulary bucket. This avoids shuffling a row per token and keeps a widely
    repeated word from skewing its bucket.
    """
    rare_rows = encoded_rows.filter(F.size("rare") > 0).selectExpr(
        f"row div {_BLOCK_TEXTS} AS block", "row", "rare"
    )
    (num_tokens,) = rare_rows.agg(F.sum(F.size("rare"))).first()
    if not num_tokens:
        return rare_rows.drop("block")
    num_buckets = math.ceil((num_tokens + classes.known) / _BUCKET_WORDS)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in zip(*find_runs(batch["block"].to_numpy())):
                words = batch["rare"].slice(start, length).flatten().unique().to_numpy()
                words = words[np.argsort(words % num_buckets)]
                bucket_starts, lengths = find_runs(words % num_buckets)
                yield pa.record_batch(
                    {
                        "asker": pa.repeat(batch["block"][start], len(bucket_starts)),
                        "bucket": words[bucket_starts] % num_buckets,
                        "word": pa.ListArray.from_arrays(
                            lengths_to_offsets(lengths), words
                        ),
                    }
                )

    def map_to_ranks(
        word_lists: pa.ChunkedArray,
        known_words: pa.ChunkedArray,
        ranks: pa.ChunkedArray,
    ) -> pa.Array:
        words = pc.list_flatten(word_lists)
        oov_ranks = pa.array(classes.known + words.to_numpy() % classes.spare)
        word_ranks = pc.coalesce(
            ranks.take(pc.index_in(words, known_words)), oov_ranks
        ).combine_chunks()
        return pa.ListArray.from_arrays(
            lengths_to_offsets(pc.list_value_length(word_lists).to_numpy()), word_ranks
        )

    def resolve_requests(bucket_requests: pa.Table, bucket_vocab: pa.Table) -> pa.Table:
        ranks = map_to_ranks(
            bucket_requests["word"], bucket_vocab["word"], bucket_vocab["rank"]
        )
        return pa.table(
            {
                "asker": bucket_requests["asker"],
                "word": bucket_requests["word"],
                "rank": ranks,
            }
        )

    def assign_ranks(block: pa.Table, responses: pa.Table) -> pa.Table:
        words = pc.list_flatten(responses["word"])
        ranks = pc.list_flatten(responses["rank"])
        return pa.table(
            {"row": block["row"], "rare": map_to_ranks(block["rare"], words, ranks)}
        )

    requests = rare_rows.mapInArrow(
        build_requests, "asker long, bucket long, word array<long>"
    )
    bucketed_vocab = vocabulary.select(
        F.pmod("word", F.lit(num_buckets)).alias("bucket"), "word", "rank"
    )
    by_bucket = requests.groupBy("bucket").cogroup(bucketed_vocab.groupBy("bucket"))
    responses = by_bucket.applyInArrow(
        resolve_requests, "asker long, word array<long>, rank array<long>"
    )
    by_block = rare_rows.groupBy("block").cogroup(responses.groupBy("asker"))
    return by_block.applyInArrow(assign_ranks, "row long, rare array<long>")


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch of encoded texts with its token ranks and per-text token counts."""
    for batch in split_text_batches(batches, 1 << 20):
        data, offsets = text_bytes(batch["text"])
        ranks = data.view(np.int32).astype(np.int64)
        ranks[ranks < 0] = batch["rare"].flatten().to_numpy()
        yield batch, ranks, np.diff(offsets) // 4


class _CompressedArray:
    """Array wrapper that pickles with lossless compression and unpickles as a plain array.

    This limits disk usage: Spark stores a broadcast file on the driver and on every executor, and
    executors keep their copies for a while after the broadcast is destroyed.
    """

    def __init__(self, values: np.ndarray):
        self._values = np.ascontiguousarray(values)

    def __reduce__(self) -> tuple:
        values = self._values
        # Split into byte planes: floats only compress when bytes of equal significance are adjacent.
        planes = values.view(np.uint8).reshape(-1, values.itemsize).T
        packed = [pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes]
        return _decompress_array, (packed, values.dtype, values.shape)


def _decompress_array(
    packed: list[bytes], dtype: np.dtype, shape: tuple[int, ...]
) -> np.ndarray:
    planes = [
        np.frombuffer(pa.decompress(p, math.prod(shape), "zstd"), np.uint8)
        for p in packed
    ]
    return np.column_stack(planes).view(dtype).reshape(shape)


def _shard_slices(settings: Settings) -> list[slice]:
    bounds = np.unique(np.arange(_SHARDS + 1) * settings.rows // _SHARDS)
    return [slice(start, end) for start, end in pairwise(bounds)]


def _train_weights(
    texts: DataFrame,
    settings: Settings,
    classes: FrequencyClasses,
    rounds: int,
    num_tasks: int,
) -> list[Broadcast]:
    """Train on each ``round`` of encoded texts in turn, and broadcast the weights by shard.

    Between rounds, each weight row and its gradient accumulator are stored in a temporary file. The
    file is memory-mapped again for every shard read or update, so the driver holds only that shard.
    """
    spark = texts.sparkSession
    shards = _shard_slices(settings)
    broadcast = spark.sparkContext.broadcast
    updates_path = new_scratch_path(spark, "updates")
    with tempfile.TemporaryFile() as file:
        open_memmap = partial(
            np.memmap, file, np.float32, shape=(settings.rows, settings.classes + 1)
        )
        open_memmap(mode="w+")
        for round_index in range(rounds):
            round_texts = texts.filter(F.col("round") == round_index).coalesce(
                num_tasks
            )
            shard_arrays = (np.asarray(open_memmap()[rows]) for rows in shards)
            state = [
                broadcast(
                    (
                        _CompressedArray(shard[:, :-1].astype(np.float16)),
                        _CompressedArray(shard[:, -1]),
                    )
                )
                for shard in shard_arrays
            ]
            with _shuffle_cleanup(spark):
                updates = _average_updates(
                    _compute_local_updates(round_texts, settings, classes, state),
                    num_tasks,
                )
                updates.write.option("maxRecordsPerFile", 1).parquet(
                    updates_path, mode="overwrite"
                )
            for shard_broadcast in state:
                shard_broadcast.destroy()
            for update in (
                spark.read.schema(_UPDATES).parquet(updates_path).toLocalIterator()
            ):
                accum_delta, weight_delta = _deserialize_update(
                    update.gained, update.change
                )
                open_memmap()[shards[update.shard]] += np.column_stack(
                    [weight_delta, accum_delta]
                )
        return [
            broadcast(_CompressedArray(open_memmap()[rows, :-1])) for rows in shards
        ]


def _compute_local_updates(
    texts: DataFrame,
    settings: Settings,
    classes: FrequencyClasses,
    state: list[Broadcast],
) -> DataFrame:
    """Compute each task's deltas to gradient accumulators (``gained``) and weights (``change``)."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, (initial_weights, initial_accum) = _shard_slices(settings), zip(
            *(s.value for s in state)
        )
        weights = np.concatenate(initial_weights, out=zero_weights(settings))
        maxent = MaxEnt(settings, classes, weights)
        grad_accum = np.concatenate(initial_accum)
        task = None
        for batch, ranks, lengths in _decode_batches(batches):
            maxent.learn(ranks, lengths, grad_accum)
            task = batch["task"][0].as_py()
        if task is not None:
            for shard, rows in enumerate(shards):
                weight_delta = weights[rows] - initial_weights[shard]
                yield _serialize_update(
                    task, shard, grad_accum[rows] - initial_accum[shard], weight_delta
                )

    return texts.withColumn("task", F.spark_partition_id()).mapInArrow(
        train_partition, _UPDATES
    )


def _average_updates(updates: DataFrame, num_tasks: int) -> DataFrame:
    """Average the weight deltas, weighted by their gradient accumulator deltas.

    Tree aggregation keeps group and result sizes bounded as the number of tasks grows.
    """

    def average_group(group: pa.Table) -> pa.Table:
        total = weighted_sum = 0
        for accum_bytes, weight_bytes in zip(group["gained"], group["change"]):
            accum_delta, weight_delta = _deserialize_update(
                accum_bytes.as_buffer(), weight_bytes.as_buffer()
            )
            total = total + accum_delta
            weighted_sum = weighted_sum + accum_delta[:, None] * weight_delta
        task, shard = (group[key][0].as_py() for key in ("task", "shard"))
        return pa.table(
            _serialize_update(
                task, shard, total, weighted_sum / np.maximum(total, 1e-20)[:, None]
            )
        )

    while num_tasks > 1:
        rekeyed_updates = updates.withColumn("task", F.expr(f"task div {_FAN_IN}"))
        updates = rekeyed_updates.groupBy("task", "shard").applyInArrow(
            average_group, _UPDATES
        )
        num_tasks = math.ceil(num_tasks / _FAN_IN)
    return updates


def _serialize_update(
    task: int, shard: int, gained: np.ndarray, change: np.ndarray
) -> pa.RecordBatch:
    values = {
        "gained": [gained.tobytes()],
        "change": [change.astype(np.float16).tobytes()],
    }
    return pa.record_batch({"task": [task], "shard": [shard], **values})


def _deserialize_update(
    accum_bytes: Buffer, weight_bytes: Buffer
) -> tuple[np.ndarray, np.ndarray]:
    accum_delta = np.frombuffer(accum_bytes, np.float32)
    return accum_delta, np.frombuffer(weight_bytes, np.float16).reshape(
        len(accum_delta), -1
    )
