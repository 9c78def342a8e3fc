"""Find the word shingles that documents have in common, in a single pass over the texts.

Within a batch, a *holder* ID identifies the documents that contain a shingle: either a single
document or a group with its own ID. Each batch emits one posting per distinct shingle, so even a
shingle found in a third of the corpus costs only one entry per batch. Shingles unique to one
document are then dropped, and shingles that occur in exactly the same documents are merged into
one weighted *token*. Both steps preserve the overlap between every pair of documents.

Shingles are identified by 52-bit hashes. For 1,000-word documents, a hash collision produces a
false shared shingle in about one in five billion pairs.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopledger.llm.arrays import (
    BATCH_ROWS,
    TokenizedBatch,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    find_runs,
    split_text_batches,
)
from shopledger.session import written

_ROW_BITS = np.uint64((BATCH_ROWS - 1).bit_length())
_SHARD_BYTES = 8 << 20
_LEAST_SHARDS = 128
# Postings are shuffled in serialized blocks, and capping the fan-out keeps those blocks large. If
# there are more shards than this, the blocks are merged and split again in extra shuffle rounds.
_FAN_OUT = 4096
_HOLDERS_PER_TASK = 1 << 36

_POSTING = np.dtype([("shingle", "<u8"), ("holder", "<i8"), ("documents", "<u2")])
_DOCUMENT = pa.struct(
    {
        "row": pa.int64(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "holders": pa.list_(pa.int64()),
    }
)
_SHARE = pa.struct(
    dict.fromkeys(("holder", "frequency", "token", "weight"), pa.int64())
)
_SENT = pa.schema({"shard": pa.int64(), "postings": pa.binary(), "document": _DOCUMENT})
_COUNTED = pa.schema({"document": _DOCUMENT, "share": _SHARE})


def compute_shingle_stats(
    documents: DataFrame, width: int
) -> tuple[DataFrame, DataFrame]:
    """Compute shingle set summaries and shared token statistics for (doc_id, text) rows.

    The first DataFrame has one row per input row: a unique ``row`` ID, doc_id, the shingle set's
    ``size`` and ``digest``, and the ``holders`` the document belongs to. The second has one row per
    holder and token, with the token's document ``frequency`` and its ``weight`` (shingle count).
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    (text_bytes,) = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    target_shards = max(math.ceil(text_bytes / _SHARD_BYTES), _LEAST_SHARDS)
    current_shards = initial_shards = min(target_shards, _FAN_OUT)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_holder_id = TaskContext.get().partitionId() * _HOLDERS_PER_TASK
        for batch in split_text_batches(batches):
            doc_records, postings, next_holder_id = _index_batch(
                batch, width, next_holder_id
            )
            yield from _serialize_shards(doc_records, postings, initial_shards)

    # Sort so that a retried task builds the same batches regardless of input row order.
    sharded = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_postings, from_arrow_schema(_SENT)
    )
    while current_shards < target_shards:
        salt = F.pmod(
            F.xxhash64("postings", "document.row"),
            F.lit(math.ceil(target_shards / current_shards)),
        )
        current_shards = min(target_shards, current_shards * _FAN_OUT)
        salted_groups = sharded.withColumn("lane", salt).groupBy("shard", "lane")
        sharded = salted_groups.applyInArrow(
            _make_shard_splitter(current_shards), sharded.schema
        )
    shard_stats = written(
        sharded.groupBy("shard").applyInArrow(_count_shard, from_arrow_schema(_COUNTED))
    )
    token_stats = shard_stats.where("share.holder IS NOT NULL").select("share.*")
    return (
        shard_stats.where("document.row IS NOT NULL").select("document.*"),
        token_stats.groupBy("holder", "frequency", "token").agg(
            F.sum("weight").alias("weight")
        ),
    )


def _extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs as two arrays, sorted by hash."""
    words = TokenizedBatch(texts)
    # Zero-pad each text so that one shorter than the shingle width yields a single shingle.
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    hashes = np.zeros(offsets[-1], np.uint64)
    for position, multiplier in enumerate(mix64(np.arange(width)) | np.uint64(1)):
        hashes += padded[position : position + offsets[-1]] * multiplier
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    keys = mix64(hashes[concat_ranges(offsets[:-1], shingle_counts)]) << _ROW_BITS
    keys |= np.repeat(np.arange(len(texts), dtype=np.uint64), shingle_counts)
    keys.sort()
    keys = keys[find_runs(keys)[0]]
    return keys >> _ROW_BITS, (keys & np.uint64(BATCH_ROWS - 1)).view(np.int64)


def _index_batch(
    batch: pa.RecordBatch, width: int, first_holder_id: int
) -> tuple[pa.StructArray, np.ndarray, int]:
    """Index a batch, returning its document records, postings and the next unused holder ID."""
    shingles, doc_indices = _extract_shingles(batch["text"], width)
    rows = np.arange(len(batch))
    starts, doc_counts = find_runs(shingles)

    shared = np.flatnonzero(doc_counts > 1)
    member_hashes = mix64(
        doc_indices[concat_ranges(starts[shared], doc_counts[shared])]
    )
    group_hashes = np.add.reduceat(
        member_hashes, lengths_to_offsets(doc_counts[shared])[:-1]
    )
    _, first_indices, group_ids = np.unique(
        group_hashes, return_index=True, return_inverse=True
    )
    holder_ids = doc_indices[starts]
    holder_ids[shared] = len(rows) + group_ids
    postings = np.empty(len(starts), _POSTING)
    postings["shingle"], postings["documents"] = shingles[starts], doc_counts
    postings["holder"] = first_holder_id + holder_ids

    first_indices = shared[first_indices]
    member_rows = np.concatenate(
        [
            rows,
            doc_indices[
                concat_ranges(starts[first_indices], doc_counts[first_indices])
            ],
        ]
    )
    member_holder_ids = np.concatenate(
        [rows, np.repeat(holder_ids[first_indices], doc_counts[first_indices])]
    )
    memberships = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(member_rows)),
        first_holder_id + member_holder_ids[np.argsort(member_rows, kind="stable")],
    )
    digests = np.zeros((2, len(rows)), np.uint64)
    hashes = shingles
    for digest_half in digests:
        np.add.at(digest_half, doc_indices, hashes := mix64(hashes))
    columns = [
        first_holder_id + rows,
        batch["doc_id"],
        np.bincount(doc_indices, minlength=len(rows)),
        pa.array([digest.tobytes() for digest in digests.T]),
        memberships,
    ]
    doc_records = pa.StructArray.from_arrays(columns, fields=list(_DOCUMENT))
    return doc_records, postings, first_holder_id + len(rows) + len(first_indices)


def _serialize_shards(
    documents: pa.StructArray, postings: np.ndarray, num_shards: int
) -> list[pa.RecordBatch]:
    """Serialize sorted postings into one row per shard, byte-transposed for better compression.

    Document records are emitted too, since they must come from the same batches as their postings.
    """
    posting_shards = postings["shingle"].astype(np.int64) // (
        2 ** (64 - int(_ROW_BITS)) // num_shards + 1
    )
    starts, lengths = find_runs(posting_shards)
    byte_planes = postings.view(np.uint8).reshape(-1, _POSTING.itemsize).T
    blocks = [
        byte_planes[:, start : start + size].tobytes()
        for start, size in zip(starts, lengths)
    ]
    doc_shards = mix64(documents.field("row").to_numpy()).view(np.int64) % num_shards
    return [
        pa.record_batch(
            [doc_shards, pa.nulls(len(doc_shards), pa.binary()), documents], _SENT
        ),
        pa.record_batch(
            [posting_shards[starts], blocks, pa.nulls(len(starts), _DOCUMENT)], _SENT
        ),
    ]


def _deserialize_shard(sent: pa.Table) -> tuple[pa.StructArray, np.ndarray]:
    byte_arrays = [np.zeros((0, _POSTING.itemsize), np.uint8)] + [
        np.frombuffer(block.as_buffer(), np.uint8).reshape(_POSTING.itemsize, -1).T
        for block in sent["postings"].drop_null()
    ]
    postings = (
        np.concatenate([np.ascontiguousarray(x) for x in byte_arrays])
        .reshape(-1)
        .view(_POSTING)
    )
    return sent["document"].drop_null().cast(_DOCUMENT).combine_chunks(), postings


def _make_shard_splitter(num_shards: int) -> Callable[[pa.Table], pa.Table]:
    def split_shard(sent: pa.Table) -> pa.Table:
        documents, postings = _deserialize_shard(sent)
        # Sort on both keys so that a retried task produces identical blocks.
        sorted_postings = postings[
            np.lexsort((postings["holder"], postings["shingle"]))
        ]
        return pa.Table.from_batches(
            _serialize_shards(documents, sorted_postings, num_shards)
        )

    return split_shard


def _count_shard(sent: pa.Table) -> pa.Table:
    documents, postings = _deserialize_shard(sent)
    order = np.argsort(np.ascontiguousarray(postings["shingle"]))
    starts, posting_counts = find_runs(postings["shingle"][order])
    is_shared = (posting_counts > 1) | (postings["documents"] > 1)[order[starts]]
    posting_counts = posting_counts[is_shared]
    shared_postings = postings[order[concat_ranges(starts[is_shared], posting_counts)]]

    def sum_per_shingle(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.add.reduceat(values, lengths_to_offsets(posting_counts)[:-1]),
            posting_counts,
        )

    keys = {
        "holder": shared_postings["holder"].copy(),
        "frequency": sum_per_shingle(shared_postings["documents"].astype(np.int64)),
        "token": sum_per_shingle(mix64(shared_postings["holder"]).view(np.int64)),
    }
    tokens = (
        pa.table(keys)
        .group_by(list(keys), use_threads=False)
        .aggregate([([], "count_all")])
    )
    columns = [tokens[name].combine_chunks() for name in (*keys, "count_all")]
    token_stats = pa.StructArray.from_arrays(columns, fields=list(_SHARE))
    return pa.concat_tables(
        [
            pa.table([documents, pa.nulls(len(documents), _SHARE)], _COUNTED),
            pa.table([pa.nulls(len(token_stats), _DOCUMENT), token_stats], _COUNTED),
        ]
    )
