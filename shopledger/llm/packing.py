"""Pack document pieces into training sequences with little padding.

Only the length histogram is collected to the driver. A cutting-stock plan determines how many
sequences to build from each pattern. Pieces are then ranked within each length, and each rank maps
to one slot of one sequence, so every piece can be assigned independently.
"""

from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.cutting_stock import solve_cutting_stock
from shopledger.session import written

_SLOT_COLUMNS = ("length", "first_rank", "sequences", "first_sequence", "offset")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, start, length, any other columns).

    Sequences are numbered from 0, hold at most ``capacity`` tokens and are filled contiguously
    from offset 0. Every row gets its own slot, including duplicates and rows with null ids; ties
    are broken arbitrarily. Existing ``sequence_id`` and ``offset`` columns are replaced. A null
    length or one outside [1, ``capacity``] raises ``ValueError``. Empty input produces empty output.
    """
    piece = F.struct("*").alias("piece")
    # Materialize to keep shard ids stable. Ranking per shard avoids skew on frequent lengths.
    sharded = written(
        pieces.drop("sequence_id", "offset").select(
            piece,
            F.zeroifnull("length").alias("length"),
            F.spark_partition_id().alias("shard"),
        )
    )
    counts = sharded.groupBy("length", "shard").count()
    plan = solve_cutting_stock(
        dict(sharded.groupBy("length").count().collect()), capacity
    )
    # Safe to broadcast: the plan has a few patterns per distinct length, regardless of row count.
    slots = F.broadcast(pieces.sparkSession.createDataFrame(_build_slots(plan)))

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "piece.doc_id", "piece.start"
    )
    shard_offsets = counts.select(
        "length", "shard", (running_count - F.col("count")).alias("first")
    )
    return (
        sharded.join(shard_offsets, ["length", "shard"])
        .withColumn("rank", F.col("first") + F.row_number().over(shard_window) - 1)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < first_rank + sequences")
        .selectExpr(
            "piece.*", "first_sequence + rank - first_rank AS sequence_id", "offset"
        )
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into rows of (sequence_id, ids, lengths).

    ``lengths`` lists the piece lengths, for attention masks. A sequence is padded to ``capacity``
    unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    pad_length = F.when(F.bit_count("tokens") == 1, 0).otherwise(
        capacity - F.col("tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    content = F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            F.concat(content, padding).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _build_slots(plan: Mapping[tuple[int, ...], int]) -> pa.Table:
    """Build one row per pattern slot, mapping a range of ranks to sequence ids and an offset."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length in pattern:
            slot = (length, next_rank[length], num_sequences, first_sequence, offset)
            slots.append(dict(zip(_SLOT_COLUMNS, slot)))
            next_rank[length] += num_sequences
            offset += length
        first_sequence += num_sequences
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
