"""Helpers for upserting rows into a table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.keys import join_null_safe
from shopledger.session import checkpointed
from shopledger.sources.tables import Table


def upsert(table: Table, updates_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert ``updates_df``, which must have one row per key, replacing all matching rows.

    Returns the updated table with an ``outcome`` for each row: ``inserted``, ``replaced``,
    or ``kept`` if no update matched its key. Key comparison is null-safe.
    """
    updates_df = checkpointed(updates_df)
    update_keys_df = updates_df.select(*key_cols)
    stored_keys_df = (
        table.read().select(*key_cols).distinct().selectExpr("*", "true AS stored")
    )
    outcomes_df = checkpointed(
        join_null_safe(update_keys_df, stored_keys_df, key_cols, "left").selectExpr(
            *key_cols, "IF(stored, 'replaced', 'inserted') AS outcome"
        )
    )
    table.replace_keys(
        outcomes_df.filter("outcome = 'replaced'").drop("outcome"), updates_df
    )
    return join_null_safe(table.read(), outcomes_df, key_cols, "left").fillna(
        {"outcome": "kept"}
    )


def with_insertion_order(df: DataFrame) -> DataFrame:
    """Add an ``inserted`` sort key to a serial table's rows; deduplication keeps the highest.

    Rows from a legacy warehouse use their ``id``. Rows loaded since then sort after those,
    ordered by content hash, with finished calls after unfinished ones.
    """
    row_json = F.to_json(F.struct(*df.drop("id").columns))
    fallback_order = 2**62 + F.shiftrightunsigned(F.xxhash64(row_json), 3)
    if "finish" in df.columns:
        fallback_order += F.expr(f"IF(finish > 0, {2**61}, 0)")
    return df.withColumn("inserted", F.coalesce("id", fallback_order))
