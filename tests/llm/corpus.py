"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, make_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """block cell component count digest epoch host key node path paths place piece position
    rank row score shard size stream value verdict weight word""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(3))


def words(count: int, seed: int) -> list[str]:
    """Generate random words that do not overlap with those of other seeds."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(48):x}" for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def sample(table_name: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(os.path.join(data_dir(scale), f"{table_name}.parquet"))


def query_duckdb(query: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).fetchall()


def label_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
