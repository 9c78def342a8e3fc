"""Replay stored tables through a streaming job, to test it or rebuild its output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopledger.sources.datasets import Dataset
from shopledger.sources.warehouse import Warehouse, create_scratch_warehouse
from shopledger.streaming.runner import Arrivals


def replay_stream(
    dataset: Dataset,
    tables: Sequence[str],
    start_stream: Callable[[Warehouse, Arrivals], StreamingQuery],
    num_batches: int = 3,
    daily: bool = False,
) -> Warehouse:
    """Replay every row of ``tables`` unchanged through a stream and return the output warehouse.

    The stream stops after each batch and resumes from its checkpoint for the next. With few
    batches each one spans months, so tables are partitioned by month; set ``daily`` if you plan
    to keep streaming small batches into them.
    """
    warehouse = create_scratch_warehouse(dataset, daily=daily)
    arrivals = Arrivals(
        dataset.spark, f"{warehouse.root}/arrivals", f"{warehouse.root}/progress"
    )
    for table_batches in zip(
        *(_split_into_batches(dataset.read(table), num_batches) for table in tables)
    ):
        for table, batch in zip(tables, table_batches):
            batch.write.mode("append").parquet(arrivals.path(table))
        start_stream(warehouse, arrivals).awaitTermination()
    return warehouse


def _split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``df`` by ID range to preserve arrival order, or randomly if it has no ID column."""
    id_col = next((name for name in ("id", "response_id") if name in df.columns), None)
    if id_col is None:
        return df.randomSplit([1.0] * num_batches, seed=0)
    min_id, max_id = (
        value or 0 for value in df.agg(F.min(id_col), F.max(id_col)).first()
    )
    bounds = [
        min_id + (max_id - min_id + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        df.filter(F.col(id_col).between(bounds[i], bounds[i + 1] - 1))
        for i in range(num_batches)
    ]
