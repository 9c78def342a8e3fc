"""Stream Parquet files from a landing folder and process them with ``foreachBatch``.

Late records must never be dropped, so watermarks cannot be used to expire streaming state.
Jobs therefore store their history in partitioned tables, and each micro-batch reads back only
the time range it affects. Spark may replay a micro-batch after a restart, so every job is
idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopledger.functions.times import utc_now
from shopledger.schemas import INPUTS, to_ddl
from shopledger.sources.polling import ticks


@dataclass(frozen=True)
class Arrivals:
    """A landing folder with a ``<table>.parquet`` subfolder per table, and its trigger settings."""

    spark: SparkSession
    folder: str
    # Checkpoint root. Each stream checkpoints to, and resumes from, its own subfolder.
    progress_folder: str
    # Trigger interval, such as "5 minutes". If None, a stream processes available data and stops.
    every: str | None = None
    max_files_per_batch: int = 1_000

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(INPUTS[table]))
        reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path(table))

    def responses(self, table: str) -> DataFrame:
        """Read a response stream, repartitioned so even a single file is decoded on all cores."""
        num_partitions = self.spark.sparkContext.defaultParallelism
        return self.read(table).repartition(num_partitions, "response_id")

    def start(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a streaming query that calls ``process_batch`` on each micro-batch of ``df``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
            .option("checkpointLocation", f"{self.progress_folder}/{name}")
            .trigger(**trigger)
            .start()
        )

    def repeat(
        self, name: str, callback: Callable[[datetime], object]
    ) -> StreamingQuery:
        """Call ``callback`` with the current UTC time on every trigger."""
        return self.start(name, ticks(self.spark), lambda _: callback(utc_now()))
