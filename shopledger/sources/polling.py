"""A streaming source of clock ticks, used to poll a service on each trigger."""

import sys
import time
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TickDataSource(DataSource):
    """A streaming source that emits one row with the current epoch second per micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "ticks"

    def schema(self) -> str:
        return "second bigint"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _TickStreamReader()


class _TickStreamReader(DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"second": 0}

    def latestOffset(self) -> dict:
        return {"second": int(time.time())}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(end["second"])]

    def read(self, partition: InputPartition) -> Iterator[tuple[int]]:
        yield (partition.value,)


def ticks(spark: SparkSession) -> DataFrame:
    spark.dataSource.register(TickDataSource)
    return spark.readStream.load(format=TickDataSource.name())
