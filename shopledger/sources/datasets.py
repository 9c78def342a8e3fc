"""Readers for Parquet extracts of the CRM, raw API responses and the legacy warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.times import timestamp_lit
from shopledger.operators.keys import compute_id_ranges, build_range_predicate
from shopledger.operators.order_facts import CRM_TABLES, Crm, created_between
from shopledger.schemas import INPUTS, Columns, to_ddl, require_columns


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def read_parquet(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read the declared columns of a Parquet table.

    Validates the inferred schema, because an explicit one would read missing columns as nulls.
    """
    df = spark.read.parquet(path)
    require_columns(path, dict(df.dtypes), columns)
    return df.selectExpr(*columns)


def repartition_responses(responses: DataFrame) -> DataFrame:
    """Repartition responses across all cores, unless there are already enough partitions.

    JSON compresses so well that file sizes understate the cost of parsing it.
    """
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    has_enough_partitions = responses.rdd.getNumPartitions() > 2 * parallelism
    return (
        responses
        if has_enough_partitions
        else responses.repartition(parallelism, "response_id")
    )


class Dataset:
    """A directory with one ``<table>.parquet`` file or subdirectory for each input table.

    ``fetched_since`` filters out older responses so that incremental loads do not reparse
    the full history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fetched_since: datetime | None = None
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fetched_since = fetched_since
        self._checked: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table's current data. Raises if it is missing or fails first-read validation."""
        if table in self._checked:
            return self.spark.read.schema(to_ddl(INPUTS[table])).parquet(
                self.path(table)
            )
        df = read_parquet(self.spark, self.path(table), INPUTS[table])
        self._checked.add(table)
        return df

    def responses(self, table: str) -> DataFrame:
        """Read raw API responses, partitioned for parallel parsing."""
        df = self.read(table)
        if self.fetched_since:
            df = df.filter(F.col("fetched_at") >= timestamp_lit(self.fetched_since))
        return repartition_responses(df)

    def crm(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        order_lines: DataFrame | None = None,
    ) -> Crm:
        """Read the CRM tables, optionally keeping only orders created in ``[start, end]``.

        ``order_lines`` overrides the CRM's line items and limits orders to their order ID ranges.
        """
        tables = {
            role: self.read(table)
            for role, table in CRM_TABLES.items()
            if role != "lines"
        }
        if order_lines is None:
            order_lines = self.read(CRM_TABLES["lines"])
        else:
            tables["orders"] = tables["orders"].filter(
                build_range_predicate("id", compute_id_ranges(order_lines, "order_id"))
            )
        if start is not None:
            tables["orders"] = tables["orders"].filter(created_between(start, end))
        return Crm(order_lines, **tables)
