"""Helpers for reading corpus tables from an input directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repartition_single_file(df: DataFrame) -> DataFrame:
    """Repartition a single 1-128 MiB file across all cores to avoid processing it in one task."""
    if len(df.inputFiles()) != 1:
        return df
    spark = df.sparkSession
    metadata = df.select("_metadata.file_size").first()
    should_repartition = (
        metadata is not None and 1 << 20 < metadata.file_size < 128 << 20
    )
    num_partitions = spark.sparkContext.defaultParallelism
    return df.repartition(num_partitions) if should_repartition else df
