"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows if a job fails midway, and a partial append advances
the load cursor past rows that were never written. Each commit is therefore a regular partitioned
write to a new folder, followed by a small manifest listing the folders that now make up the
table. Readers use the latest manifest. Files are never modified or deleted.

A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators.keys import join_null_safe
from shopledger.schemas import Columns, to_ddl, require_columns
from shopledger.sources.datasets import create_empty_df, read_parquet
from shopledger.sources.files import HadoopFolder
from shopledger.sources.layouts import UNDATED_PARTITION, TableLayout

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one commit, mapping each partition to its data folders."""

    span: str
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    # Path to external, unpartitioned data that still backs some of the partitions.
    adopted: str | None = None
    # The source state that the table is up to date with: a version number or a load timestamp.
    reflects: int | None = None


class Table:
    """A warehouse table at ``path``. Reads as empty until it is first written."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._versions = HadoopFolder(spark, f"{self.path}/versions")
        filename = self._versions.last_name("*.json")
        self._newest = self.version(
            int(filename.removesuffix(".json")) if filename else 0
        )
        # An existing table keeps the partition granularity it was created with.
        self.layout = replace(layout, span=self._newest.span)

    def version(self, number: int | None = None) -> TableVersion:
        """Return version ``number``, or the latest by default, without relisting the manifests."""
        if number is None:
            while self._versions.has(_version_file_name(self._newest.number + 1)):
                self._newest = self.version(self._newest.number + 1)
                self.layout = replace(self.layout, span=self._newest.span)
            return self._newest
        if number == 0:
            return TableVersion(self.layout.span)
        return TableVersion(
            **json.loads(self._versions.read(_version_file_name(number)))
        )

    def partitions(self) -> list[str]:
        """Return the non-empty partitions, oldest first and ``UNDATED_PARTITION`` last."""
        return sorted(self.version().folders)

    def partitions_between(self, start_date: date, end_date: date) -> list[str]:
        """Return the existing partitions that overlap the inclusive date range."""
        low = self.layout.partition_of(start_date)
        high = self.layout.partition_of(end_date)
        return [label for label in self.partitions() if low <= label <= high]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        partition_values = df.select(self.layout.partition()).distinct().collect()
        return sorted(self.layout.partition_of(value) for (value,) in partition_values)

    def partitions_overlapping(
        self, other: "Table", labels: Collection[str]
    ) -> list[str]:
        """Return the partitions overlapping ``labels`` in ``other``. Granularities may differ."""

        def map_partition(table: Table, label: str) -> str:
            start_date = (
                None if label == UNDATED_PARTITION else date.fromisoformat(label)
            )
            return table.layout.partition_of(start_date)

        contained = {
            label
            for label in self.partitions()
            if map_partition(other, label) in labels
        }
        return sorted(contained | {map_partition(self, label) for label in labels})

    def partitions_holding(
        self, keys: DataFrame, among: Collection[str] | None = None
    ) -> list[str]:
        """Scan the key columns and return the partitions with rows matching ``keys``."""
        return self.partitions_of(
            join_null_safe(self.read(among), keys, keys.columns, "left_semi")
        )

    def changed_since(self, number: int) -> list[str]:
        """Return the partitions written or cleared after version ``number``."""
        old = self.version(number).folders
        new = self.version().folders
        return sorted(
            label for label in {*old, *new} if old.get(label) != new.get(label)
        )

    def read(
        self, partitions: Collection[str] | None = None, ids: bool = False
    ) -> DataFrame:
        """Read a snapshot, isolated from later commits. Only requested partitions are scanned.

        With ``ids``, a serial table also returns ``id``, which is null for non-adopted rows.
        """
        version = self.version()
        columns = self._stored_columns() if ids else self.layout.columns
        paths, adopted_partitions = [], []
        for label, folders in version.folders.items():
            if partitions is None or label in partitions:
                paths += [
                    f"{self.path}/{name}" for name in folders if name != version.adopted
                ]
                adopted_partitions += [label] if version.adopted in folders else []
        scans = [self._scan(paths, columns)] if paths else []
        if adopted_partitions:
            scans.append(
                self._scan([version.adopted], columns).filter(
                    self.layout.holds(adopted_partitions)
                )
            )
        if not scans:
            return create_empty_df(self.spark, columns)
        return reduce(DataFrame.union, scans)

    def read_latest(self) -> DataFrame:
        """Read the latest partition, plus any rows beyond the maximum supported date."""
        latest = self.partitions_between(date.min, date.max)[-1:]
        df = self.read([*latest, UNDATED_PARTITION])
        return (
            df.filter(self.layout.since(date.fromisoformat(latest[0])))
            if latest
            else df
        )

    def newest(self) -> datetime | date | int | None:
        """Return the maximum of the time column, or None if it has no non-null values."""
        return self.read_latest().agg(F.max(self.layout.time)).first()[0]

    def adopt(self, path: str) -> None:
        """Initialize the table from existing Parquet data, which is never copied or modified."""
        version = self.version()
        source_uri = HadoopFolder(self.spark, path).address()
        if version.adopted == source_uri:
            return
        if version.number:
            raise FileExistsError(f"{self.path} already holds a table")
        labels = self.partitions_of(read_parquet(self.spark, path, self.layout.columns))
        self._publish(
            TableVersion(
                self.layout.span, 1, dict.fromkeys(labels, [source_uri]), source_uri
            )
        )

    def append(self, df: DataFrame, reflects: int | None = None) -> None:
        """Append ``df``, keeping only the table's columns. An empty batch commits nothing."""
        self.replace([], df, reflects)

    def append_new(self, df: DataFrame, existing: DataFrame) -> None:
        """Append the rows of ``df`` with no match in ``existing``, joining on all its columns."""
        self.append(join_null_safe(df, existing, existing.columns, "left_anti"))

    def overwrite(self, df: DataFrame) -> None:
        self.replace(self.partitions(), df)

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, among: Collection[str] | None = None
    ) -> None:
        """Upsert by deleting the rows that match ``keys`` and inserting ``df``.

        ``among`` optionally limits the partitions searched. Only those with a match are rewritten.
        """
        partitions = self.partitions_holding(keys, among)
        unmatched = join_null_safe(
            self.read(partitions, ids=True), keys, keys.columns, "left_anti"
        )
        self.replace(partitions, unmatched.union(self._conform(df)))

    def replace(
        self, partitions: Collection[str], df: DataFrame, reflects: int | None = None
    ) -> None:
        """Atomically clear ``partitions`` and append ``df``, which may span other partitions."""
        current = self.version()
        folders = {
            label: paths
            for label, paths in current.folders.items()
            if label not in partitions
        }
        for label, folder in self._write(self._conform(df)).items():
            folders[label] = [*folders.get(label, []), folder]
        if folders != current.folders:
            number = current.number + 1
            self._publish(
                replace(current, number=number, folders=folders, reflects=reflects)
            )

    def compact(self) -> None:
        """Rewrite partitions that span multiple folders or still reference adopted data."""
        version = self.version()
        fragmented = [
            label
            for label, folders in version.folders.items()
            if len(folders) > 1 or version.adopted in folders
        ]
        if fragmented:
            self.replace(fragmented, self.read(fragmented, ids=True), version.reflects)

    def superseded(self) -> list[str]:
        """Return the table's own unreferenced data folders, for a retention policy to remove."""
        referenced = {
            name for paths in self.version().folders.values() for name in paths
        }
        return [
            f"{self.path}/{name}"
            for write_id in HadoopFolder(self.spark, f"{self.path}/data").names()
            for name in self._folders_of(f"data/{write_id}").values()
            if name not in referenced
        ]

    def _stored_columns(self) -> Columns:
        return {
            **self.layout.columns,
            **({"id": "bigint"} if self.layout.serial else {}),
        }

    def _scan(self, paths: list[str], columns: Columns) -> DataFrame:
        # Recursive lookup disables partition discovery, which would infer an extra column.
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        require_columns(
            f"batch for {self.layout.name}", dict(df.dtypes), self.layout.columns
        )
        id_expr = f"CAST({'id' if 'id' in df.columns else 'NULL'} AS BIGINT) AS id"
        return df.selectExpr(
            *self.layout.columns, *([id_expr] if self.layout.serial else [])
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write files sorted by time. Rebalancing splits skewed partitions across tasks."""
        write_dir = f"data/{uuid.uuid4().hex}"
        (
            df.withColumn("part", self.layout.partition())
            .hint("rebalance", "part")
            .sortWithinPartitions("part", self.layout.time)
            .write.partitionBy("part")
            .parquet(f"{self.path}/{write_dir}")
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        names = HadoopFolder(self.spark, f"{self.path}/{write_dir}").names("part=*")
        labels = (
            name.removeprefix("part=").replace(_NULL_PARTITION, UNDATED_PARTITION)
            for name in names
        )
        return {label: f"{write_dir}/{name}" for label, name in zip(labels, names)}

    def _publish(self, version: TableVersion) -> None:
        self._versions.create(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        self._newest = version


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
