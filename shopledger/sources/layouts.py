"""Table partitioning schemes."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.functions.times import ONE_DAY, period_date_bounds, to_epoch, utc_date
from shopledger.schemas import Columns

# Partitions are named by ISO start date. This one holds rows with a null or out-of-range date.
UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class TableLayout:
    """A table's name, schema and partition granularity (day, month or year).

    ``time`` names the event time column: a date, a timezone-naive timestamp or epoch seconds.
    A ``serial`` table also preserves the ``id`` of rows imported from a legacy warehouse.
    """

    name: str
    columns: Columns
    time: str
    span: str = "month"
    serial: bool = False

    def day(self, column: str | None = None) -> Column:
        """Convert the time column, or another ``column`` of the same type, to a date."""
        column = column or self.time
        return (
            utc_date(column)
            if self.columns[self.time] == "bigint"
            else F.to_date(column)
        )

    def partition(self, column: str | None = None) -> Column:
        """Return the start date of each row's partition, or null for ``UNDATED_PARTITION``."""
        day = self.day(column)
        start = day if self.span == "day" else F.trunc(day, self.span)
        return F.when(F.year(day).between(date.min.year, date.max.year), start)

    def partition_of(self, day: date | None) -> str:
        return (
            UNDATED_PARTITION
            if day is None
            else period_date_bounds(day, self.span)[0].isoformat()
        )

    def holds(self, partitions: Collection[str]) -> Column:
        """Build a predicate for rows in ``partitions``, using time ranges for data skipping."""
        date_ranges: list[tuple[date, date]] = []
        for name in sorted(set(partitions) - {UNDATED_PARTITION}):
            start, end = period_date_bounds(date.fromisoformat(name), self.span)
            if date_ranges and date_ranges[-1][1] + ONE_DAY == start:
                start = date_ranges.pop()[0]
            date_ranges.append((start, end))
        predicates = [
            f"{self.since(start)} AND {self.through(end)}" for start, end in date_ranges
        ]
        if UNDATED_PARTITION in partitions:
            in_valid_range = f"{self.since(date.min)} AND {self.through(date.max)}"
            predicates += [f"{self.time} IS NULL", f"NOT ({in_valid_range})"]
        return F.expr(" OR ".join(predicates) or "false")

    def since(self, day: date) -> str:
        """Build a SQL predicate for rows on or after ``day``."""
        return f"{self.time} >= {self._literal(datetime.combine(day, time.min))}"

    def through(self, day: date) -> str:
        """Build a SQL predicate for rows on or before ``day``."""
        return f"{self.time} <= {self._literal(datetime.combine(day, time.max))}"

    def value_at(self, timestamp: datetime) -> datetime | date | int:
        """Convert ``timestamp`` to the time column's data type."""
        dtype = self.columns[self.time]
        return {"bigint": to_epoch(timestamp), "date": timestamp.date()}.get(
            dtype, timestamp
        )

    def _literal(self, timestamp: datetime) -> str:
        return f"CAST('{self.value_at(timestamp)}' AS {self.columns[self.time]})"


@dataclass(frozen=True)
class HashBucketLayout(TableLayout):
    """A lookup table layout: ``time`` names the hash column and ``span`` is the bucket count."""

    span: str = "32"

    def partition(self, column: str | None = None) -> Column:
        return F.pmod(column or self.time, F.lit(int(self.span)))

    def partition_of(self, bucket: int) -> str:
        return str(bucket)
