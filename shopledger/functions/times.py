"""Calendar arithmetic that gives the same answer in every session time zone."""

import calendar
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_SECOND = timedelta(seconds=1)
ONE_DAY = timedelta(days=1)
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# The first second of the year 1 and the last of the year 9999.
_IN_VALID_EPOCH_RANGE = "BETWEEN -62135596800 AND 253402300799"


def utc_now() -> datetime:
    """The current second as a zone-less UTC time."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def parse_timestamp(text: str) -> datetime:
    """Read an ISO date or timestamp as zone-less UTC; anything else raises ``ValueError``."""
    moment = datetime.fromisoformat(text)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def to_epoch(moment: datetime) -> int:
    """The epoch second of a zone-less UTC time."""
    return calendar.timegm(moment.timetuple())


def from_epoch(second: int) -> datetime:
    """The zone-less UTC time of an epoch second."""
    return datetime(1970, 1, 1) + second * ONE_SECOND


def whole_days(since: datetime, until: datetime) -> int:
    """Complete 24-hour days between two times, which is not the number of midnights."""
    return int((until - since) / ONE_DAY)


def months_before(moment: datetime, months: int) -> datetime:
    """The same time of day some calendar months earlier, clamped to that month's end."""
    year, month_index = divmod(moment.year * 12 + moment.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return moment.replace(
        year=year, month=month_index + 1, day=min(moment.day, last_day)
    )


def period_date_bounds(day: date, unit: str) -> tuple[date, date]:
    """The first and last date of the ``"day"``, ``"month"`` or ``"year"`` around ``day``."""
    year, month = day.year, day.month
    if unit == "day":
        return date(year, month, day.day), date(year, month, day.day)
    if unit == "month":
        return date(year, month, 1), date(
            year, month, calendar.monthrange(year, month)[1]
        )
    if unit == "year":
        return date(year, 1, 1), date(year, 12, 31)
    raise ValueError(f"unit must be 'day', 'month' or 'year', not {unit!r}")


def period_epoch_bounds(day: date, unit: str, zone: str = "UTC") -> tuple[int, int]:
    """The first and last epoch second of ``calendar_days``, as reckoned in ``zone``."""
    first, last = period_date_bounds(day, unit)
    begin = datetime.combine(first, time.min, ZoneInfo(zone))
    end = datetime.combine(last + ONE_DAY, time.min, ZoneInfo(zone))
    return int(begin.timestamp()), int(end.timestamp()) - 1


def timestamp_lit(moment: datetime) -> Column:
    """A zone-less literal. ``F.lit`` would read ``moment`` in the machine's own zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def midnight_lit(day: date) -> Column:
    """The zone-less literal of the moment at which ``day`` begins."""
    return timestamp_lit(datetime.combine(day, time.min))


def epoch_seconds(timestamp: str) -> Column:
    """A zone-less timestamp column as epoch seconds."""
    return F.expr(f"CAST({timestamp} - {_EPOCH} AS BIGINT)")


def utc_timestamp(seconds: str) -> Column:
    """Epoch seconds as a zone-less timestamp; null outside the years 1 to 9999."""
    return F.expr(
        f"IF(({seconds}) {_IN_VALID_EPOCH_RANGE}, {_EPOCH} + CAST({seconds} AS INTERVAL SECOND), NULL)"
    )


def utc_date(seconds: str) -> Column:
    """The UTC day of epoch seconds; null outside the years 1 to 9999."""
    return F.to_date(utc_timestamp(seconds))


def month_of(moment: Column | str) -> Column:
    """The first date of the month of a date or zone-less timestamp, named ``month``."""
    return F.trunc(moment, "month").alias("month")
