"""Time arithmetic on zone-less timestamps. None of it depends on the session's time zone."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from debitwatch.schemas import DAY, TIME

# The mark of a warehouse that holds no transaction, and the update time of an untouched row.
INITIAL_WATERMARK = datetime(1900, 1, 1)
OPEN_END_DATE = datetime(9999, 12, 31)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def timestamp_literal(moment: datetime | None) -> Column:
    """A constant zone-less time. ``lit`` alone would attach the machine's zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment}'") if moment else F.lit(None).cast(TIME)


def day_literal(day: date | None) -> Column:
    """A constant date that keeps its type when it is null."""
    return F.expr(f"DATE '{day}'") if day else F.lit(None).cast(DAY)


def date_array(days: Iterable[date]) -> Column:
    """A constant array of dates."""
    return F.array(*map(day_literal, days)).cast("array<date>")


def is_in_dates(day: str, days: Sequence[date]) -> Column:
    """Whether a date column holds one of some constant days. Such a filter prunes a scan."""
    return F.col(day).isin(*map(day_literal, days)) if days else F.lit(False)


def day_start(day: str) -> Column:
    """Midnight at the start of a date, which is how dates compare with times."""
    return F.col(day).cast(TIME)


def calendar_day(time: str) -> Column:
    """The date on which a time falls."""
    return F.col(time).cast(DAY)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def epoch_seconds(time: str) -> Column:
    """Whole seconds since 1970 on the time's own clock."""
    return seconds_between(timestamp_literal(_EPOCH), F.col(time))


def time_bucket(time: str, seconds: int) -> Column:
    """The number of the period of ``seconds`` in which a time falls."""
    return F.floor(epoch_seconds(time) / seconds)


def bucket_start(slot: Column, seconds: int) -> Column:
    """The time at which a period numbered by ``time_slot`` begins."""
    return timestamp_literal(_EPOCH) + slot * F.make_dt_interval(secs=F.lit(seconds))


def parse_event_time(text: Column) -> Column:
    """A real time written exactly as yyyy-MM-dd HH:mm:ss; null for anything else."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), text.try_cast(TIME)
    )


def parse_date(text: Column) -> Column:
    """The date of a real yyyy-MM-dd, with or without HH:mm:ss; null for anything else."""
    shaped = text.rlike(rf"\A{_DATE_PATTERN}( {_TIME_PATTERN})?\z")
    return F.when(shaped, text.try_cast(TIME).cast(DAY))
