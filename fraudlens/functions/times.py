"""UTC date and time expressions, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The largest UTC offset that a parseable timestamp can have.
MAX_UTC_OFFSET = timedelta(hours=18)


def count_steps(duration: timedelta, step: timedelta) -> int:
    """Return the number of steps in ``duration``, which must be a positive multiple of ``step``."""
    steps, remainder = divmod(duration, step)
    if remainder or steps < 1:
        raise ValueError(f"{duration} is not a positive multiple of {step}")
    return steps


def epoch_micros(moment: datetime) -> int:
    """Convert a datetime to microseconds since the epoch."""
    return (moment.astimezone(timezone.utc) - EPOCH) // MICROSECOND


def shift_timestamp(time: Column, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration. Adding an interval would apply the session time zone's DST rules."""
    return F.timestamp_micros(F.unix_micros(time) + offset // MICROSECOND)


def period_index(time: Column, period: timedelta) -> Column:
    """Return the index, counted from the epoch, of the period containing the timestamp (start inclusive)."""
    return F.floor(F.unix_seconds(time) / count_steps(period, SECOND))


def period_index_to_timestamp(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(index * count_steps(period, SECOND))


def period_start(time: Column, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return period_index_to_timestamp(period_index(time, period), period)


def utc_date(time: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_week_start(time: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_date(time)
    return F.date_sub(day, F.weekday(day))


def parse_instant(text: Column, max_fraction_digits: int | None = None) -> Column:
    """Parse an ISO-8601 instant with ``T``, seconds and ``Z`` or an offset, truncated to microseconds; else null."""
    fraction = rf"(?:\.\d{{1,{max_fraction_digits or ''}}})?"
    pattern = rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d{fraction}(?:Z|[+-]\d\d:\d\d)\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))
