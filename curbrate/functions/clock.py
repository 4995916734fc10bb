"""Arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ), where every day has 24 hours.

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. The expressions here avoid those functions.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    expr,
    floor,
    least,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
)

HOUR = 3_600
DAY = 86_400

# Five 400-year Gregorian cycles, so the offset preserves dates and weekdays.
_EVENT_TIME_OFFSET_SECONDS = 5 * 146_097 * DAY


def to_whole_seconds(duration: timedelta) -> int:
    """Convert `duration` to whole seconds, the resolution of reading timestamps."""
    seconds, remainder = divmod(duration, timedelta(seconds=1))
    if remainder or seconds < 0:
        raise ValueError(
            f"expected a whole, non-negative number of seconds, got {duration}"
        )
    return seconds


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for windows and watermarks."""
    return f"{to_whole_seconds(duration)} seconds"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_seconds(ts: Column) -> Column:
    """Convert `ts` to seconds since the Unix epoch."""
    return (ts - _epoch()).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a naive timestamp. Inverse of `epoch_seconds`."""
    return _epoch() + seconds.cast("interval second")


def epoch_day(ts: Column) -> Column:
    """Convert the date of `ts` to days since the Unix epoch."""
    return unix_date(ts.cast("date"))


def day_end(ts: Column) -> Column:
    """Return the next midnight after `ts`. A timestamp at midnight belongs to the day it starts."""
    return date_add(ts.cast("date"), 1).cast("timestamp_ntz")


def is_truncated_at_midnight(size: timedelta) -> bool:
    """Return whether windows of `size` leave a partial window at the end of each day."""
    return 0 < to_whole_seconds(size) < DAY and DAY % to_whole_seconds(size) > 0


def window_end(ts: Column, size: timedelta) -> Column:
    """Return the end of the tumbling window containing `ts`.

    Windows of up to a day are aligned to each midnight, which truncates the day's last window.
    Longer windows are aligned to the Unix epoch.
    """
    size_seconds = to_whole_seconds(size)
    ts_seconds = epoch_seconds(ts)
    if not size_seconds:
        raise ValueError("a window must last at least a second")
    if size_seconds == DAY:
        return day_end(ts)
    if not is_truncated_at_midnight(size):
        return from_epoch_seconds(
            ts_seconds - pmod(ts_seconds, lit(size_seconds)) + size_seconds
        )
    start = ts_seconds - pmod(ts_seconds, lit(DAY)) % size_seconds
    return least(from_epoch_seconds(start + size_seconds), day_end(ts))


def day_key(ts: Column) -> Column:
    """The midnight that starts the day of `ts`, as text like `2024-03-04T00:00:00`."""
    return concat(ts.cast("date").cast("string"), lit("T00:00:00"))


def hour_start(ts: Column) -> Column:
    """Truncate `ts` to the hour."""
    return from_epoch_seconds(floor(epoch_seconds(ts) / HOUR) * HOUR)


def is_weekend(ts: Column) -> Column:
    """Return whether `ts` falls on a Saturday or Sunday."""
    return weekday(ts) >= 5


def to_event_time(ts: Column) -> Column:
    """Convert `ts` to an event time for watermarking: the same time in UTC, 2000 years later.

    Watermarks don't support naive timestamps and start at 1970. Without the offset, readings from
    a sensor whose clock reset to 1900 would be treated as late data from the first delivery.
    """
    return timestamp_seconds(epoch_seconds(ts) + _EVENT_TIME_OFFSET_SECONDS)


def from_event_time(event_time: Column) -> Column:
    """Convert an event time back to a naive timestamp. Inverse of `to_event_time`."""
    return from_epoch_seconds(unix_seconds(event_time) - _EVENT_TIME_OFFSET_SECONDS)
