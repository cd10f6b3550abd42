"""Date and time arithmetic on `timestamp_ntz` columns that hold UTC values.

Spark's `unix_timestamp`, `date_trunc` and `timestampdiff` convert through the session time zone, so they give wrong
results around daylight saving time transitions. These expressions are independent of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    trunc,
    unix_micros,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def timestamp_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds(num_seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return make_dt_interval(secs=lit(num_seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since the Unix epoch as an exact decimal."""
    return (timestamp - timestamp_literal(date(1970, 1, 1))).cast("decimal(18,6)")


def time_bucket(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(
        seconds_between(timestamp_literal(date.min), timestamp) / width_seconds
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(timestamp.cast("date"), "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_literal(date(1970, 1, 1)) + expr(
        "INTERVAL 1 MICROSECOND"
    ) * unix_micros(timestamp)


def arrived_on_time(
    event_time: Column, arrival_time: Column, max_delay: int = SECONDS_PER_DAY
) -> Column:
    """Check whether a row arrived 0 to `max_delay` seconds after its event time. Returns false if `event_time` is null."""
    return event_time.isNotNull() & arrival_time.between(
        event_time, event_time + seconds(max_delay)
    )
