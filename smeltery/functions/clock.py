"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def moment(value: datetime | str) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (seconds_between(moment(_EPOCH), timestamp) * 1_000_000).cast("bigint")


def epoch_hour(timestamp: Column) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return F.unix_date(timestamp.cast("date")) * 24 + F.hour(timestamp)


def epoch_hour_to_timestamp(hour: Column) -> Column:
    """Return the start timestamp of an hour produced by :func:`epoch_hour`."""
    return moment(_EPOCH) + F.make_dt_interval(hours=hour)
