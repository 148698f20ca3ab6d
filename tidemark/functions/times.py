"""Event-time expressions.

Log timestamps have no time zone, so they are ``timestamp_ntz`` throughout. ``date_trunc``,
``date_format`` and ``unix_timestamp`` convert such values through the session time zone and shift
those in a daylight-saving gap; the functions here use time-zone-independent arithmetic instead.
"""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, lit, substring, translate, when

EPOCH = "1970-01-01T00:00:00"
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# The only accepted timestamp format: yyyy-MM-ddTHH:mm:ss.
_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-ddTHH:mm:ss`` format, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def is_valid_time(text: str) -> bool:
    """Return whether :func:`parse_time` accepts ``text``."""
    if not re.fullmatch(_TIMESTAMP_PATTERN, text):
        return False
    try:
        return datetime.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as a string that :func:`parse_time` accepts."""
    return translate(timestamp.cast("string"), " ", "T")


def time_literal(value: str | date) -> Column:
    """Convert an ISO string, date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value if isinstance(value, str) else value.isoformat()).cast(
        "timestamp_ntz"
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return (timestamp - time_literal(EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp; the inverse of :func:`epoch_seconds`."""
    return time_literal(EPOCH) + seconds.cast("interval second")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket; bucket 0 starts at the Unix epoch."""
    return floor(epoch_seconds(timestamp) / bucket_seconds)


def time_bucket_start(bucket: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket`."""
    return from_epoch_seconds(bucket * bucket_seconds)


def event_hour() -> Column:
    """Return the hourly bucket index of ``event_time``."""
    return time_bucket(col("event_time"), HOUR).alias("hour")


def event_date() -> Column:
    """Return the date of ``event_time``."""
    return col("event_time").cast("date").alias("event_date")


def delivery_date(name: str = "delivery_date") -> Column:
    """Return the date the collector received the row. Rows sharing this date form a delivery."""
    return col("received_at").cast("date").alias(name)


def month_label(time_column: str) -> Column:
    """Format a date or timestamp column as ``yyyy-MM``, or ``undated`` if null."""
    return coalesce(substring(col(time_column).cast("string"), 1, 7), lit("undated"))
