"""Row filters for logs. All predicates on stored columns are pushed down to the Parquet scan."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tidemark.functions.general import evaluate_once
from tidemark.functions.measures import is_error
from tidemark.functions.times import is_valid_time, parse_time, time_literal
from tidemark.operators.quality import DEFAULT_GATE


def filter_not_null(logs: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this is pushed down."""
    for name in columns:
        logs = logs.filter(isnotnull(name))
    return logs


def filter_complete_rows(logs: DataFrame) -> DataFrame:
    """Keep rows with a non-null service and response time, as required by service metrics."""
    return filter_not_null(logs, "service", "response_time_ms")


def filter_response_range(
    logs: DataFrame,
    shortest_ms: int = 0,
    longest_ms: int = DEFAULT_GATE.max_response_ms,
) -> DataFrame:
    """Keep rows with a response time in the inclusive range, so outliers cannot bias a model."""
    return logs.filter(col("response_time_ms").between(shortest_ms, longest_ms))


def filter_errors(logs: DataFrame) -> DataFrame:
    """Keep rows whose level is exactly ``ERROR``."""
    return logs.filter(is_error())


def filter_by_service(logs: DataFrame, service: str) -> DataFrame:
    """Keep rows whose service exactly matches ``service``."""
    return logs.filter(col("service") == service)


def with_event_time(logs: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null for invalid timestamps.

    Input that already has the column, such as the typed archive, is not parsed again.
    """
    if "event_time" in logs.columns:
        return logs
    return logs.withColumn("event_time", evaluate_once(parse_time(col("timestamp"))))


def filter_valid_time(logs: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with a valid timestamp and no nulls in ``columns``, adding ``event_time``."""
    return filter_not_null(
        with_event_time(filter_not_null(logs, *columns)), "event_time"
    )


def is_after_watermark(watermark: str | None) -> Column:
    """Return whether a row's event time is strictly after the saved watermark.

    Rows in the same second as the watermark do not match. With no watermark, all rows match, even
    those with an invalid timestamp. With an invalid watermark, no rows match.
    """
    if not watermark:
        return lit(True)
    if not is_valid_time(watermark):
        return lit(False)
    return col("event_time") > time_literal(watermark)


def rows_after(logs: DataFrame, watermark: str | None) -> DataFrame:
    """Keep rows that are newer than the saved watermark, adding ``event_time``."""
    if watermark:
        # Valid timestamps sort lexicographically, and a string filter lets the scan skip row groups.
        logs = logs.filter(col("timestamp") > watermark)
    return with_event_time(logs).filter(is_after_watermark(watermark))


def filter_date_range(logs: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Keep rows with a valid timestamp in the inclusive date range, adding ``event_time``."""
    in_range = col("timestamp").between(
        f"{start_date}T00:00:00", f"{end_date}T23:59:59"
    )
    return filter_valid_time(logs.filter(in_range))


def filter_received_by(logs: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep rows received on or before ``cutoff_date``."""
    return logs.filter(
        col("received_at") < time_literal(cutoff_date + timedelta(days=1))
    )


def is_received_after(cutoff_date: date) -> Column:
    """Return whether a row was received after ``cutoff_date``."""
    return col("received_at") >= time_literal(cutoff_date + timedelta(days=1))
