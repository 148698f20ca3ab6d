"""Streams that route log records to an output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.records import parse_records
from tidemark.operators.selection import filter_errors
from tidemark.sinks.tables import append_batch
from tidemark.sources.tables import LOG_FIELDS, RECORD_SCHEMA, read_stored
from tidemark.streaming.runner import for_each_batch, build_checkpointed_writer


def start_error_route(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append error records from incoming JSON lines to a Parquet directory, exactly once."""
    # Pre-filter to reduce parsing: an error line contains either "ERROR" or a Unicode escape.
    candidates_df = lines.filter(
        col("line").contains("ERROR") | col("line").contains("\\u")
    )
    errors_df = filter_errors(parse_records(candidates_df)).select(*LOG_FIELDS)
    return build_checkpointed_writer(errors_df, output, interval).start(
        output, format="parquet"
    )


def start_distinct_events(
    logs: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate events and append them to a table, however late the duplicates arrive.

    The state store retains every event, and each batch looks up only its own keys.
    ``dropDuplicates`` would shuffle all duplicates of an event to a single task, whereas an
    aggregation combines them map-side first. An event is new if its earliest and latest batch
    timestamps are equal.
    """

    def append_events(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df.hint("rebalance"), output, batch_id)

    # In a stream, current_timestamp() is the batch start time, which is checkpointed for retries.
    new_events_df = (
        logs.withColumn("batch_time", current_timestamp())
        .groupBy(*LOG_FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return for_each_batch(new_events_df, output, append_events, interval, mode="update")


def read_routed_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of :func:`start_error_route` or :func:`start_distinct_events`."""
    return read_stored(spark, output, RECORD_SCHEMA).select(*LOG_FIELDS)
