"""A typed Parquet archive of the JSON-lines files, so that each file is parsed only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from tidemark.functions.times import event_date
from tidemark.operators.records import parse_lines
from tidemark.operators.selection import with_event_time
from tidemark.sinks.tables import repartition_for_write, replace_partitions
from tidemark.sources.json_lines import stream_lines
from tidemark.sources.tables import LOG_FIELDS, RECORD_SCHEMA, read_stored
from tidemark.streaming.runner import for_each_batch

_SCHEMA = (
    f"file_name string, {RECORD_SCHEMA}, event_time timestamp_ntz, corrupt_record string, "
    "event_date date, load_id bigint"
)


def load_new_files(spark: SparkSession, landing_path: str, archive: str) -> None:
    """Ingest new files under ``landing_path`` into the archive, partitioned by event date.

    Malformed lines go to a separate partition in the same write. Spark's file stream tracks
    ingested files, and a retried load overwrites its own partitions, so each line is archived
    exactly once.
    """
    lines = parse_lines(stream_lines(spark, landing_path)).filter(
        "is_record OR is_broken"
    )
    rows = with_event_time(lines).select(
        when(col("is_record"), "records").otherwise("broken").alias("content"),
        "file_name",
        *LOG_FIELDS,
        "event_time",
        "corrupt_record",
        event_date(),
    )

    def write_batch(batch: DataFrame, load_id: int) -> None:
        with_load_id = batch.withColumn("load_id", lit(load_id))
        repartitioned = repartition_for_write(with_load_id, "event_date")
        replace_partitions(repartitioned, archive, "content", "event_date", "load_id")

    for_each_batch(rows, archive, write_batch).awaitTermination()


def read_records(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived records.

    Filtering on ``event_date`` prunes partitions. It is null for records without a valid timestamp.
    """
    return read_stored(spark, f"{archive}/content=records", _SCHEMA)


def read_broken_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Read the lines that were not a single JSON object, as ``(file_name, corrupt_record)``."""
    malformed = read_stored(spark, f"{archive}/content=broken", _SCHEMA)
    return malformed.select("file_name", "corrupt_record")


def build_inventory(records: DataFrame) -> DataFrame:
    """Return the record counts, source file count and time range for each event date."""
    return records.groupBy("event_date").agg(
        count("*").alias("total_logs"),
        count_if(isnotnull("service") & isnotnull("response_time_ms")).alias(
            "complete_logs"
        ),
        count_distinct("file_name").alias("source_files"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
