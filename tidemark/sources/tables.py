"""Readers for the log store's Parquet tables and for job output tables."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from tidemark import storage

# The six fields of a log record. Records that match on all of them are duplicates of one event.
LOG_FIELDS = (
    "request_id",
    "timestamp",
    "service",
    "level",
    "response_time_ms",
    "user_id",
)

RECORD_SCHEMA = (
    "request_id string, timestamp string, service string, level string, "
    "response_time_ms bigint, user_id bigint"
)
_LINE_SCHEMA = "line_id bigint, file_name string, line string"

TABLE_SCHEMAS = {
    "app_logs": f"{RECORD_SCHEMA}, received_at timestamp_ntz",
    "http_logs": (
        f"{RECORD_SCHEMA}, method string, endpoint string, status bigint, message string, "
        "received_at timestamp_ntz"
    ),
    "log_lines": _LINE_SCHEMA,
    "canary_lines": _LINE_SCHEMA,
    "app_users": "user_id bigint, plan string, created_at timestamp_ntz",
    "user_changes": (
        "change_id bigint, user_id bigint, change_type string, plan string, "
        "changed_at timestamp_ntz"
    ),
    "schema_files": "schema_name string, body string",
    "state_files": "consumer string, body string",
}

# File formats need an explicit schema. Transactional table formats store theirs and reject others.
_FILE_FORMATS = ("parquet", "orc", "json", "csv")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema to avoid schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified_at`` of the data files under ``path``."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "_metadata.file_path path", "length", "modificationTime modified_at"
    )


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that recursively picks up every file arriving in a directory.

    ``maxFileAge`` is raised because by default Spark ignores files more than a week older than the
    newest one, which could skip restored files.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_rows(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream log rows from the Parquet files that arrive anywhere under ``folder``."""
    return (
        file_stream(spark, files_per_batch)
        .schema(TABLE_SCHEMAS["app_logs"])
        .parquet(folder)
    )


def read_stored(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    table_format: str = "parquet",
) -> DataFrame:
    """Read a job's output table, returning an empty DataFrame if it does not exist yet."""
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    read_schema = schema if table_format in _FILE_FORMATS else None
    return spark.read.load(path, format=table_format, schema=read_schema)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: str,
    partition_col: str,
    values: Iterable[str | int],
) -> DataFrame:
    """Read the given partitions of a Parquet table without listing files in other partitions.

    The values must not contain characters that Spark escapes in partition paths.
    """
    candidate_dirs = (f"{path}/{partition_col}={value}" for value in values)
    existing_dirs = [
        folder for folder in candidate_dirs if storage.exists(spark, folder)
    ]
    if not existing_dirs:
        return empty_table(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*existing_dirs)


def literal_rows(rows: Iterable[Mapping[str, Any]], schema: StructType | str) -> Column:
    """Generate a small set of job metadata rows from a JSON literal."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(list(rows), default=lambda value: value.isoformat())
    return inline(from_json(lit(rows_json), ArrayType(row_type)))


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from :func:`literal_rows` that evaluates without Python workers."""
    return spark.range(0, 1, 1, 1).select(literal_rows(rows, schema))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return literal_table(spark, [], schema).limit(0)
