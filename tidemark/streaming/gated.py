"""Streaming service metrics from files that pass a per-file quality gate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.measures import (
    PARTIAL_AGG_SCHEMA,
    merge_partial_aggregates,
    metric_columns,
    partial_aggregates,
)
from tidemark.operators.quality import DEFAULT_GATE, QualityGate
from tidemark.operators.records import parse_lines
from tidemark.operators.schema_drift import evaluate_files, line_quality_aggregates
from tidemark.operators.selection import filter_not_null
from tidemark.scratch import temporary_table
from tidemark.sinks.tables import append_batch
from tidemark.sources.schemas import LOG_SCHEMA, ExpectedSchema
from tidemark.sources.tables import read_partitions, read_stored
from tidemark.streaming.runner import for_each_batch

_VERDICT = "file_name string, quality_passed boolean, failed_checks array<string>, batch_id bigint"


def start_gated_metrics(
    lines: DataFrame,
    output: str,
    interval: str | None = None,
    schema: ExpectedSchema = LOG_SCHEMA,
    gate: QualityGate = DEFAULT_GATE,
) -> StreamingQuery:
    """Write per-file validation results to ``<output>/decisions`` and aggregate the valid files.

    A file that fails validation does not stop the stream. It is left in place and excluded from
    the metrics. Each batch is scanned once, producing partial aggregates per file and service
    that feed both the quality gate and the metrics.
    """
    decisions_path = f"{output}/decisions"

    def validate_and_aggregate(batch_df: DataFrame, batch_id: int) -> None:
        has_response_time = isnotnull("response_time_ms").alias("is_timed")
        grouped = batch_df.groupBy("file_name", "shape", "service", has_response_time)
        with temporary_table(
            grouped.agg(*line_quality_aggregates(gate), *partial_aggregates())
        ) as partials_df:
            append_batch(
                evaluate_files(partials_df, schema, gate), decisions_path, batch_id
            )
            validation_df = read_partitions(
                batch_df.sparkSession, decisions_path, _VERDICT, "batch_id", [batch_id]
            )
            service_totals_df = (
                filter_not_null(partials_df.filter("is_timed"), "service")
                .join(validation_df.filter("quality_passed"), "file_name", "left_semi")
                .groupBy("service")
                .agg(*merge_partial_aggregates())
            )
            append_batch(service_totals_df, f"{output}/tallies", batch_id)

    parsed_df = parse_lines(lines).select(
        "file_name",
        "is_record",
        "is_broken",
        "shape",
        "service",
        "level",
        "response_time_ms",
    )
    return for_each_batch(parsed_df, output, validate_and_aggregate, interval)


def read_validation_results(spark: SparkSession, output: str) -> DataFrame:
    """Read each file's validation status and failed checks."""
    return read_stored(spark, f"{output}/decisions", _VERDICT)


def read_validated_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Merge the stored partial aggregates into service metrics for all valid files."""
    partials_df = read_stored(
        spark, f"{output}/tallies", f"service string, {PARTIAL_AGG_SCHEMA}"
    )
    return (
        partials_df.groupBy("service")
        .agg(*merge_partial_aggregates())
        .select("service", *metric_columns())
    )
