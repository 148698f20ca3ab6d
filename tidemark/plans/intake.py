"""Single-pass ingestion of a batch job's JSON-lines input."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from tidemark.functions.times import format_time, time_literal
from tidemark.operators.quality import DEFAULT_GATE, QualityGate
from tidemark.operators.records import parse_lines
from tidemark.operators.schema_drift import observed_fields
from tidemark.operators.selection import is_after_watermark, with_event_time
from tidemark.plans.reports import ObservedField
from tidemark.scratch import temporary_table

SUMMARY_SCHEMA = (
    "file_name string, shape string, records bigint, mistyped_records bigint, broken_lines bigint, "
    "bad_time_records bigint, first_time timestamp_ntz, last_time timestamp_ntz"
)

_MEASURED_COLUMNS = ("service", "level", "response_time_ms", "user_id")


@dataclass(frozen=True)
class ParsedInput:
    """The parsed input: the ``batch`` records, and ``summaries`` per file and record shape.

    The quality gate ``measures`` and ``latest_time`` cover only the batch. ``parsed_records`` also
    counts the records outside it.
    """

    batch: DataFrame
    summaries: DataFrame
    measures: Mapping[str, int]
    latest_time: str | None
    parsed_records: int

    def fields(self) -> Iterator[ObservedField]:
        """Stream all observed top-level fields in code point order. There may be millions."""
        for row in self._sorted_fields.toLocalIterator():
            yield ObservedField(row.field, row.field_type, row.kinds)

    @cached_property
    def _sorted_fields(self) -> DataFrame:
        """Observed fields sorted by name, memoized so repeated reads reuse the shuffle output."""
        return observed_fields(self.summaries, weight="records").orderBy("field")


@contextmanager
def take_in(
    lines: DataFrame,
    mark: str | None = None,
    until: datetime | None = None,
    gate: QualityGate = DEFAULT_GATE,
) -> Iterator[ParsedInput]:
    """Parse the lines once into a narrow columnar temporary table, scoped to the ``with`` block.

    The batch holds the records after ``mark``, up to and including ``until``. Parsing is the
    expensive part of a job, and the table is a small fraction of the input size. Materializing also
    snapshots the batch, so lines that arrive during the run cannot reach the metrics unvalidated.
    Quality measures are collected during the write.
    """
    is_future = col("event_time") > time_literal(until) if until else lit(False)
    is_future = coalesce(is_future, lit(False))
    in_batch = (
        coalesce(col("is_record") & is_after_watermark(mark), lit(False)) & ~is_future
    )
    projected = with_event_time(parse_lines(lines)).select(
        "file_name",
        "shape",
        "is_record",
        "line_state",
        "event_time",
        in_batch.alias("in_batch"),
        *[when(in_batch, col(name)).alias(name) for name in _MEASURED_COLUMNS],
    )
    observation = Observation()
    observed = projected.observe(
        observation,
        *gate.measures("in_batch"),
        format_time(F.max(when(col("in_batch"), col("event_time")))).alias(
            "latest_time"
        ),
        count_if("is_record").alias("records"),
    )
    with temporary_table(observed) as materialized:
        # Track a separate time range for records after `until`. Otherwise, one clock-skewed record
        # would make its file appear to overlap every batch up to that record's timestamp.
        summaries = materialized.groupBy(
            "file_name", "shape", is_future.alias("is_ahead")
        ).agg(
            count_if("is_record").alias("records"),
            count_if(col("line_state") == "mistyped").alias("mistyped_records"),
            count_if(col("line_state") == "broken").alias("broken_lines"),
            count_if(col("is_record") & isnull("event_time")).alias("bad_time_records"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        batch = materialized.filter("in_batch").select("event_time", *_MEASURED_COLUMNS)
        totals = observation.get
        yield ParsedInput(
            batch,
            summaries.drop("is_ahead"),
            measures={name: totals[name] for name in gate.measure_names},
            latest_time=totals["latest_time"],
            parsed_records=totals["records"],
        )
