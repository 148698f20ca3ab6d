"""A persistent ledger of the files in a landing directory, so a run reads only those it needs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    equal_null,
    lit,
    when,
)

from tidemark.functions.times import is_valid_time, time_literal
from tidemark.operators.quality import DEFAULT_GATE, QualityGate
from tidemark.plans.intake import SUMMARY_SCHEMA, ParsedInput, take_in
from tidemark.scratch import checkpoint_to_scratch
from tidemark.sinks.swapped import AtomicSwapTable
from tidemark.sources.json_lines import list_line_files, read_lines

_FILE_COLUMNS = ("file_name", "stamp", "first_run", "last_read_run")
# Upper bound on all record timestamps.
_MAX_TIMESTAMP = "9999-12-31T23:59:59"


def _may_hold_batch_rows(watermark: str | None, until: datetime | None) -> Column:
    if not watermark:
        return lit(True)
    if not is_valid_time(watermark):
        return lit(False)
    ends_after_watermark = col("last_time") > time_literal(watermark)
    return ends_after_watermark & (
        col("first_time") <= time_literal(until or _MAX_TIMESTAMP)
    )


@dataclass(frozen=True)
class FileLedger:
    """Per-file statistics: record counts by shape, error counts and event time range.

    A file counts as changed if its size or modification time differs in any way from the ledger's,
    so late, appended or backdated files are always read. The ledger is only an optimization:
    without it, a run reads every file and produces the same result.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return one row per file, with the first and last runs that found it new or changed."""
        files = self._table.read().groupBy("file_name", "first_run", "last_read_run")
        return files.agg(
            F.sum("records").alias("records"),
            F.sum("mistyped_records").alias("mistyped_records"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )

    def update(self, landing_path: str, run_no: int | None = None) -> None:
        """Record new and changed files. ``run_no`` defaults to the last run number plus one."""
        with self.take_in(landing_path, run_no=run_no):
            pass

    @contextmanager
    def take_in(
        self,
        landing_path: str,
        watermark: str | None = _MAX_TIMESTAMP,
        until: datetime | None = None,
        run_no: int | None = None,
        gate: QualityGate = DEFAULT_GATE,
    ) -> Iterator[ParsedInput]:
        """Parse and record the files that are new, changed or overlap the batch's time range.

        The yielded summaries cover all files in the directory, including skipped ones. By default
        the batch is empty. If no file is read, the ledger is left unchanged. If its entries are
        still current for all files read, as on a restart, their summaries are not recomputed.
        """
        entries = self._table.read()
        files = self._compared(entries, landing_path, watermark, until, run_no)
        to_read = files.filter("is_due")
        # Collects two numbers per file, which is less than Spark's own file listing holds.
        file_rows = to_read.select("parts", "known_records").collect()
        parts = [part for file in file_rows for part in file.parts]
        known_counts = [file.known_records for file in file_rows]
        summaries = entries.join(files.filter("NOT is_due"), "file_name", "left_semi")
        with take_in(
            read_lines(self.spark, landing_path, parts), watermark, until, gate
        ) as parsed:
            if parts:
                # A count mismatch detects a file that has grown since the directory was listed.
                if (
                    None not in known_counts
                    and sum(known_counts) == parsed.parsed_records
                ):
                    summaries = entries.join(files, "file_name", "left_semi")
                else:
                    new_entries = to_read.select(*_FILE_COLUMNS).join(
                        parsed.summaries, "file_name"
                    )
                    summaries = summaries.unionByName(new_entries)
                self._table.replace(summaries.hint("rebalance"))
                summaries = self._table.read()
            yield replace(parsed, summaries=summaries)

    def _compared(
        self,
        entries: DataFrame,
        landing_path: str,
        watermark: str | None,
        until: datetime | None,
        run_no: int | None,
    ) -> DataFrame:
        """Snapshot the directory listing before any file is read, and flag the files to read.

        ``known_records`` is null for a file that needs new entries: it is new or changed, or one of
        its time ranges must be split at ``until``.
        """
        overlaps_batch = _may_hold_batch_rows(watermark, until)
        needs_split = overlaps_batch & (
            col("last_time") > time_literal(until or _MAX_TIMESTAMP)
        )
        known_files = entries.groupBy("file_name", "first_run", "last_read_run").agg(
            F.max("stamp").alias("known_stamp"),
            bool_or(overlaps_batch).alias("reopen"),
            when(count_if(needs_split) == 0, F.sum("records")).alias("records"),
        )
        run = (
            lit(run_no)
            if run_no
            else entries.select(F.max("last_read_run") + 1).scalar()
        )
        changed = ~equal_null("stamp", "known_stamp")
        return checkpoint_to_scratch(
            list_line_files(self.spark, landing_path)
            .withColumn("run", coalesce(run, lit(1)))
            .join(known_files, "file_name", "left")
            .select(
                "file_name",
                "stamp",
                "parts",
                coalesce("first_run", "run").alias("first_run"),
                coalesce(when(changed, col("run")), "last_read_run").alias(
                    "last_read_run"
                ),
                (changed | coalesce("reopen", lit(False))).alias("is_due"),
                when(~changed, col("records")).alias("known_records"),
            )
        )

    @property
    def _table(self) -> AtomicSwapTable:
        schema = f"{SUMMARY_SCHEMA}, stamp bigint, first_run int, last_read_run int"
        return AtomicSwapTable(self.spark, self.path, schema)
