"""A date-partitioned Parquet table that supports rewriting individual partitions in place."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    regexp_extract,
    struct,
    when,
)

from tidemark import storage
from tidemark.functions.general import quoted, row_salt
from tidemark.sinks.tables import replace_partitions
from tidemark.sources.tables import empty_table, list_files, literal_table, read_stored

FILE_BYTES = 128 << 20

# Spark's directory name for a null partition value.
_UNDATED = "__HIVE_DEFAULT_PARTITION__"


class DatePartition(NamedTuple):
    """File count and total size of one date partition."""

    files: int
    bytes: int


@dataclass(frozen=True)
class DatePartitionedTable:
    """A single-writer table with the given ``schema``, partitioned by an additional date column.

    Spark deletes a partition directory before moving the new one in, so a crash in between would
    lose the partition. A rewrite therefore first stages the new rows and writes a manifest listing
    their dates. While the rewrite is pending, readers load those dates from the staged data, and
    the next job completes it.
    """

    spark: SparkSession
    path: str
    schema: str
    date_column: str

    def read(self) -> DataFrame:
        """Read every row exactly once, even after an interrupted rewrite."""
        stored_df = read_stored(self.spark, self.path, self._columns)
        if not (pending_dates := self._note()["dates"]):
            return stored_df
        staged_df = self._copy().drop("writer")
        return stored_df.filter(~self._folder_name().isin(pending_dates)).unionByName(
            staged_df
        )

    def folders(self) -> dict[date | None, DatePartition]:
        """Return each partition's data file count and total size without opening any files."""
        date_str = regexp_extract("path", f"/{self.date_column}=([^/]*)/[^/]*$", 1)
        files_by_date = list_files(self.spark, self.path).groupBy(
            date_str.try_cast("date")
        )
        stats = files_by_date.agg(count("*"), F.sum("length")).collect()
        return {day: DatePartition(num_files, size) for day, num_files, size in stats}

    def rewrite(
        self,
        partitions: Mapping[date | None, DatePartition],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        file_bytes: int = FILE_BYTES,
    ) -> None:
        """Apply ``transform`` to the partitions and rewrite them in files of ~``file_bytes``."""
        self.finish_rewrite()
        plan, writers = [], 0
        for day, partition in partitions.items():
            num_files = max(1, -(-partition.bytes // file_bytes))
            plan.append(
                {"name": str(day or _UNDATED), "first": writers, "files": num_files}
            )
            writers += num_files
        if not plan:
            return

        dates = [entry["name"] for entry in plan]
        df = transform(self.read().filter(self._folder_name().isin(dates)))
        # The plan has one row per date, so the broadcast size is independent of data volume.
        plan_df = broadcast(
            literal_table(self.spark, plan, "name string, first int, files int")
        )
        salted_df = df.select(struct("*"), self._folder_name(), row_salt(df))
        writer_id = (col("first") + pmod("spread", "files")).cast("int").alias("writer")
        staged_df = (
            salted_df.toDF("row", "name", "spread")
            .join(plan_df, "name")
            .select("row.*", writer_id)
        )
        staged_df.write.parquet(self._copy_path, mode="overwrite")
        self._save_note(dates, writers)
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete the pending rewrite recorded in the manifest, if any. This is idempotent."""
        manifest = self._note()
        if not manifest["dates"]:
            return
        staged_df = self._copy()
        empty_df = empty_table(self.spark, self.schema)
        output_df = staged_df.repartitionById(manifest["writers"], col("writer")).drop(
            "writer"
        )
        # Collect the non-empty partitions during the write, so the staged data is scanned once.
        observation = Observation()
        observed_df = output_df.observe(
            observation, self._folder_names().alias("filled")
        )
        replace_partitions(observed_df, self.path, self.date_column)
        for date_str in set(manifest["dates"]) - set(observation.get["filled"]):
            empty_df.write.parquet(
                f"{self.path}/{self.date_column}={date_str}", mode="overwrite"
            )
        self._save_note([], 0)
        empty_df.write.parquet(self._copy_path, mode="overwrite")

    def _folder_name(self) -> Column:
        return coalesce(quoted(self.date_column).cast("string"), lit(_UNDATED))

    def _folder_names(self) -> Column:
        """Collect the distinct partition values, casting each date to a string only once."""
        date_col = quoted(self.date_column)
        dates = collect_set(date_col).cast("array<string>")
        return when(
            bool_or(date_col.isNull()), array_append(dates, _UNDATED)
        ).otherwise(dates)

    def _copy(self) -> DataFrame:
        return self.spark.read.schema(f"{self._columns}, writer int").parquet(
            self._copy_path
        )

    def _note(self) -> dict:
        try:
            return storage.read_document(self.spark, f"{self.path}/_rewrite/note.json")
        except FileNotFoundError:
            return {"dates": []}

    def _save_note(self, dates: Collection[str], writers: int) -> None:
        manifest = {"dates": dates, "writers": writers}
        storage.write_document(self.spark, f"{self.path}/_rewrite/note.json", manifest)

    @property
    def _columns(self) -> str:
        return f"{self.schema}, {self.date_column} date"

    @property
    def _copy_path(self) -> str:
        return f"{self.path}/_rewrite/rows"
