"""Tables that stay consistent if their writer fails at any point."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tidemark import storage
from tidemark.sinks.tables import replace_partitions
from tidemark.sources.tables import empty_table, read_stored


@dataclass(frozen=True)
class AtomicSwapTable:
    """A single-writer Parquet table that is overwritten atomically.

    It has two directories and a manifest pointing to the active one. Writes go to the inactive one.
    """

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read the current rows. The result stays readable during the next overwrite."""
        active_side = self._side()
        if active_side is None:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/side-{active_side}"
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from its current contents."""
        new_side = int(self._side() == 0)
        df.write.parquet(f"{self.path}/side-{new_side}", mode="overwrite")
        storage.write_document(
            self.spark, f"{self.path}/_manifest.json", {"side": new_side}
        )

    def _side(self) -> int | None:
        try:
            return storage.read_document(self.spark, f"{self.path}/_manifest.json")[
                "side"
            ]
        except FileNotFoundError:
            return None


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table for streams whose batches each update a small fraction of the keys.

    Each batch writes only its own rows to the next partition of a ring buffer, and readers take
    the latest row per key. When the buffer is full, it is compacted into the base table and its
    partitions are reused.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    ring_size: int = 32

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._newest().drop("batch_id")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key. Batch IDs count up from 0 and may repeat."""
        slot = batch_id % self.ring_size
        batch_cols = {"batch_id": lit(batch_id).cast("bigint"), "slot": lit(slot)}
        replace_partitions(
            df.hint("rebalance").withColumns(batch_cols), self._ring, "slot"
        )
        if slot == self.ring_size - 1:
            self._base.replace(self._newest())

    def _newest(self) -> DataFrame:
        base_df = self._base.read()
        changes_df = read_stored(self.spark, self._ring, base_df.schema).select(
            *base_df.columns
        )
        version = struct("batch_id", *base_df.drop(*self.keys, "batch_id").columns)
        latest_df = (
            base_df.union(changes_df)
            .groupBy(*self.keys)
            .agg(F.max(version).alias("newest"))
        )
        return latest_df.select(*self.keys, "newest.*")

    @property
    def _base(self) -> AtomicSwapTable:
        return AtomicSwapTable(
            self.spark, f"{self.path}/base", f"{self.schema}, batch_id bigint"
        )

    @property
    def _ring(self) -> str:
        return f"{self.path}/changes"
