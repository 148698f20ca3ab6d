"""A table with one row per key that merges updates atomically."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tidemark import storage
from tidemark.sinks.tables import replace_partitions
from tidemark.sources.tables import empty_table


@dataclass(frozen=True, eq=False)
class MergedTable:
    """A single-writer partitioned Parquet table.

    Overwriting a partition in place would lose its aggregates if the job failed mid-write. Each
    partition therefore has two directories (sides), and a manifest points to the active one. A
    merge reads the active sides of the affected partitions, writes to the inactive sides and then
    replaces the manifest.

    ``combine`` aggregates the existing and new rows for a key into one. ``part`` derives a row's
    partition value from the keys; the value must contain only letters, digits and dashes.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    combine: Sequence[Column]
    part: Column

    def read(self) -> DataFrame:
        """Read the table as of the last merge. The result stays readable during the next one."""
        return self._read(self._manifest()["sides"])

    def progress(self) -> Any:
        """Return the ``progress`` recorded by the last committed merge, or None."""
        return self._manifest()["progress"]

    def merge(
        self,
        updates_df: DataFrame,
        progress: Any = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Insert new keys and aggregate existing ones, reading only the affected partitions.

        ``progress`` is any JSON value. It is committed atomically with the rows, so a restarted
        job can tell what has already been merged. ``updates_df`` is scanned twice unless
        ``partitions`` is given, which must list exactly the partitions it has rows for.
        """
        if partitions is None:
            partitions = [
                row[0] for row in updates_df.select(self.part).distinct().collect()
            ]
        active_sides = self._manifest()["sides"]
        new_sides = {part: 1 - active_sides.get(part, 1) for part in partitions}
        if new_sides:
            stored_df = self._read(
                {part: active_sides[part] for part in new_sides if part in active_sides}
            )
            merged_df = (
                stored_df.unionByName(updates_df).groupBy(*self.keys).agg(*self.combine)
            )
            side = self.part.isin([part for part in new_sides if new_sides[part]]).cast(
                "int"
            )
            output_df = merged_df.withColumns({"part": self.part, "side": side})
            replace_partitions(output_df, self.path, "part", "side")
        manifest = {"progress": progress, "sides": active_sides | new_sides}
        storage.write_document(self.spark, self._manifest_path, manifest)

    def _read(self, sides: Mapping[str, int]) -> DataFrame:
        if not sides:
            return empty_table(self.spark, self.schema)
        paths = [f"{self.path}/part={part}/side={side}" for part, side in sides.items()]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _manifest(self) -> dict[str, Any]:
        try:
            return storage.read_document(self.spark, self._manifest_path)
        except FileNotFoundError:
            return {"progress": None, "sides": {}}

    @property
    def _manifest_path(self) -> str:
        return f"{self.path}/_manifest.json"
