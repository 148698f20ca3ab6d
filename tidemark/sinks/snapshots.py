"""A versioned table that retains earlier snapshots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark import storage

_VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class SnapshotTable:
    """A single-writer table with one Parquet directory per version.

    A version becomes visible once its commit marker is written, which happens after the data.
    Partial writes are therefore never read, and committed versions are immutable.
    """

    spark: SparkSession
    path: str

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return the version number."""
        version = max(self._started(), default=0) + 1
        df.write.parquet(self._folder(version))
        storage.write_document(self.spark, self._note(version), df.schema.jsonValue())
        return version

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return [v for v in self._started() if storage.exists(self.spark, self._note(v))]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        if version is None:
            version = max(self.versions(), default=1)
        try:
            schema = storage.read_document(self.spark, self._note(version))
        except FileNotFoundError:
            raise LookupError(f"{self.path} has no version {version}") from None
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            self._folder(version)
        )

    def _started(self) -> list[int]:
        names = storage.list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def _note(self, version: int) -> str:
        return f"{self._folder(version)}/_commit.json"
