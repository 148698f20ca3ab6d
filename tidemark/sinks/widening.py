"""A log table that supports additive schema evolution."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidemark import storage
from tidemark.sinks.tables import replace_partitions


@dataclass(frozen=True)
class SchemaEvolvingTable:
    """A Parquet table whose files span multiple schema versions.

    Old files are never rewritten; their missing columns read as null. The merged schema is stored
    in a JSON file, so readers do not have to merge the footers of every file.
    """

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, schema_version: str, load_id: int) -> None:
        """Append rows under a schema version. New columns are allowed, but type changes are not.

        Appending the same ``schema_version`` and ``load_id`` again overwrites that load.
        """
        partition_cols = {
            "schema_version": lit(schema_version),
            "load_id": lit(load_id).cast("bigint"),
        }
        versioned_df = df.withColumns(partition_cols)
        schema = self.schema()
        for field in versioned_df.schema:
            if field.name not in schema.names:
                schema.add(field.name, field.dataType)
            elif schema[field.name].dataType != field.dataType:
                existing = schema[field.name].simpleString()
                raise ValueError(
                    f"cannot append {field.simpleString()} to a table with {existing}"
                )
        storage.write_document(self.spark, self._schema_path, schema.jsonValue())
        replace_partitions(versioned_df, self.path, *partition_cols)

    def schema(self) -> StructType:
        """Return the merged schema of all versions appended so far."""
        if not storage.exists(self.spark, self._schema_path):
            return StructType()
        return StructType.fromJson(storage.read_document(self.spark, self._schema_path))

    def read(self) -> DataFrame:
        """Read the rows of all schema versions."""
        return self.spark.read.schema(self.schema()).parquet(self.path)

    @property
    def _schema_path(self) -> str:
        return f"{self.path}/_schema.json"
