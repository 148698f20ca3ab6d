"""Versioned schema documents that define the expected fields of a log record."""

import json
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    reverse,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
)

from tidemark import storage
from tidemark.functions.json_values import json_value_as, with_json_object

UNKNOWN_VERSION = "unknown"


@dataclass(frozen=True)
class ExpectedField:
    """A top-level field. ``type`` is a Spark type name such as ``string`` or ``bigint``."""

    name: str
    type: str | None
    nullable: bool = True

    @property
    def accepted_kinds(self) -> tuple[str, ...]:
        """The non-null JSON value types compatible with this field."""
        if self.type == "double":
            return ("bigint", "double")
        return ((self.type or "").partition("<")[0],)


@dataclass(frozen=True)
class ExpectedSchema:
    """A parsed schema document: ``{"version": ..., "fields": [{"name", "type", "nullable"}]}``."""

    version: str
    fields: tuple[ExpectedField, ...]

    @property
    def names(self) -> list[str]:
        """The field names in document order."""
        return [field.name for field in self.fields]

    @classmethod
    def from_document(cls, document: Any) -> "ExpectedSchema":
        """Build a schema, skipping invalid entries and keeping the last entry for each name."""
        if not isinstance(document, dict):
            return cls(UNKNOWN_VERSION, ())
        entries = document.get("fields")
        fields = {
            entry["name"]: ExpectedField(
                entry["name"],
                _as_text(entry.get("type")),
                entry.get("nullable") is not False,
            )
            for entry in (entries if isinstance(entries, list) else [])
            if isinstance(entry, dict) and isinstance(entry.get("name"), str)
        }
        version = _as_text(document.get("version"))
        return cls(
            UNKNOWN_VERSION if version is None else version, tuple(fields.values())
        )

    def to_document(self) -> dict[str, Any]:
        """Serialize the schema to the format accepted by :meth:`from_document`."""
        return {
            "version": self.version,
            "fields": [asdict(field) for field in self.fields],
        }


def _as_text(value: Any) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


# Version 1 of the log record schema.
LOG_SCHEMA = ExpectedSchema(
    "v1",
    (
        ExpectedField("timestamp", "string"),
        ExpectedField("service", "string"),
        ExpectedField("level", "string"),
        ExpectedField("response_time_ms", "bigint"),
        ExpectedField("user_id", "bigint"),
        ExpectedField("request_id", "string"),
    ),
)


def load_expected_schema(spark: SparkSession, path: str) -> ExpectedSchema:
    """Load the schema to validate against. Raises if the file is missing or malformed."""
    document = storage.read_document(spark, path)
    if not isinstance(document, dict):
        raise ValueError(f"{path} does not hold a JSON object")
    return ExpectedSchema.from_document(document)


def parse_schema_documents(documents_df: DataFrame) -> DataFrame:
    """Parse ``(schema_name, body)`` rows using the rules of :meth:`ExpectedSchema.from_document`.

    Each output row has a ``schema_version`` and a ``fields`` array of structs with ``field`` (the
    name), ``declared`` (the type) and ``nullable``. A body that is not a JSON object has no fields.
    """

    def parse_field(value: Column) -> Column:
        def get_property(name: str) -> Column:
            return try_variant_get(value, f"$.{name}", "variant")

        return struct(
            json_value_as(get_property("name"), "string").alias("field"),
            get_property("type").cast("string").alias("declared"),
            (~to_json(get_property("nullable")).eqNullSafe("false")).alias("nullable"),
        )

    def is_last_occurrence(field: Column, index: Column) -> Column:
        position_from_end = array_position(reverse("entries.field"), field["field"])
        return index + position_from_end == size("entries")

    document = col("document")
    raw_fields = try_variant_get(document["fields"], "$", "array<variant>")
    version = coalesce(document["version"].cast("string"), lit(UNKNOWN_VERSION))
    return (
        with_json_object(documents_df, "document", col("body"))
        .withColumn("entries", transform(raw_fields, parse_field))
        .select("schema_name", version, F.filter("entries", is_last_occurrence))
        .toDF("schema_name", "schema_version", "fields")
    )
