"""The data catalog: a JSON document describing the metrics, their schemas and their lineage."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from tidemark.plans.reports import ObservedField

CATALOG_FILE = "catalog.json"

# Maps each dataset name to the catalog key that holds its schema.
SCHEMA_KEYS = {
    "raw_logs": "raw_schema",
    "service_metrics": "processed_schema",
    "user_metrics": "user_metrics_schema",
    "service_summaries": "service_summaries_schema",
}

METRIC_DESCRIPTIONS = {
    "total_logs": "Log rows in the group, repeated rows included.",
    "avg_response_time_ms": "Mean of the group's non-null response times.",
    "p95_response_time_ms": "Smallest response time that 95% of the group's responses stay within.",
    "error_count": "Rows with level ERROR; null if no row of the group has a level.",
    "error_rate": "error_count as a share of total_logs.",
}


@dataclass(frozen=True)
class Dataset:
    """An input or output of a job. ``steps`` lists the transformations that produce an output."""

    name: str
    path: str
    format: str
    fields: Iterable[ObservedField] = ()
    steps: Sequence[str] = ()

    def location(self) -> dict[str, str]:
        """Return the dataset's name, path and storage format."""
        return {"name": self.name, "path": self.path, "format": self.format}

    def columns(self) -> Iterator[dict[str, Any]]:
        """Yield the name, type and nullability of each column, in order."""
        return (
            {"name": f.name, "type": f.type, "nullable": f.nullable}
            for f in self.fields
        )


def build_catalog(
    source: Dataset, users: Dataset, outputs: Sequence[Dataset], schema_version: str
) -> dict[str, Any]:
    """Build the catalog document, named after the first (primary) output.

    Formats, metrics and lineage are derived from the datasets, so they match what the job does.
    """
    output_columns = {field.name for output in outputs for field in output.fields}
    locations = [output.location() for output in outputs]
    return {
        "dataset_name": outputs[0].name,
        "description": "Volume, latency and error metrics of application logs, per checked batch.",
        "created_at": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "schema_version": schema_version,
        "input": source.location(),
        "output": locations[0],
        "outputs": locations,
        **{
            SCHEMA_KEYS[dataset.name]: dataset.columns()
            for dataset in (source, *outputs)
        },
        "metrics": [
            {"name": name, "description": description}
            for name, description in METRIC_DESCRIPTIONS.items()
            if name in output_columns
        ],
        "lineage": {
            "inputs": [source.location(), users.location()],
            "outputs": locations,
            "transformations": [
                f"{o.name}: {step}" for o in outputs for step in o.steps
            ],
        },
    }


def read_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored catalog as one row per dataset and column."""
    location_type = "struct<name:string,format:string>"
    columns_type = "array<struct<name:string,type:string,nullable:boolean>>"
    schema = ", ".join(
        [
            f"schema_version string, input {location_type}, outputs array<{location_type}>",
            *[f"{key} {columns_type}" for key in SCHEMA_KEYS.values()],
        ]
    )
    columns_by_name = map_from_arrays(
        lit(list(SCHEMA_KEYS)), array(*SCHEMA_KEYS.values())
    )
    return (
        spark.read.json(path, schema, multiLine=True)
        .select(
            "*", posexplode(array_prepend("outputs", col("input"))).alias("at", "data")
        )
        .select(
            "*", posexplode(columns_by_name[col("data.name")]).alias("index", "column")
        )
        .select(
            col("data.name").alias("dataset"),
            when(col("at") == 0, "input").otherwise("output").alias("role"),
            (col("index") + 1).alias("ordinal"),
            col("column.name").alias("column_name"),
            col("column.type").alias("column_type"),
            "column.nullable",
            "schema_version",
            "data.format",
        )
    )
