"""Schema inference and schema drift detection for JSON Lines files.

The operators take the output of :func:`tidemark.operators.records.parse_lines`. Records are first
counted by *shape*, their list of field names and value types. A file has few distinct shapes
regardless of its size, so everything after that first aggregation runs on a small table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    row_number,
    size,
    sort_array,
    try_element_at,
    when,
)

from tidemark.functions.general import matching_labels
from tidemark.functions.json_values import parse_json_shape
from tidemark.operators.quality import DEFAULT_GATE, QualityGate
from tidemark.scratch import checkpoint_to_scratch
from tidemark.sources.schemas import LOG_SCHEMA, ExpectedSchema, parse_schema_documents


def _shape_entries() -> Column:
    """Explode a shape into ``(field, kind)`` rows, plus a null sentinel row for the line itself."""
    entries = coalesce(map_entries(parse_json_shape("shape")), array())
    sentinel = lit(None).cast("struct<key:string,value:string>")
    return inline(concat(entries, array(sentinel))).alias("field", "kind")


def observed_fields(
    parsed: DataFrame, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Profile every top-level field observed in each group of lines.

    ``kinds`` lists the types of the field's non-null values and ``field_type`` is their common
    type. ``present_n`` counts the records that contain the field, and ``filled_n`` those where it
    is neither null nor mistyped. ``weight`` names the line count column of pre-aggregated input.
    """
    return _fields_and_groups(parsed, keys, weight).filter(isnotnull("field"))


def _fields_and_groups(
    parsed: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return :func:`observed_fields` plus one sentinel row per group with a null ``field``."""
    observed_types = col("kinds")
    is_non_null = col("kind") != "null"
    is_valid = is_non_null & ~_is_mistyped(LOG_SCHEMA)
    field_type = (
        when(size(observed_types) == 1, observed_types[0])
        .when(observed_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        parsed.groupBy(*keys, "shape")
        .agg((F.sum(weight) if weight else count("*")).alias("records"))
        .select(*keys, "records", _shape_entries())
        .groupBy(*keys, "field")
        .agg(
            sort_array(collect_set(when(is_non_null, col("kind")))).alias("kinds"),
            F.sum("records").alias("present_n"),
            F.sum(when(is_valid, col("records")).otherwise(0)).alias("filled_n"),
        )
        .withColumn("field_type", field_type)
    )


def infer_file_schemas(parsed: DataFrame) -> DataFrame:
    """Infer each file's schema from all of its records, numbering the fields in name order."""
    ordinal = row_number().over(Window.partitionBy("file_name").orderBy("field"))
    return observed_fields(parsed, ["file_name"]).select(
        "file_name", "field", ordinal.alias("ordinal"), "field_type", "present_n"
    )


def compare_schemas(parsed: DataFrame, schema_documents: DataFrame) -> DataFrame:
    """Diff each file's inferred schema against each ``(schema_name, body)`` schema document.

    Extra fields are reported but are not failures. Any JSON field can be omitted, so a field that
    a schema declares non-nullable is always reported.
    """
    inferred = checkpoint_to_scratch(
        _fields_and_groups(parsed, ["file_name"]).select(
            "file_name", "field", "field_type"
        )
    )

    # Cross join to compare every file with every schema.
    schemas = checkpoint_to_scratch(parse_schema_documents(schema_documents))
    actual = inferred.filter(isnotnull("field")).crossJoin(schemas.drop("fields"))
    declared = schemas.select("schema_name", "schema_version", inline("fields"))
    expected = inferred.filter(isnull("field")).select("file_name").crossJoin(declared)

    is_expected = isnotnull("nullable")
    is_present = isnotnull("field_type")
    issues = {
        "missing": ~is_present,
        "extra": ~is_expected,
        "type": is_present & is_expected & ~equal_null("declared", "field_type"),
        "nullable": is_present & ~col("nullable"),
    }
    join_keys = ["file_name", "schema_name", "schema_version", "field"]
    is_nullability_issue = col("issue") == "nullable"
    return (
        expected.join(actual, join_keys, "full")
        .withColumn("issue", explode(matching_labels(issues)))
        .select(
            *join_keys,
            "issue",
            when(is_nullability_issue, "false")
            .otherwise(col("declared"))
            .alias("expected"),
            when(is_nullability_issue, "true")
            .otherwise(col("field_type"))
            .alias("actual"),
            (col("issue") != "extra").alias("fails"),
        )
    )


def _is_mistyped(schema: ExpectedSchema) -> Column:
    """Return whether ``kind`` is a type mismatch for the schema field named in ``field``."""
    is_mismatch = lit(False)
    for field in schema.fields:
        is_compatible = col("kind").isin("null", *field.accepted_kinds)
        is_mismatch |= (col("field") == field.name) & ~is_compatible
    return is_mismatch


def count_field_conformance(
    parsed: DataFrame, schema: ExpectedSchema = LOG_SCHEMA
) -> DataFrame:
    """Count missing, null, mistyped and valid values per file and expected field."""
    value_type = col("kind")
    is_mismatch = _is_mistyped(schema)
    conditions = {
        "absent_n": value_type.isNull(),
        "null_n": value_type == "null",
        "bad_type_n": is_mismatch,
        "ok_n": (value_type != "null") & ~is_mismatch,
    }
    return (
        parsed.groupBy("file_name", "shape")
        .agg(count_if("is_record").alias("records"))
        .withColumn("field", explode(lit(schema.names)))
        .withColumn("kind", try_element_at(parse_json_shape("shape"), "field"))
        .groupBy("file_name", "field")
        .agg(
            *[
                F.sum(when(cond, col("records")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ]
        )
    )


def build_file_reports(
    parsed: DataFrame,
    schema: ExpectedSchema = LOG_SCHEMA,
    gate: QualityGate = DEFAULT_GATE,
) -> DataFrame:
    """Compute each file's schema check, quality metrics and quality gate result in one pass."""
    return evaluate_files(
        parsed.groupBy("file_name", "shape").agg(*line_quality_aggregates(gate)),
        schema,
        gate,
    )


def line_quality_aggregates(gate: QualityGate) -> list[Column]:
    """Return the aggregate expressions over parsed lines that :func:`evaluate_files` requires."""
    return [count_if("is_broken").alias("broken_lines"), *gate.measures("is_record")]


def evaluate_files(
    metrics: DataFrame, schema: ExpectedSchema, gate: QualityGate
) -> DataFrame:
    """Build file reports from :func:`line_quality_aggregates` at (file, shape) grain or finer."""
    count_cols = ["broken_lines", *gate.measure_names]
    # Sum the counts only on the sentinel row (null field) to avoid double-counting lines.
    field_stats = (
        metrics.select("*", _shape_entries())
        .groupBy("file_name", "field")
        .agg(
            bool_or(_is_mistyped(schema)).alias("mistyped"),
            *[
                F.sum(when(isnull("field"), col(name))).alias(name)
                for name in count_cols
            ],
        )
    )
    mistyped_field = when(col("mistyped"), col("field"))
    expected_fields = lit(sorted(schema.names)).cast("array<string>")
    schema_ok = size(concat("missing_fields", "mistyped_fields")) == 0
    return (
        field_stats.groupBy("file_name")
        .agg(
            sort_array(collect_list("field")).alias("fields"),
            sort_array(collect_list(mistyped_field)).alias("mistyped_fields"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
        .withColumn("missing_fields", array_except(expected_fields, "fields"))
        .select(
            "file_name",
            "broken_lines",
            schema_ok.alias("schema_ok"),
            "missing_fields",
            array_except("fields", expected_fields).alias("extra_fields"),
            "mistyped_fields",
            *gate.measure_names,
            gate.failed_checks(schema_ok).alias("failed_checks"),
        )
        .withColumn("quality_passed", size("failed_checks") == 0)
    )
