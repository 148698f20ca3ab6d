"""Parse JSON lines into typed log records."""

import json
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, schema_of_variant, split, when

from tidemark.functions.general import evaluate_once, quoted
from tidemark.functions.json_values import json_shape, json_value_as, with_json_object
from tidemark.functions.plain_json import is_simple_json, extract_simple_json_values
from tidemark.sources.schemas import LOG_SCHEMA, ExpectedSchema


def parse_lines(lines: DataFrame, schema: ExpectedSchema = LOG_SCHEMA) -> DataFrame:
    """Replace the ``line`` column with the schema's string and integer fields and a parse status.

    A field is null if it is missing, null or of the wrong JSON type. The additional columns are:

    - ``is_record``: the line is exactly one JSON object;
    - ``is_broken``: the line is not a record and contains more than spaces and tabs;
    - ``line_state``: ``broken``, ``blank``, ``mistyped`` if a field has the wrong type, or ``ok``;
    - ``corrupt_record``: the raw line, unless its state is ``ok``;
    - ``shape``: a JSON string with the name and type of every top-level field, expected or not.

    Lines that match :func:`is_simple_json` take a fast path; the rest go through the JSON parser
    once each. Spark prunes any columns that the caller does not use.
    """
    field_types = {field.name: field.type for field in schema.fields}
    line = col("line")
    is_simple = col("is_plain")
    state = col("line_state")
    fast_path = {
        **extract_simple_json_values(col("pieces"), field_types),
        "is_record": True,
        "is_broken": False,
        "line_state": "ok",
        "shape": json.dumps(field_types),
    }
    flagged_lines = lines.withColumn("is_plain", is_simple_json(line, field_types))
    return (
        _parse_fully(flagged_lines, when(~is_simple, line), field_types)
        .withColumn("pieces", evaluate_once(when(is_simple, split(line, '"'))))
        .withColumns(
            {
                name: when(is_simple, value).otherwise(quoted(name))
                for name, value in fast_path.items()
            }
        )
        .withColumn("corrupt_record", when(state != "ok", line))
        .drop("line", "is_plain", "pieces")
    )


def _parse_fully(
    lines: DataFrame, text: Column, field_types: Mapping[str, str]
) -> DataFrame:
    """Parse ``text`` with the full JSON parser, adding the typed fields and parse status."""
    values = col("json_values")
    is_record = values.isNotNull()
    is_malformed = ~is_record & text.rlike(r"[^ \t]")
    type_mismatches = [
        isnull(quoted(n)) & (schema_of_variant(values[n]) != "VOID")
        for n in field_types
    ]
    state = (
        when(is_malformed, "broken")
        .when(~is_record, "blank")
        .when(reduce(or_, type_mismatches, lit(False)), "mistyped")
        .otherwise("ok")
    )
    status_cols = {
        "is_record": is_record,
        "is_broken": is_malformed,
        "line_state": state,
    }
    return (
        with_json_object(lines, "json_values", text)
        .withColumns(
            {
                name: json_value_as(values[name], dtype)
                for name, dtype in field_types.items()
            }
        )
        .withColumns({**status_cols, "shape": json_shape(values)})
        .drop("json_values")
    )


def parse_records(lines: DataFrame, schema: ExpectedSchema = LOG_SCHEMA) -> DataFrame:
    """Apply :func:`parse_lines` and drop malformed and blank lines."""
    return parse_lines(lines, schema).filter("is_record")
