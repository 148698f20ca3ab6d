"""Strict, type-preserving parsing of JSON objects.

Spark's JSON reader is too permissive for a quality gate: it coerces ``5`` to ``"5"`` where a string
is expected, and it ignores trailing content after the first object on a line. This module parses an
object into a map from field names to variants, which preserve the original types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring,
    to_json,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tidemark.functions.general import evaluate_once

# Maps each variant type's three-letter prefix to its JSON type name. A number is a bigint if it
# has no decimal point or exponent and fits in 64 bits.
_JSON_TYPE_NAMES = {
    "VOI": "null",
    "STR": "string",
    "BIG": "bigint",
    "DEC": "double",
    "DOU": "double",
    "BOO": "boolean",
    "OBJ": "struct",
    "ARR": "array",
}


def with_json_object(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a map column of the top-level fields in ``text``; null unless it is one JSON object.

    JSON allows duplicate keys, and the last value takes precedence. Spark supports this only
    through a session config, which this function enables. Spark's parser also rejects strings over
    20 million characters, numbers over 1,000 digits and nesting near 1,000 levels; such input
    yields null.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Append the text's hash as a sentinel: it is the second element only if the text is one value.
    sentinel = xxhash64(text)
    parsed_array = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_single_value = try_variant_get(name, "$[1]", "bigint") == sentinel
    fields = when(is_single_value, try_variant_get(name, "$[0]", "map<string,variant>"))
    return df.withColumn(name, evaluate_once(parsed_array)).withColumn(
        name, evaluate_once(fields)
    )


def json_type(value: Column) -> Column:
    """Return a value's type name: null, string, bigint, double, boolean, struct or array."""
    type_names = map_from_arrays(
        lit(list(_JSON_TYPE_NAMES)), lit(list(_JSON_TYPE_NAMES.values()))
    )
    return type_names[substring(schema_of_variant(value), 1, 3)]


def json_value_as(value: Column, data_type: str) -> Column:
    """Extract a variant as a ``string`` or ``bigint``, returning null on a type mismatch."""
    if data_type not in ("string", "bigint"):
        raise ValueError(f"cannot read a JSON value as {data_type}")
    return when(
        schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
    )


def json_shape(fields: Column) -> Column:
    """Serialize an object to JSON with each value replaced by its type name."""
    return to_json(transform_values(fields, lambda _, value: json_type(value)))


def parse_json_shape(shape: Column | str) -> Column:
    """Parse the output of :func:`json_shape` into a map from field names to type names."""
    return from_json(shape, "map<string,string>")
