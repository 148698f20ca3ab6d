"""A fast path for parsing the most common form of JSON log line.

A *simple* line has exactly the expected fields, order and types, and no escape sequences. A single
regex verifies this. Splitting such a line on double quotes puts every value at a known index.
"""

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import substring_index

# A JSON string without escapes, and a JSON integer that is guaranteed to fit in 64 bits.
_VALUE_PATTERNS = {
    "string": r'"[ !#-\[\]-\x{D7FF}]*"',
    "bigint": "-?(?:0|[1-9][0-9]{0,17})",
}


def is_simple_json(line: Column, field_types: Mapping[str, str]) -> Column:
    """Return whether a line is simple JSON with the expected ``string`` and ``bigint`` fields."""
    field_patterns = [
        f"{re.escape(json.dumps(name))}: ?{_VALUE_PATTERNS[field_type]}"
        for name, field_type in field_types.items()
    ]
    return line.rlike(r"\A\{" + ", ?".join(field_patterns) + r"\}\z")


def extract_simple_json_values(
    tokens: Column, field_types: Mapping[str, str]
) -> dict[str, Column]:
    """Extract every field value from a simple JSON line that has been split on double quotes."""
    values, quote_count = {}, 0
    for position, (name, field_type) in enumerate(field_types.items(), start=1):
        quote_count += json.dumps(name).count('"')
        if field_type == "string":
            values[name] = tokens[quote_count + 1]
            quote_count += 2
        else:
            delimiter = "}" if position == len(field_types) else ","
            digits = substring_index(
                substring_index(tokens[quote_count], ":", -1), delimiter, 1
            )
            values[name] = digits.cast("bigint")
    return values
