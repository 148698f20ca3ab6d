"""Normalization of endpoints and log messages."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, translate, trim


def normalize_endpoint(endpoint: Column) -> Column:
    """Drop the query string and replace every all-digit path segment with ``{id}``."""
    path = substring_index(endpoint, "?", 1)
    return regexp_replace(path, "(?<![^/])[0-9]++(?![^/])", "{id}")


def message_signature(message: Column) -> Column:
    """Normalize a message's first line: lowercase ASCII, mask numbers and collapse whitespace.

    The remaining lines are a stack trace, which varies between occurrences of the same error.
    """
    first_line = substring_index(message, "\n", 1)
    lowercased = translate(first_line, string.ascii_uppercase, string.ascii_lowercase)
    return trim(
        regexp_replace(regexp_replace(lowercased, "[0-9]+", "#"), r"[ \t\r]+", " ")
    )
