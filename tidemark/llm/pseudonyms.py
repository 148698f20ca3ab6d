"""Pseudonymise PII while preserving its format and referential integrity.

Email, IP and MAC addresses, phone, card, bank account and social security numbers, dates and
credentials are validated, then replaced using a keyed, format-preserving permutation. The mapping
is one-to-one and consistent across documents, and needs no lookup table or shuffle. Anyone with the
secret key can reverse it, so the output is pseudonymous, not anonymous. Names and postal addresses
are not detected.
"""

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, make_valid_utf8, when

from tidemark.llm.batches import apply_row_udf
from tidemark.llm.corpus import row_struct
from tidemark.llm.feistel import Permutation
from tidemark.llm.personal_formats import PII_PREFILTER_PATTERN, FORMATS

_RESULT_SCHEMA = (
    "struct<text: string, spans: array<struct<start: int, end: int, kind: string>>>"
)
_CANDIDATE_LINE_PATTERN = re.compile(rf"(?m)^[^\n]*?(?:{PII_PREFILTER_PATTERN})[^\n]*")


def _find_replacements(
    line: str, permute: Permutation
) -> Iterator[tuple[int, int, str, str]]:
    replaced_mask = bytearray(len(line))
    for kind, pattern, make_pseudonym in FORMATS:
        pos = 0
        while match := pattern.search(line, pos):
            start = match.start("value")
            pseudonym = make_pseudonym(match, permute)
            if pseudonym and not any(replaced_mask[start : start + len(pseudonym)]):
                pos = start + len(pseudonym)
                replaced_mask[start:pos] = b"\1" * len(pseudonym)
                yield start, pos, kind, pseudonym
            else:
                # A valid value may start inside a rejected match.
                pos = match.start() + 1


def _replace_pii(text: str, permute: Permutation) -> tuple[str | None, list]:
    parts, spans, cursor = [], [], 0
    for line in _CANDIDATE_LINE_PATTERN.finditer(text):
        for start, end, kind, pseudonym in sorted(_find_replacements(line[0], permute)):
            parts += text[cursor : line.start() + start], pseudonym
            cursor = line.start() + end
            spans.append((line.start() + start, cursor, kind))
    return "".join([*parts, text[cursor:]]) if spans else None, spans


def _permute_values(docs: DataFrame, permute: Permutation) -> DataFrame:
    if not permute.key:
        raise ValueError("the key must not be empty")
    # Only send texts that may contain PII to Python, and only send modified texts back.
    candidate = when(
        col("text").rlike(PII_PREFILTER_PATTERN), make_valid_utf8("text")
    ).otherwise("")
    result = apply_row_udf(
        partial(_replace_pii, permute=permute), _RESULT_SCHEMA, candidate
    )
    return (
        docs.drop("replaced")
        .select(row_struct(), result.alias("result"))
        .withColumn(
            "row", col("row").withField("text", coalesce("result.text", "row.text"))
        )
        .select("row.*", col("result.spans").alias("replaced"))
    )


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII throughout ``text`` with pseudonyms, preserving all rows and other columns.

    Adds or overwrites ``replaced``, which lists each value's ``kind`` and its ``[start, end)`` code
    point range. The ranges are the same in the input and output. Values that fail validation, such
    as a card number with a bad check digit or 30 February, are unchanged, as are null and empty
    texts. Duplicate rows produce identical output, ids are not used, and empty input gives empty
    output.
    """
    return _permute_values(docs, Permutation(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same key.

    PII detection runs again. A card or account number adjacent to other digit groups is not
    restored if its pseudonym happens to pass validation when combined with those digits.
    """
    return _permute_values(docs, Permutation(key, backwards=True))
