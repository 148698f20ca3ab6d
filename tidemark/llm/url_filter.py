"""Allow or block pages by URL, using explicit rules first and a trained model as the fallback.

The model is a logistic regression on hashed character n-grams of host and path. Classification
takes a single pass over the ``url`` column, without a shuffle.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from tidemark.llm.batches import apply_row_udf
from tidemark.llm.linear import (
    LinearModel,
    SparseVector,
    fit,
    hash_features,
    sample_training_rows,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)
_HASH_BITS = 15


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _hash_ngrams(url_part: str) -> np.ndarray:
    padded = f"^{url_part}$"
    ngrams = (
        padded[i : i + n] for n in _NGRAM_SIZES for i in range(len(padded) - n + 1)
    )
    return np.fromiter(map(crc32, map(str.encode, ngrams)), np.uint32)


def _extract_features(host: str, path: str) -> SparseVector:
    return hash_features([_hash_ngrams(host), _hash_ngrams(path)], _HASH_BITS)


def _model_inputs() -> list[Column]:
    url = make_valid_utf8("url")
    return [url_host(url), url_path(url)]


def train_url_model(
    labelled_urls: DataFrame, max_examples: int = 10_000
) -> LinearModel:
    """Train a model of block probability from the ``url`` and boolean ``blocked`` columns.

    At most ``max_examples`` distinct rows are used, sampled by hash. Rows with a null are dropped.
    A model trained on empty input blocks nothing.
    """
    examples = labelled_urls.select("url", "blocked").dropna()
    distinct_count = examples.select(xxhash64("url", "blocked")).distinct().count()
    sample = sample_training_rows(examples, distinct_count, max_examples)
    return fit(
        sample,
        max_examples,
        _extract_features,
        _model_inputs(),
        col("blocked"),
        2 << _HASH_BITS,
    )


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        domain = rule.host.lower()
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            rule.path
        )
        name = lit(domain + rule.path)
        verdict = lit(rule.verdict)
        return when(is_match, struct(name.alias("name"), verdict.alias("verdict")))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), no_match)


def classify_urls(
    pages: DataFrame,
    model: LinearModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` to each row.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches,
    ``rule`` is null and the page is blocked when its score exceeds ``threshold``. A null URL, or
    one without ``://``, has an empty host and path and is scored like any other. URLs are not
    truncated, duplicate rows are preserved, empty input gives empty output, and existing columns
    with these names are overwritten.
    """
    host, path = col("host"), col("path")
    score = apply_row_udf(
        lambda *parts: model.probability(_extract_features(*parts)),
        "double",
        *_model_inputs(),
    )
    rule = _longest_matching_rule(host, path, rules)
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return pages.withColumns(
        {
            "host": url_host(col("url")),
            "path": url_path(col("url")),
            "block_score": score,
        }
    ).withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], model_verdict)}
    )
