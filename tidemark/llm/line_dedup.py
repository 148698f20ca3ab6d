"""Remove boilerplate lines shared across many sites, such as menus, notices and footers.

Raw line frequency is a poor signal because one site may repeat a line on every page, so distinct
sites are counted instead. A fixed-size HyperLogLog sketch estimates that count per line hash.
Sketches merge during aggregation, so even a line on every page produces only one row per task.
Exact distinct counts are computed only for lines whose estimate is too close to the threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tidemark.llm.corpus import bind, document_key, row_struct, text_or_empty
from tidemark.operators.joins import lookup_join
from tidemark.scratch import checkpoint_to_scratch

MIN_SITES = 5
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6
_WHITESPACE_CHARS = " \t\r\f\v"


def _explode_line_hashes(docs: DataFrame, site_col: str) -> DataFrame:
    keyed_docs = docs.select(
        document_key().alias("key"),
        xxhash64(site_col).alias("site"),
        text_or_empty().alias("text"),
    )
    lines = keyed_docs.select(
        "key", "site", posexplode(split("text", "\n")).alias("number", "line")
    )
    trimmed_line = btrim("line", lit(_WHITESPACE_CHARS))
    hashed_lines = lines.filter(trimmed_line != "").withColumn(
        "line_hash", xxhash64(trimmed_line)
    )
    return hashed_lines.drop("line")


def find_boilerplate_hashes(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line_hash`` that has at least ``min_sites`` distinct ``site`` values."""
    margin = max(1, _STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2) * min_sites)
    site_count = col("sites")
    estimates = checkpoint_to_scratch(
        occurrences.groupBy("line_hash")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"))
        .filter(site_count >= min_sites - margin)
    )
    high_confidence = estimates.filter(site_count > min_sites + margin)
    borderline = estimates.filter(site_count <= min_sites + margin).select("line_hash")
    confirmed = (
        lookup_join(
            occurrences.select("line_hash", "site"),
            borderline,
            ["line_hash"],
            "left_semi",
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"))
        .filter(site_count >= min_sites)
    )
    return checkpoint_to_scratch(
        high_confidence.unionByName(confirmed).select("line_hash")
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines from ``text`` that occur for at least ``min_sites`` values of ``site_col``.

    All rows and columns are preserved. ``removed_lines`` is added or overwritten with the
    zero-based indices of the removed lines. Lines are matched exactly after trimming whitespace,
    and blank lines are always kept. Text with no boilerplate, including null, is unchanged; text
    that is all boilerplate becomes empty. A null site counts as one site. Duplicate rows and rows
    with a null id are processed normally, and empty input returns an empty DataFrame.
    """
    occurrences = checkpoint_to_scratch(_explode_line_hashes(docs, site_col))
    boilerplate = find_boilerplate_hashes(occurrences, min_sites, sketch_bits)
    lines_to_remove = (
        lookup_join(occurrences.drop("site"), boilerplate, ["line_hash"], "left_semi")
        .groupBy("key")
        .agg(sort_array(collect_set("number")).alias("numbers"))
    )

    def concat_retained_lines(lines):
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "numbers")
        return concat_ws("\n", transform(retained_indices, lambda i: lines[i]))

    cleaned_text = bind(split("row.text", "\n"), concat_retained_lines)
    text = when(isnull("numbers"), col("row.text")).otherwise(cleaned_text)
    return (
        docs.drop("removed_lines")
        .select(row_struct(), document_key().alias("key"))
        .join(lines_to_remove.hint("shuffle_merge"), "key", "left")
        .withColumn("row", col("row").withField("text", text))
        .select("row.*", coalesce("numbers", array()).alias("removed_lines"))
    )
