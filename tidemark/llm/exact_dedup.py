"""Skew-resistant exact deduplication of documents by text.

Grouping by digest would send every duplicate of a frequent text to one task. Instead, a Misra-Gries
sketch finds candidate heavy hitters, and an exact count verifies them and selects the row to keep
for each. This small result is broadcast so that their duplicates are resolved map-side. Only the
remaining rows are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    equal_null,
    explode,
    isnotnull,
    isnull,
    max_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    xxhash64,
)

from tidemark.llm.corpus import row_struct, text_or_empty
from tidemark.scratch import checkpoint_to_scratch

# Maximum number of counters supported by Spark's frequent-items sketch.
MAX_HEAVY_HITTERS = 10_000
# A single task merges the sketches, so cap their number regardless of corpus size.
_MAX_SUMMARIES = 1_000


def _text_digest() -> Column:
    return sha2(text_or_empty(), 256).alias("text_sha256")


def _duplicate_rank() -> Column:
    digest_window = Window.partitionBy("text_sha256")
    return row_number().over(digest_window.orderBy(desc_nulls_last("doc_id")))


def materialize_digests(docs: DataFrame) -> DataFrame:
    """Checkpoint each row's ``doc_id`` and ``text_sha256`` with a unique ``row_no``."""
    row_no = monotonically_increasing_id().alias("row_no")
    return checkpoint_to_scratch(docs.select("doc_id", _text_digest(), row_no))


def find_heavy_hitters(
    digests: DataFrame, counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return ``text_sha256``, ``keep_id``, ``group_size`` and ``keep_row`` for frequent texts.

    The result has at most ``counters`` rows. It includes every duplicated text that accounts for
    more than ``1 / counters`` of the rows from :func:`materialize_digests`.
    """
    digest_hash = xxhash64("text_sha256")
    hashes = digests.select(digest_hash.alias("item")).coalesce(_MAX_SUMMARIES)
    # Spark's frequent-items aggregate implements the mergeable Misra-Gries sketch.
    sketch = hashes.freqItems(["item"], 1 / counters)
    candidates = sketch.select(explode("item_freqItems").alias("candidate"))
    keep_row = coalesce(max_by("row_no", "doc_id"), F.max("row_no")).alias("keep_row")
    return checkpoint_to_scratch(
        digests.join(
            broadcast(candidates), digest_hash == col("candidate"), "left_semi"
        )
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"), keep_row)
        .filter(col("group_size") > 1)
    )


def find_exact_duplicates(
    docs: DataFrame, counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Full texts are compared without normalization, treating null as empty. Each duplicate group
    keeps the row with the largest ID, with null IDs ranked last. Exactly one row per group is kept,
    even if that row is itself duplicated. Other columns are ignored. Empty input yields no rows.
    """
    digests = materialize_digests(docs)
    joined_df = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "text_sha256", "left"
    )
    is_heavy_hitter = isnotnull("group_size")
    digest_window = Window.partitionBy("text_sha256")
    heavy_hitter_df = joined_df.filter(is_heavy_hitter).withColumn(
        "kept", col("row_no") == col("keep_row")
    )
    long_tail_df = joined_df.filter(~is_heavy_hitter).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
            "kept": _duplicate_rank() == 1,
        }
    )
    result_df = long_tail_df.unionByName(heavy_hitter_df)
    return result_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    heavy_hitters = broadcast(find_heavy_hitters(materialize_digests(docs), counters))
    joined_df = docs.select(row_struct(), "doc_id", _text_digest()).join(
        heavy_hitters, "text_sha256", "left"
    )
    candidates = joined_df.filter(
        isnull("group_size") | equal_null("doc_id", "keep_id")
    )
    # Spark also applies this limit before the shuffle, so each task emits a duplicated row once.
    return (
        candidates.withColumn("place", _duplicate_rank())
        .filter("place = 1")
        .select("row.*")
    )
