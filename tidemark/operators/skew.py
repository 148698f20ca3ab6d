"""Data skew detection: frequent values and hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from tidemark.session import shuffle_tasks

# Maximum number of hot keys. Any other key accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1_000
# A large table can have a million input splits, each with its own sketch. They are first merged
# into this many salt buckets so that no single task has to merge them all.
_NUM_SALT_BUCKETS = 1_000
_COUNTERS_PER_VALUE = 20


def frequent_values(df: DataFrame, key: str, value_col: str, most: int) -> DataFrame:
    """Compute ``total_rows`` and ``frequent``, the top ``most`` (value, count) pairs, per ``key``.

    Only frequent-items sketches are shuffled, not per-value counts. The error in each count is
    less than a fifth of ``total_rows / most``.
    """
    num_counters = _COUNTERS_PER_VALUE * most
    sketch = call_function("approx_top_k_accumulate", col(value_col), lit(num_counters))
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {most})"
    )
    return (
        df.withColumn("lane", spark_partition_id() % _NUM_SALT_BUCKETS)
        .groupBy(key, "lane")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy(key)
        .agg(F.sum("rows").alias("total_rows"), top_k.alias("frequent"))
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for keys, including null, with over half the average rows per task.

    Runs one scan of the key columns. The predicate only selects how a row is processed, so
    estimation error in the sketch cannot affect results.
    """
    num_tasks = shuffle_tasks(df.sparkSession)
    key_hash = xxhash64(*keys)
    hashes = df.select(lit("all").alias("scope"), key_hash.alias("key"))
    key_stats = frequent_values(
        hashes, "scope", "key", min(2 * num_tasks, MAX_HOT_KEYS)
    ).first()
    if key_stats is None:
        return lit(False)
    threshold = key_stats.total_rows / num_tasks / 2
    return key_hash.isin(
        [value for value, count in key_stats.frequent if count > threshold]
    )
