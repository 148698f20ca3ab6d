"""Column-level data profiling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from tidemark.functions.general import quoted
from tidemark.scratch import checkpoint_to_scratch
from tidemark.session import settings_applied, shuffle_tasks
from tidemark.sources.tables import literal_table

VALUES_PER_TASK_SETTING = "spark.tidemark.valuesPerTask"


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column, under the same column names."""
    return df.select(
        *[count_if(quoted(name).isNull()).alias(name) for name in df.columns]
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's null, empty and distinct values, and find its most frequent value.

    Values are compared as strings, with ties broken by ascending code point order. All columns
    share one scan of their values and one aggregation by value. The profile is computed eagerly.
    """
    value, row_count = col("value"), col("rows")
    # Zero-count placeholders ensure every column gets a profile even if the input is empty.
    placeholders = literal_table(
        df.sparkSession,
        [{"column_name": name, "rows": 0} for name in columns],
        "column_name string, value string, rows bigint",
    )
    profile = (
        _value_counts(df, columns)
        .unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(when(value == "", row_count).otherwise(0)).alias("empty_count"),
            count(value).alias("distinct_values"),
            _most_frequent()["value"].alias("top_value"),
            coalesce(-_most_frequent()["negated_rows"], lit(0)).alias("top_count"),
        )
    )
    return _compute_in_bounded_tasks(profile, df, columns)


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from a more frequent one only in case or surrounding whitespace.

    Metrics compare strings exactly, so each variant splits a group or fails the log level check.
    The result is computed eagerly.
    """
    value, row_count = col("value"), col("rows")
    group_keys = ["column_name", "folded"]
    counts = (
        _value_counts(df, columns)
        .filter(value.isNotNull())
        .withColumn("folded", coalesce(lower(btrim(value, lit(" \t\r\n"))), lit("")))
    )
    canonical_values = counts.groupBy(*group_keys).agg(_most_frequent().alias("usual"))
    variants = (
        counts.join(canonical_values, group_keys)
        .filter(value != col("usual.value"))
        .select(
            "column_name",
            value.alias("variant"),
            row_count.alias("variant_logs"),
            col("usual.value").alias("usual_value"),
            (-col("usual.negated_rows")).alias("usual_logs"),
        )
    )
    return _compute_in_bounded_tasks(variants, df, columns)


def _compute_in_bounded_tasks(
    result: DataFrame, source: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Materialize a value-count query with parallelism scaled to the size of ``source``.

    Each task holds its distinct values in memory, where IDs take many times their compressed size.
    Spark sizes partitions by compressed bytes, so the task count is derived from the row count
    instead. The result is checkpointed because a lazy DataFrame would be planned after the
    settings are restored.
    """
    spark = source.sparkSession
    values_per_task = int(spark.conf.get(VALUES_PER_TASK_SETTING, "4000000"))
    num_tasks = math.ceil(source.count() * len(columns) / values_per_task)
    settings = {
        "spark.sql.files.minPartitionNum": max(
            num_tasks, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.shuffle.partitions": max(num_tasks, shuffle_tasks(spark)),
        # Prevent AQE from coalescing the shuffle partitions back into large tasks.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * values_per_task,
    }
    with settings_applied(spark, settings):
        return checkpoint_to_scratch(result)


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.select(*[col(name).cast("string") for name in columns])
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )


def _most_frequent() -> Column:
    """Aggregate value counts to the most frequent non-null value, taking the smallest on a tie."""
    sort_key = struct((-col("rows")).alias("negated_rows"), "value")
    return F.min(when(isnotnull("value"), sort_key))
