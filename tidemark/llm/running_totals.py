"""Compute running totals within groups that are too large for a single task.

Rows have an ``amount`` and a non-null ``group``. Each group is ordered by bucket (``lane``), then
by sort key (``draw``). A row's running total is the sum of all preceding buckets plus its running
total within its own bucket, so no task has to sort more than a bucket.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tidemark.llm.corpus import row_struct
from tidemark.scratch import checkpoint_to_scratch


def _exclusive_running_sum(window: WindowSpec) -> Column:
    running_sum = F.sum("amount").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_sum - col("amount")


def sum_by_bucket(df: DataFrame) -> DataFrame:
    """Sum ``amount`` by ``group`` and bucket (``lane``)."""
    return df.groupBy("group", "lane").agg(F.sum("amount").alias("amount"))


def with_prefix_sum(df: DataFrame, bucket_totals: DataFrame) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group.

    ``bucket_totals`` is the output of :func:`sum_by_bucket`; any extra columns in it are also added
    to the result. ``df`` is shuffled once.
    """
    bucket_offset = _exclusive_running_sum(Window.partitionBy("group").orderBy("lane"))
    sum_in_bucket = _exclusive_running_sum(
        Window.partitionBy("group", "lane").orderBy("draw")
    )
    offsets = bucket_totals.withColumn("lane_start", bucket_offset).drop("amount")
    return (
        df.join(offsets.hint("shuffle_merge"), ["group", "lane"])
        .withColumn("before", col("lane_start") + sum_in_bucket)
        .drop("lane", "lane_start")
    )


def with_rank(df: DataFrame, key: Column) -> DataFrame:
    """Add a zero-based ``rank`` ordered by a unique ``key``, using range partitions as buckets."""
    keyed = df.select(row_struct(), key.alias("draw")).repartitionByRange("draw")
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    bucketed = checkpoint_to_scratch(
        keyed.withColumns(
            {"group": lit(0), "lane": spark_partition_id(), "amount": lit(1)}
        )
    )
    return with_prefix_sum(bucketed, sum_by_bucket(bucketed)).selectExpr(
        "row.*", "before AS rank"
    )
