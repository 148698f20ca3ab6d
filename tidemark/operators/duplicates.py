"""Deduplication of redelivered log rows by request id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tidemark.functions.general import nulls_last_sort_fields
from tidemark.operators.skew import has_hot_key
from tidemark.sources.tables import LOG_FIELDS

_CONTENT_COLUMNS = [name for name in LOG_FIELDS if name != "request_id"]
_REQUEST_KEY = ("request_id", "own_group")


def deduplicate_requests(logs: DataFrame) -> DataFrame:
    """Keep the earliest received row per request id, breaking ties by ascending content.

    ``copies`` counts the id's rows and ``variants`` their distinct contents; more than one variant
    means that the id was reused. Rows without an id are not deduplicated.

    Rows are shuffled once, by id. To avoid sending all rows of a hot key to one task, this call
    first scans two columns to detect hot keys. If any are found, their rows are scanned separately.
    """
    has_id = coalesce(col("request_id") != "", lit(False))
    # Rows without an id can only cause skew if they also share an arrival time.
    arrival_time = col("received_at").cast("string")
    keyed = logs.withColumn(
        "flood_key", when(has_id, col("request_id")).otherwise(arrival_time)
    )
    is_hot = has_hot_key(keyed, ["flood_key"])

    # Rows without an id are grouped with exact duplicates in their partition, then exploded back.
    fallback_key = when(
        ~has_id, struct(*_CONTENT_COLUMNS, "received_at", spark_partition_id())
    )
    copy_counts = when(has_id, array("copies")).otherwise(
        array_repeat(lit(1).cast("bigint"), col("copies").cast("int"))
    )
    df = keyed.withColumn("own_group", fallback_key)
    return (
        _deduplicate_by_id(df.filter(~is_hot))
        .unionByName(_deduplicate_by_content_then_id(df.filter(is_hot)))
        .select(
            "request_id",
            *[f"first.{name}" for name in (*_CONTENT_COLUMNS, "received_at")],
            explode(copy_counts).alias("copies"),
            "variants",
        )
    )


def _first_received() -> Column:
    return F.min(
        struct("received_at", *nulls_last_sort_fields(*_CONTENT_COLUMNS))
    ).alias("first")


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate by id, sharing one shuffle and one sort between the window and aggregation."""
    variant_rank = dense_rank().over(
        Window.partitionBy(*_REQUEST_KEY).orderBy(*_CONTENT_COLUMNS)
    )
    return (
        df.withColumn("variant", variant_rank.cast("bigint"))
        .groupBy(*_REQUEST_KEY)
        .agg(
            _first_received(),
            count("*").alias("copies"),
            F.max("variant").alias("variants"),
        )
    )


def _deduplicate_by_content_then_id(df: DataFrame) -> DataFrame:
    """Deduplicate by content and then by id, with map-side aggregation before both shuffles."""
    return (
        df.groupBy(*LOG_FIELDS, "own_group")
        .agg(F.min("received_at").alias("received_at"), count("*").alias("copies"))
        .groupBy(*_REQUEST_KEY)
        .agg(
            _first_received(),
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
        )
    )
