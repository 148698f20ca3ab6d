"""Log table maintenance: small-file compaction and data erasure for deleted accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from tidemark import storage
from tidemark.functions.general import row_salt
from tidemark.functions.times import delivery_date, event_date
from tidemark.operators.change_feed import is_delete
from tidemark.operators.joins import lookup_join
from tidemark.operators.selection import with_event_time
from tidemark.scratch import checkpoint_to_scratch
from tidemark.session import settings_applied
from tidemark.sinks.dated import FILE_BYTES, DatePartitionedTable, DatePartition
from tidemark.sinks.tables import repartition_for_write
from tidemark.sources.tables import literal_table

# Let Spark read per-partition row counts from the Parquet footers. This requires the V2 reader.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def open_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open an existing Parquet table that is in folders by one date column."""
    df = spark.read.parquet(path, mergeSchema=True)
    date_column, dtype = df.dtypes[-1]
    names = [name for name in storage.list_names(spark, path) if name[0] not in "_."]
    if dtype != "date" or not all(name.startswith(f"{date_column}=") for name in names):
        raise ValueError(f"{path} is not in folders by one date column")
    return DatePartitionedTable(
        spark, path, df.drop(date_column).schema.toDDL(), date_column
    )


def store_by_delivery(logs: DataFrame, path: str) -> DatePartitionedTable:
    """Write log rows, with all their columns, to a new table partitioned by delivery date."""
    df = repartition_for_write(logs.select("*", delivery_date()), "delivery_date")
    df.write.parquet(path, partitionBy="delivery_date")
    return DatePartitionedTable(
        logs.sparkSession, path, logs.schema.toDDL(), "delivery_date"
    )


def append_deliveries(logs: DataFrame, path: str) -> DatePartitionedTable:
    """Append log rows to an archive partitioned by event date, with separate files per delivery.

    A backlog is loaded in a single write but produces the same file layout as daily appends.
    """
    spark = logs.sparkSession
    table = DatePartitionedTable(spark, path, logs.schema.toDDL(), "event_date")
    table.finish_rewrite()
    delivery_counts = sorted(logs.groupBy(delivery_date()).count().collect(), key=str)
    task_rows = (
        sum(count for _, count in delivery_counts)
        / spark.sparkContext.defaultParallelism
    )
    assignments, n_writers = [], 0
    for day, count in delivery_counts:
        assignments.append(
            {"day": day, "first": n_writers, "writers": int(count / task_rows) + 1}
        )
        n_writers += assignments[-1]["writers"]
    # There is one entry per date, so the broadcast size does not grow with log volume.
    lookup = broadcast(
        literal_table(spark, assignments, "day date, first int, writers int")
    )
    partition_id = col("first") + pmod("spread", "writers").cast("int")
    (
        with_event_time(logs.withColumn("spread", row_salt(logs)))
        .join(lookup, delivery_date().eqNullSafe(col("day")))
        .repartitionById(max(n_writers, 1), partition_id)
        .select(*logs.columns, event_date())
        .write.parquet(path, mode="append", partitionBy="event_date")
    )
    return table


def compact(table: DatePartitionedTable, file_bytes: int = FILE_BYTES) -> None:
    """Compact each multi-file partition whose average file size is under half of ``file_bytes``.

    Rows are unchanged and other partitions are not read. Compacted data compresses better and can
    produce small files again, so compaction repeats as needed, making a second run a no-op.
    """

    def is_fragmented(partition: DatePartition) -> bool:
        return (
            partition.files > 1 and 2 * partition.bytes < partition.files * file_bytes
        )

    table.finish_rewrite()
    while to_compact := {
        day: part for day, part in table.folders().items() if is_fragmented(part)
    }:
        table.rewrite(to_compact, file_bytes=file_bytes)


def deleted_users(changes: DataFrame) -> DataFrame:
    """Return the ``user_id`` of every account whose latest change is a delete."""
    latest_change = F.max(
        struct("changed_at", "change_id", is_delete().alias("is_delete"))
    )
    users = changes.groupBy("user_id").agg(latest_change.alias("latest"))
    return users.filter("latest.is_delete").select("user_id")


def erase_users(table: DatePartitionedTable, users: DataFrame) -> DataFrame:
    """Hard-delete all rows of the given users, rewriting only the affected partitions.

    Return one report row per date with ``rows_before``, ``erased_rows``, ``erased_users`` and
    ``rows_after`` (recounted from the table). No file under the table path retains a deleted row.
    """
    table.finish_rewrite()
    date_col, users = table.date_column, checkpoint_to_scratch(
        users.select("user_id").distinct()
    )
    is_erased = col("erased").isNotNull()
    before = checkpoint_to_scratch(
        table.read()
        .groupBy(date_col, "user_id")
        .count()
        .join(users.withColumn("erased", lit(True)), "user_id", "left")
        .groupBy(date_col)
        .agg(
            F.sum("count").alias("rows_before"),
            F.sum(when(is_erased, col("count")).otherwise(0)).alias("erased_rows"),
            count_if(is_erased).alias("erased_users"),
        )
    )
    affected = before.filter("erased_rows > 0").select(date_col).collect()
    parts = table.folders()
    table.rewrite(
        {row[date_col]: parts[row[date_col]] for row in affected},
        lambda df: lookup_join(df, users, ["user_id"], "left_anti"),
    )
    with settings_applied(table.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
        after = table.read().groupBy(date_col).agg(F.count("*").alias("rows_after"))
        counts = before.unionByName(after, allowMissingColumns=True)
        totals = [zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:]]
        return checkpoint_to_scratch(counts.groupBy(date_col).agg(*totals))
