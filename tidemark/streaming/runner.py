"""Helpers to start streams and merge their micro-batches into stored aggregates exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.scratch import temporary_table
from tidemark.session import settings_applied, shuffle_tasks
from tidemark.sinks.merged import MergedTable

# Complete-mode streams hold one state row per service, and every state partition writes files in
# every batch. The thousands of shuffle partitions that suit a large batch job would be wasteful.
SMALL_STATE_SETTING = "spark.tidemark.smallStatePartitions"
# Per-user or per-event state outgrows memory. RocksDB keeps it on disk and uploads only changes.
_LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_checkpointed_writer(
    stream_df: DataFrame, output: str, interval: str | None = None
) -> DataStreamWriter:
    """Build a stream writer that resumes from the checkpoint for ``output``.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped; otherwise it
    processes the available data and terminates. The checkpoint is stored in the output directory
    so that the two share a lifecycle.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", f"{output}/_checkpoint")
    return writer.trigger(**trigger)


def for_each_batch(
    stream_df: DataFrame,
    output: str,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query using :func:`build_checkpointed_writer`.

    After a failure, ``batch_handler`` may be called again with the same batch.
    """
    writer = (
        build_checkpointed_writer(stream_df, output, interval)
        .outputMode(mode)
        .foreachBatch(batch_handler)
    )
    spark = stream_df.sparkSession
    small_state_partitions = min(
        shuffle_tasks(spark), int(spark.conf.get(SMALL_STATE_SETTING, "16"))
    )
    config_by_mode = {
        "update": _LARGE_STATE_CONFIG,
        "complete": {"spark.sql.shuffle.partitions": small_state_partitions},
    }
    with settings_applied(spark, config_by_mode.get(mode, {})):
        return writer.start()


def merge_batch(table: MergedTable, aggregates_df: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch's aggregates into a table, unless that batch was the last one merged."""
    if table.progress() != batch_id:
        with temporary_table(aggregates_df) as updates_df:
            table.merge(updates_df, batch_id)
