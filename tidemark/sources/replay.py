"""Replay stored logs into a landing directory so that file-based jobs can reprocess them.

Rows and lines are delivered unchanged, exactly once. The landing directory duplicates the logs, so
it is deleted when the replay ends. The ``replay_*`` functions deliver data in batches (``waves``)
and yield the directory after each batch.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from tidemark import storage
from tidemark.functions.times import epoch_seconds
from tidemark.scratch import temporary_folder
from tidemark.session import settings_applied
from tidemark.sinks.tables import repartition_for_write
from tidemark.sources.json_lines import parts_partition_column, store_long_names


@contextmanager
def landed_lines(lines: DataFrame) -> Iterator[str]:
    """Write the ``line`` column to a temporary directory of JSON Lines files and yield its path."""
    with temporary_folder(lines.sparkSession, "landing") as temp_dir:
        lines.select(_staged_line()).write.text(f"{temp_dir}/lines")
        yield f"{temp_dir}/lines"


def replay_lines(lines: DataFrame, waves: int = 2) -> Iterator[str]:
    """Replay ``(file_name, line)`` rows, combined into large files."""
    writer = lines.select(_assign_file_batch(waves), _staged_line()).write.partitionBy(
        "wave"
    )
    return _publish_batches(lines.sparkSession, writer.text, waves)


def replay_files(lines: DataFrame, waves: int = 2) -> Iterator[str]:
    """Replay ``(file_name, line)`` rows as one logical file per ``file_name``.

    Each is a directory of part files, so a very large file can still be written in parallel.
    """
    writer = _to_file_partitions(lines, _assign_file_batch(waves)).write.partitionBy(
        "wave", "file"
    )
    for batch_index, landing_dir in enumerate(
        _publish_batches(lines.sparkSession, writer.text, waves)
    ):
        if not batch_index:
            store_long_names(lines, landing_dir)
        yield landing_dir


def replay_growing_files(*batches: DataFrame) -> Iterator[str]:
    """Replay batches of ``(file_name, line)`` rows in order, appending to existing files."""
    spark = batches[0].sparkSession
    with temporary_folder(spark, "replay") as landing_dir, _limit_listing_parallelism(
        spark
    ):
        store_long_names(
            reduce(lambda acc, df: acc.unionByName(df), batches), landing_dir
        )
        for lines in batches:
            _to_file_partitions(lines).write.partitionBy("file").mode("append").text(
                landing_dir
            )
            yield landing_dir


def replay_rows(logs: DataFrame, waves: int = 2) -> Iterator[str]:
    """Replay log rows as Parquet files, in batches ordered by ``received_at``."""
    bounds = (epoch_seconds(agg_fn("received_at")) for agg_fn in (F.min, F.max))
    start, end = (seconds or 0 for seconds in logs.select(*bounds).first())
    batch_index = floor(
        (epoch_seconds(col("received_at")) - start) * waves / (end - start + 1)
    )
    writer = logs.withColumn("wave", coalesce(batch_index, lit(0))).write.partitionBy(
        "wave"
    )
    return _publish_batches(logs.sparkSession, writer.parquet, waves)


def _staged_line() -> Column:
    """Prepend a newline to a leading byte-order mark, which Spark strips at the start of a file."""
    line = col("line")
    padded_line = when(line.startswith("\ufeff"), concat(lit("\n"), line))
    return padded_line.otherwise(line).alias("line")


def _to_file_partitions(lines: DataFrame, *partition_cols: Column) -> DataFrame:
    df = repartition_for_write(lines.select("file_name", "line"), "file_name")
    return df.select(
        *partition_cols, parts_partition_column(col("file_name")), _staged_line()
    )


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap listing tasks, as Spark defaults to one per directory and each file may have its own."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return settings_applied(spark, {conf_key: spark.sparkContext.defaultParallelism})


def _assign_file_batch(waves: int) -> Column:
    return pmod(xxhash64("file_name"), lit(waves)).alias("wave")


def _publish_batches(
    spark: SparkSession, write: Callable[[str], None], waves: int
) -> Iterator[str]:
    """Stage all batches in one write, then move them into the landing directory one at a time."""
    with temporary_folder(spark, "replay") as temp_dir, _limit_listing_parallelism(
        spark
    ):
        landing_dir = f"{temp_dir}/landing"
        storage.make_folder(spark, landing_dir)
        write(f"{temp_dir}/waves")
        for batch_index in range(waves):
            staging_dir = f"{temp_dir}/waves/wave={batch_index}"
            if storage.exists(spark, staging_dir):
                storage.move(spark, staging_dir, f"{landing_dir}/wave-{batch_index}")
            yield landing_dir
