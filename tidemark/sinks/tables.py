"""Helpers for writing tables and overwriting partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from tidemark.functions.general import row_salt
from tidemark.sources.tables import read_stored

WRITERS_SETTING = "spark.tidemark.writersPerFolder"


def save_table(
    df: DataFrame, path: str, table_format: str = "parquet", mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` in any format Spark supports and return the saved table."""
    df.write.save(path, format=table_format, mode=mode)
    return read_stored(df.sparkSession, path, df.schema, table_format)


def replace_partitions(
    df: DataFrame, path: str, *partition_by: str, table_format: str = "parquet"
) -> None:
    """Overwrite the partitions present in ``df``, creating the table if needed.

    Other partitions are left unchanged. Spark commits the new files only after all tasks have
    finished, so a write that fails in a task leaves the table intact.
    """
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.save(path, format=table_format, mode="overwrite")


def append_batch(
    df: DataFrame, path: str, batch_id: str | int, table_format: str = "parquet"
) -> None:
    """Append a batch to a table. Writing the same ``batch_id`` again overwrites that batch."""
    batch_df = df.withColumn("batch_id", lit(batch_id))
    replace_partitions(batch_df, path, "batch_id", table_format=table_format)


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition before a partitioned write so that not every task writes to every partition.

    Salting spreads each partition over a few tasks, and Spark splits very large ones further.
    """
    num_writers = int(df.sparkSession.conf.get(WRITERS_SETTING, "8"))
    salted_df = df.withColumn("salt", pmod(row_salt(df), num_writers))
    return salted_df.hint("rebalance", partition_col, "salt").drop("salt")
