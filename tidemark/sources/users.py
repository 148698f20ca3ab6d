"""Data sources for the users table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.database import DatabaseTable, read_database_table


@dataclass(frozen=True)
class UsersSource:
    """A callable that reads the users table and exposes its path and format for the catalog."""

    read: Callable[[], DataFrame]
    path: str = "unknown"
    format: str = "unknown"

    def __call__(self) -> DataFrame:
        return self.read()


def parquet_users(spark: SparkSession, path: str) -> UsersSource:
    """Create a users source backed by a Parquet table."""
    return UsersSource(lambda: spark.read.parquet(path), path, "parquet")


def database_users(spark: SparkSession, table: str = "users") -> UsersSource:
    """Create a JDBC users source for the database configured in the environment."""
    source = DatabaseTable.from_environment(table)
    return UsersSource(
        lambda: read_database_table(spark, source), f"{source.url}#{table}", "jdbc"
    )
