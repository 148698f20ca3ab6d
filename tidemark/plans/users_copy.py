"""A versioned replica of the users table, kept in sync from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemark.operators.change_feed import apply_changes, to_initial_snapshot
from tidemark.sinks.snapshots import SnapshotTable


def init_replica(replica: SnapshotTable, users: DataFrame) -> int:
    """Commit the users table as the initial snapshot and return its version number."""
    return replica.commit(to_initial_snapshot(users))


def merge_changes(replica: SnapshotTable, changes: DataFrame) -> int:
    """Merge any batch of new or replayed changes and return the new version number."""
    return replica.commit(apply_changes(replica.read(), changes))


def read_users(replica: SnapshotTable, version: int | None = None) -> DataFrame:
    """Read the non-deleted users as of ``version``, which defaults to the latest."""
    return replica.read(version).filter(~col("is_deleted")).drop("is_deleted")
