"""Pre-aggregated batch or daily summaries, used to compute totals without rescanning the logs."""

from pyspark.sql import DataFrame

from tidemark.session import SKETCH_SETTINGS, settings_applied
from tidemark.sinks.tables import replace_partitions
from tidemark.sources.tables import read_stored


def store_summaries(summaries: DataFrame, path: str, period_column: str) -> DataFrame:
    """Write summaries of complete periods and return the full table, including earlier periods.

    ``period_column`` identifies the batch or day. Writing a period again overwrites its partition.
    """
    with settings_applied(summaries.sparkSession, SKETCH_SETTINGS):
        replace_partitions(
            summaries.hint("rebalance", period_column), path, period_column
        )
    return read_stored(summaries.sparkSession, path, summaries.schema)
