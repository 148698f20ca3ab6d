"""Quarantine invalid rows instead of failing the whole batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import size, when

from tidemark.operators.quality import DEFAULT_GATE, QualityGate, with_failure_reasons
from tidemark.session import settings_applied
from tidemark.sources.tables import read_stored

# A task sorts its rows by partition value unless the writer limit exceeds the number of values.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 3}


def separate_bad_rows(
    logs: DataFrame, path: str, gate: QualityGate = DEFAULT_GATE
) -> tuple[DataFrame, DataFrame]:
    """Write and return the clean rows, and the quarantined rows with their failure ``reasons``.

    The tables are ``<path>/verdict=clean`` and ``<path>/verdict=quarantine``. A single write
    produces both, so the logs are read once and every row ends up in exactly one of them. Each task
    streams its rows to one open file per table, so its memory use is independent of the row count.
    """
    checked = with_failure_reasons(logs, gate)
    verdict = when(size("reasons") == 0, "clean").otherwise("quarantine")
    writer = checked.withColumn("verdict", verdict).write.option(
        "partitionOverwriteMode", "static"
    )
    with settings_applied(logs.sparkSession, _UNSORTED_WRITE_SETTINGS):
        writer.parquet(path, mode="overwrite", partitionBy="verdict")
    return (
        read_stored(logs.sparkSession, f"{path}/verdict=clean", logs.schema),
        read_stored(logs.sparkSession, f"{path}/verdict=quarantine", checked.schema),
    )
