"""Load and save a job's watermark: the latest event time it has processed.

A state file is a JSON object. If the file or the watermark key is missing, the job starts from the
Unix epoch. A null or empty watermark reprocesses all rows, even those without a valid timestamp.
An unreadable file fails the job, since starting over would double-count every row.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tidemark import storage
from tidemark.functions.json_values import json_value_as, with_json_object
from tidemark.functions.times import EPOCH

WATERMARK_KEY = "last_processed_timestamp"


class DamagedStateError(Exception):
    """Raised when a state file exists but does not contain a JSON object."""


def load_state(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a job's state file, returning an empty dict if it does not exist."""
    try:
        state = storage.read_document(spark, path)
    except FileNotFoundError:
        return {}
    except ValueError:
        state = None
    if not isinstance(state, dict):
        raise DamagedStateError(
            f"{path} does not hold a JSON object; restore it to go on"
        )
    return state


def get_watermark(state: dict[str, Any]) -> str | None:
    """Return the watermark in ``state``: the epoch if missing, or None if it is not a string."""
    watermark = state.get(WATERMARK_KEY, EPOCH)
    return watermark if isinstance(watermark, str) else None


def load_watermark(spark: SparkSession, path: str) -> str | None:
    """Read the watermark from a job's state file."""
    return get_watermark(load_state(spark, path))


def save_mark(
    spark: SparkSession, path: str, mark: str | None, **extra_state: str
) -> None:
    """Overwrite a job's state file with the watermark and any additional entries."""
    storage.write_document(spark, path, {WATERMARK_KEY: mark, **extra_state})


def batch_id_from_watermark(mark: str | None) -> str:
    """Derive a batch ID from the starting watermark, so a retry overwrites the same batch."""
    return f"after-{mark.replace(':', '')}" if mark else "all"


def parse_consumer_watermarks(state_files_df: DataFrame) -> DataFrame:
    """Parse watermarks from ``(consumer, body)`` rows. A malformed body defaults to the epoch."""
    raw_value = col("state")[WATERMARK_KEY]
    watermark = when(raw_value.isNull(), EPOCH).otherwise(
        json_value_as(raw_value, "string")
    )
    states_df = with_json_object(state_files_df, "state", col("body"))
    return states_df.select("consumer", watermark.alias("mark"))
