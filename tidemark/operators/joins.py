"""Joins between a large table and a lookup table that may be too large to broadcast."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tidemark.functions.general import row_salt
from tidemark.operators.skew import has_hot_key
from tidemark.session import shuffle_tasks

_BYTES_PER_VALUE = 8
_SIZE_UNITS = "bkmgtp"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(rf"(-?\d+)([{_SIZE_UNITS}]?)", setting).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a flat-schema DataFrame's measured size is within the broadcast threshold.

    Spark's own estimate is based on compressed file sizes and can be far too low.
    """
    var_length_cols = [
        name for name, column_type in df.dtypes if column_type in ("string", "binary")
    ]
    row_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in var_length_cols),
        lit(_BYTES_PER_VALUE * (len(df.columns) + 1)).cast("bigint"),
    )
    threshold = _get_broadcast_threshold(df.sparkSession)
    return threshold > 0 and (df.select(F.sum(row_bytes)).first()[0] or 0) <= threshold


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys``; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    The lookup table is broadcast if its measured size is small enough. Otherwise both sides are
    shuffled and hot keys are salted to avoid skew: their fact rows are spread across all tasks,
    and their lookup rows are replicated for every salt value.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)

    num_tasks = shuffle_tasks(facts.sparkSession)
    is_hot = has_hot_key(facts, keys)
    salt = when(is_hot, pmod(row_salt(facts), num_tasks).cast("int")).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_tasks - 1).otherwise(0)))
    salted_lookup = lookup.withColumn("salt", all_salts).hint("shuffle_merge")
    return (
        facts.withColumn("salt", salt)
        .join(salted_lookup, [*keys, "salt"], how)
        .drop("salt")
    )


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to a superset of the rows with a null-safe match in ``lookup`` on all keys.

    This reduces the data before a shuffle using a semi join on key hashes. If the hashes of
    ``lookup`` are too large to broadcast, ``df`` is returned unfiltered.
    """
    key_hash = xxhash64(*keys).alias("key_hash")
    hashes = lookup.select(key_hash)
    if not fits_broadcast(hashes):
        return df
    matched = df.select("*", key_hash).join(broadcast(hashes), "key_hash", "left_semi")
    return matched.select(*df.columns)
