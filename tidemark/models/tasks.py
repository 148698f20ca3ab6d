"""Apply a Python function to each group of an aggregated DataFrame."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def apply_per_group(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Group by the first column and call ``func`` once per group. Groups must be of bounded size.

    ``func`` receives one tuple of values per remaining column, sorted by the second column, and
    yields rows matching ``schema``. The grouping key is prepended to each output row. Unlike
    ``applyInPandas``, this sends many groups per batch, which matters for thousands of small groups.
    """
    # Pickle the function's module by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    group_key, sort_key, *_ = df.columns
    output_schema = StructType([df.schema[group_key], *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = (
            dict(zip(arrow_schema.names, (key_value, *result)))
            for key_value, group in groupby(rows, itemgetter(0))
            for result in func(*zip(*(row[1:] for row in group)))
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        df.repartition(group_key)
        .sortWithinPartitions(group_key, sort_key)
        .mapInArrow(process_partition, output_schema)
    )
