"""Skew-resistant exact running totals and percentiles.

The input is a table of counts per group and integer value, with no null keys or values. A window
partitioned only by group would sort the whole group in one task. Instead, values are bucketed into
blocks by their square root: one window runs over the block totals and another within each block.
For values up to ``M``, a window partition holds at most about ``2 * sqrt(M)`` distinct values.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, signum, sqrt, when


def running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    measures: Sequence[str],
    block_filter: Column | None = None,
) -> DataFrame:
    """Compute cumulative sums of ``measures`` within each group, ordered by ``value_col``.

    Adds ``<measure>_through``, the cumulative sum up to and including this row's value, and
    ``<measure>_total``, the group total. ``block_filter`` is an optional predicate that prunes
    blocks. It can reference these two columns, evaluated at the end of the block, and
    ``<measure>_below``, the cumulative sum before the block.
    """
    block_id = floor(signum(value_col) * sqrt(F.abs(col(value_col).cast("double"))))
    bucketed = counts.withColumn("block", coalesce(block_id, lit(0)))

    group_window = Window.partitionBy(*keys).orderBy("block")
    frames = {
        "below": group_window.rowsBetween(Window.unboundedPreceding, -1),
        "through": group_window.rowsBetween(Window.unboundedPreceding, 0),
        "total": group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = {
        f"{name}_{suffix}": F.sum(name).over(frames[suffix])
        for name in measures
        for suffix in frames
    }
    block_totals = (
        bucketed.groupBy(*keys, "block")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns(sums)
        .fillna(0, [f"{name}_below" for name in measures])
        .drop(*measures)
    )
    if block_filter is not None:
        block_totals = block_totals.filter(block_filter)

    block_window = Window.partitionBy(*keys, "block").orderBy(value_col)
    cumulative_sums = {
        f"{name}_through": col(f"{name}_below") + F.sum(name).over(block_window)
        for name in measures
    }
    # The window needs the rows sorted by these keys anyway, so a broadcast join would save nothing.
    joined = bucketed.join(block_totals.hint("shuffle_merge"), [*keys, "block"])
    return joined.withColumns(cumulative_sums).drop(
        "block", *[f"{name}_below" for name in measures]
    )


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``total_logs`` per value into one row per group, with a column per percentile.

    For n values, the p-th percentile is the k-th smallest, where k = ceil(n * p / 100) (nearest
    rank); 0 and 100 give the minimum and maximum. The output also includes the group totals of
    ``total_logs`` and each column in ``sum_cols``. Only blocks containing a percentile are sorted.
    """

    def reaches_rank(count_col: str, p: int) -> Column:
        return (col(count_col) > 0) & (
            col(count_col) * 100 >= col("total_logs_total") * p
        )

    rank_reached = {
        name: reaches_rank("total_logs_through", p) for name, p in percentiles.items()
    }
    rank_in_block = [
        rank_reached[name] & ~reaches_rank("total_logs_below", p)
        for name, p in percentiles.items()
    ]
    measures = ["total_logs", *sum_cols]
    return (
        running_totals(counts, keys, value_col, measures, reduce(or_, rank_in_block))
        .groupBy(*keys)
        .agg(
            *[F.max(f"{name}_total").alias(name) for name in measures],
            *[
                F.min(when(cond, col(value_col))).alias(name)
                for name, cond in rank_reached.items()
            ],
        )
    )
