"""General-purpose column expressions that are not specific to logs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters and projections reuse its result.

    The optimizer inlines a plain projection into every filter above it, which repeats an expensive
    parse. A generator acts as an optimization barrier, and a one-element ``explode`` preserves
    every row.
    """
    return explode(array(value))


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains a dot or a backtick."""
    return col("`{}`".format(name.replace("`", "``")))


def row_salt(df: DataFrame) -> Column:
    """Return a salt that distributes the rows of a skewed key and is stable across task retries.

    Hashes the row's content together with its partition ID, so identical rows are distributed too.
    """
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(spark_partition_id(), *map(quoted, hashable_columns))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )


def bucket_index(value: Column, bounds: Sequence) -> Column:
    """Count the ascending ``bounds`` that are less than ``value``, using binary search."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        middle = (low + high) // 2
        upper_half = search(middle + 1, high)
        return when(value > bounds[middle], upper_half).otherwise(search(low, middle))

    return search(0, len(bounds))


def nulls_last_sort_fields(*names: str) -> list[Column]:
    """Return struct fields that sort the named columns in ascending order with nulls last."""
    return [
        field
        for name in names
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    ]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return greatest(least(value, lit(high)), lit(low))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts without overflow or rounding."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
