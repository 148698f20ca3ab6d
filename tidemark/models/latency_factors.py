"""Estimate the separate effects of service, plan and hour of day on response time."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    hour,
    inline,
    lit,
    log,
    map_from_arrays,
    struct,
    to_json,
    when,
)

from tidemark.operators.selection import filter_response_range, filter_valid_time
from tidemark.operators.user_plans import count_plan_listings
from tidemark.scratch import checkpoint_to_scratch
from tidemark.sources.tables import literal_table

_FACTORS = ("service", "plan", "hour")
_SCHEMA = "factor string, factor_value string, total_logs bigint, multiplier double"
# Keys of the intercept and label in the normal equations. Factor levels are keyed by JSON arrays.
_BASE, _LABEL = "base", "label"


def fit_latency_multipliers(
    logs: DataFrame, users: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Model response time as a base latency times one multiplier each for service, plan and hour.

    This is a ridge regression on log response time: it minimises the squared residuals plus
    ``penalty`` times the squared effects, with an unpenalised intercept. Rows that share all three
    factor levels are aggregated to their mean and weighted by their count, which gives the same fit.

    The fit is exact at any scale. Each row has exactly one level of the highest-cardinality factor,
    so Spark can eliminate those effects independently. Only the normal equations for the other two
    factors are collected to the driver.
    """
    spark, weight = logs.sparkSession, col("weight")
    cells = checkpoint_to_scratch(_aggregate_cells(logs, users))
    levels = [
        struct(
            lit(name).alias("factor"),
            _as_string(name).alias("factor_value"),
            _factor_level(name),
        )
        for name in _FACTORS
    ]
    level_counts = checkpoint_to_scratch(
        cells.select(weight, inline(array(*levels)))
        .groupBy("factor", "factor_value", "level")
        .agg(F.sum(weight).alias("total_logs"))
    )
    factor_stats = (
        level_counts.groupBy("factor").agg(F.count("*"), F.sum("total_logs")).collect()
    )
    if not factor_stats:
        return literal_table(spark, [], _SCHEMA)
    eliminated_factor, _, total_logs = max(
        factor_stats, key=lambda row: (row[1], row[0])
    )
    other_factors = [name for name in _FACTORS if name != eliminated_factor]

    def make_entry(level: Column, value: Column = lit(1.0)) -> Column:
        return struct(level.alias("level"), value.alias("value"))

    indicators = map(make_entry, [lit(_BASE), *map(_factor_level, other_factors)])
    vector = array(*indicators, make_entry(lit(_LABEL), col("label"))).alias("vector")
    vectors = cells.select(
        _factor_level(eliminated_factor).alias("group"), weight, vector
    )
    group_sums = checkpoint_to_scratch(_sum_weighted_vectors(vectors, penalty))
    coefficients = _solve_normal_equations(
        vectors.unionByName(group_sums.withColumn("weight", -weight)), penalty
    )

    solved_effects = literal_table(
        spark,
        [{"level": k, "effect": v} for k, v in coefficients.items()],
        "level string, effect double",
    )
    residual_term = col("value") * coalesce(-col("effect"), lit(1.0))
    eliminated_effects = (
        group_sums.select("group", weight, inline("vector"))
        .join(solved_effects, "level", "left")
        .groupBy(col("group").alias("level"))
        .agg(F.sum(weight * residual_term).alias("effect"))
    )
    effects = checkpoint_to_scratch(
        level_counts.join(solved_effects.unionByName(eliminated_effects), "level")
    )
    return _as_multipliers(effects, coefficients[_BASE], total_logs)


def _as_string(factor: str) -> Column:
    return col(factor).cast("string")


def _factor_level(factor: str) -> Column:
    return to_json(array(lit(factor), _as_string(factor))).alias("level")


def _sum_weighted_vectors(vectors: DataFrame, penalty: float) -> DataFrame:
    """Sum the weighted vectors per group, giving each sum a weight of ``1 / (count + penalty)``."""
    count = F.max(when(col("level") == _BASE, col("value")))
    return (
        vectors.select("group", "weight", inline("vector"))
        .groupBy("group", "level")
        .agg(F.sum(col("weight") * col("value")).alias("value"))
        .groupBy("group")
        .agg(
            (1 / (count + penalty)).alias("weight"),
            collect_list(struct("level", "value")).alias("vector"),
        )
    )


def _solve_normal_equations(vectors: DataFrame, penalty: float) -> dict[str, float]:
    """Solve the normal equations built from the weighted sum of the vectors' outer products."""
    products = (
        vectors.withColumn("row", explode("vector"))
        .withColumn("column", explode("vector"))
        .groupBy("row.level", "column.level")
        .agg(F.sum(col("weight") * col("row.value") * col("column.value")))
        .collect()
    )
    unknowns = sorted({row for row, _, _ in products} - {_LABEL})
    level_to_index = {level: i for i, level in enumerate([*unknowns, _LABEL])}
    gram = np.zeros((len(level_to_index), len(level_to_index)))
    for row, column, value in products:
        gram[level_to_index[row], level_to_index[column]] = value
    ridge = np.diag([penalty * (level != _BASE) for level in unknowns])
    return dict(
        zip(unknowns, np.linalg.solve(gram[:-1, :-1] + ridge, gram[:-1, -1]).tolist())
    )


def _as_multipliers(effects: DataFrame, intercept: float, total_logs: int) -> DataFrame:
    """Centre each factor's effects and convert them to multipliers.

    At the optimum a factor's effects sum to zero, so any rounding error is moved to the intercept.
    """
    means = dict(effects.groupBy("factor").avg("effect").collect())
    mean = map_from_arrays(lit(list(means)), lit(list(means.values())))[col("factor")]
    multiplier = exp(col("effect") - mean).alias("multiplier")
    base_row = {"factor": _BASE, "total_logs": total_logs}
    base_row["multiplier"] = math.exp(intercept + sum(means.values()))
    factors = effects.select("factor", "factor_value", "total_logs", multiplier)
    return factors.unionByName(literal_table(effects.sparkSession, [base_row], _SCHEMA))


def _aggregate_cells(logs: DataFrame, users: DataFrame) -> DataFrame:
    listing_count = coalesce("listings", lit(1))
    row_count, log_sum = (
        F.sum(col(name) * listing_count) for name in ("logs", "log_sum")
    )
    return (
        filter_valid_time(filter_response_range(logs, shortest_ms=1), "service")
        .groupBy("user_id", "service", hour("event_time").alias("hour"))
        .agg(
            F.count("*").alias("logs"), F.sum(log("response_time_ms")).alias("log_sum")
        )
        .join(count_plan_listings(users), "user_id", "left")
        .groupBy(*_FACTORS)
        .agg(row_count.alias("weight"), (log_sum / row_count).alias("label"))
    )
