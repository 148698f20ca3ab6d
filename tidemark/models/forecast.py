"""Forecast each service's hourly traffic for the coming week."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    when,
    zeroifnull,
    zip_with,
)

from tidemark.functions.times import HOUR, time_bucket, time_bucket_start, time_literal
from tidemark.operators.health import hourly_counts
from tidemark.scratch import checkpoint_to_scratch

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7
_HOURS_PER_WEEK = _HOURS_PER_DAY * _DAYS_PER_WEEK
# Smoothing prior: at this row count, per-service and global daily seasonality have equal weight.
_SEASONALITY_PRIOR_ROWS = 2_000


def forecast_week(logs: DataFrame, start: date, training_weeks: int = 3) -> DataFrame:
    """Forecast the 168 hours from ``start`` using the preceding weeks, and include actual counts.

    A forecast is the service's weekly volume, times the weekday's share of all traffic, times the
    hour's share of the service's daily traffic. The volume is the median of the estimates from each
    of the last seven days, so it is robust to a spike or an outage but adapts quickly when a
    service is launched or retired.
    """
    origin = time_bucket(time_literal(start), HOUR)
    hour_offset = col("ahead")
    counts = checkpoint_to_scratch(
        hourly_counts(logs)
        .select("service", (col("hour") - origin).alias("ahead"), "total_logs")
        .filter(
            hour_offset.between(-training_weeks * _HOURS_PER_WEEK, _HOURS_PER_WEEK - 1)
        )
    )
    hour_of_day = pmod(hour_offset, _HOURS_PER_DAY)
    weekday = floor(pmod(hour_offset, _HOURS_PER_WEEK) / _HOURS_PER_DAY)
    history = _cap_spikes(counts.filter(hour_offset < 0), hour_of_day)

    global_totals = history.select(
        _sum_by_index(hour_of_day, _HOURS_PER_DAY),
        _sum_by_index(weekday, _DAYS_PER_WEEK),
    ).first()
    hour_shares, weekday_shares = (
        lit([(count + 1) / (sum(totals) + len(totals)) for count in totals])
        for totals in global_totals
    )

    last_week = _sum_by_index(
        when(hour_offset >= -_HOURS_PER_WEEK, weekday), _DAYS_PER_WEEK
    )
    volume_estimates = zip_with(
        "last_week", weekday_shares, lambda count, share: count / share
    )
    service_hour_share = (
        col("by_hour")[hour_of_day] + _SEASONALITY_PRIOR_ROWS * hour_shares[hour_of_day]
    ) / (col("rows") + _SEASONALITY_PRIOR_ROWS)
    forecast = col("volume") * weekday_shares[weekday] * service_hour_share
    return (
        history.groupBy("service")
        .agg(
            F.sum("total_logs").alias("rows"),
            _sum_by_index(hour_of_day, _HOURS_PER_DAY).alias("by_hour"),
            last_week.alias("last_week"),
        )
        .withColumn("volume", sort_array(volume_estimates)[_DAYS_PER_WEEK // 2])
        .withColumn("ahead", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1))))
        .select("service", hour_offset, forecast.alias("forecast_logs"))
        .join(counts, ["service", "ahead"], "left")
        .select(
            "service",
            time_bucket_start(origin + hour_offset, HOUR).alias("hour_start"),
            coalesce("total_logs", lit(0)).alias("actual_logs"),
            "forecast_logs",
        )
    )


def _cap_spikes(history: DataFrame, hour_of_day: Column) -> DataFrame:
    """Cap spikes beyond weekday variation and random noise, as they are not expected to recur."""
    median = F.median("total_logs").over(Window.partitionBy("service", hour_of_day))
    return history.withColumn(
        "total_logs", least("total_logs", 1.5 * median + 4 * sqrt(median))
    )


def _sum_by_index(index: Column, size: int) -> Column:
    """Aggregate hourly counts into an array of sums, one for each value of ``index``."""
    sums = (F.sum(when(index == i, col("total_logs"))) for i in range(size))
    return array(*[zeroifnull(total) for total in sums])
