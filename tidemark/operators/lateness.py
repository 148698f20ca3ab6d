"""Late-arriving data analysis: which rows a high-water mark includes or skips."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from tidemark.functions.general import clamp
from tidemark.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    delivery_date,
    epoch_seconds,
    format_time,
    parse_time,
    time_bucket,
)
from tidemark.operators.joins import prefilter_by_keys
from tidemark.operators.ranks import exact_percentiles, running_totals
from tidemark.operators.selection import filter_valid_time, with_event_time
from tidemark.scratch import checkpoint_to_scratch
from tidemark.sources.tables import LOG_FIELDS, literal_table


def latest_event_time(logs: DataFrame) -> DataFrame:
    """Return one row with the latest valid event time, as a timestamp and a watermark string."""
    max_event_time = F.max("event_time")
    return with_event_time(logs).select(
        max_event_time.alias("max_event_time"),
        format_time(max_event_time).alias("mark"),
    )


@dataclass(frozen=True)
class Delivery:
    """Row counts and watermarks for one delivery date, assuming no quality gate is applied."""

    run_date: date
    mark_before: str
    mark_after: str
    received_rows: int
    bad_time_rows: int


def list_deliveries(logs: DataFrame, initial_watermark: str = EPOCH) -> list[Delivery]:
    """Return the deliveries in date order, collecting one row per calendar day to the driver."""
    daily_stats = (
        with_event_time(logs)
        .groupBy(delivery_date())
        .agg(
            format_time(F.max("event_time")), count("*"), count_if(isnull("event_time"))
        )
    )
    deliveries, watermark = [], initial_watermark
    for run_date, max_time, *counts in sorted(daily_stats.collect()):
        # Valid timestamp strings sort in chronological order.
        deliveries.append(
            Delivery(
                run_date, watermark, max(watermark, max_time or watermark), *counts
            )
        )
        watermark = deliveries[-1].mark_after
    return deliveries


def count_pending_rows(logs: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the pending row count and next watermark for each ``(consumer, mark)``.

    The logs are scanned once for all consumers. Rows are counted per hour, or per second in hours
    that contain a watermark. The watermarks are then added to that time series as zero-count rows.
    """
    event_time = col("event_time")
    parsed_watermarks = watermarks.withColumn(
        "second", epoch_seconds(parse_time(col("mark")))
    )
    watermark_hours = parsed_watermarks.select(
        collect_set(floor(col("second") / HOUR))
    ).scalar()
    hour = time_bucket(event_time, HOUR)
    second = when(array_contains(watermark_hours, hour), epoch_seconds(event_time))
    bucket_counts = checkpoint_to_scratch(
        with_event_time(logs)
        .withColumn("second", second.otherwise(hour * HOUR))
        .groupBy("second")
        .agg(count("*").alias("rows"), F.max(event_time).alias("latest"))
    )
    time_series = (
        bucket_counts.select("second", "rows")
        .unionByName(parsed_watermarks.select("second", lit(0).alias("rows")))
        .groupBy(isnotnull("second").alias("is_timed"), "second")
        .agg(F.sum("rows").alias("rows"))
    )
    remaining_counts = running_totals(
        time_series, ["is_timed"], "second", ["rows"]
    ).select("second", (col("rows_total") - col("rows_through")).alias("later_rows"))

    is_full_load = coalesce("mark", lit("")) == ""
    total_rows = bucket_counts.select(F.sum("rows")).scalar()
    pending_count = when(is_full_load, total_rows).otherwise(col("later_rows"))
    max_time = when(
        col("pending_rows") > 0, bucket_counts.select(F.max("latest")).scalar()
    )
    return (
        parsed_watermarks.join(remaining_counts, "second", "left")
        .select(
            "consumer", "mark", coalesce(pending_count, lit(0)).alias("pending_rows")
        )
        .withColumn("next_mark", coalesce(format_time(max_time), "mark"))
    )


def audit_late_rows(logs: DataFrame) -> DataFrame:
    """Count per delivery the rows a daily run without a quality gate loads or skips, by reason.

    ``lost_rows`` measures actual data loss: skipped rows whose event is in no earlier delivery.
    """
    deliveries = literal_table(
        logs.sparkSession,
        map(asdict, list_deliveries(logs)),
        "run_date date, mark_before string, received_rows bigint, bad_time_rows bigint",
    ).withColumnRenamed("mark_before", "mark")
    # There is one watermark per calendar day, so the broadcast does not grow with traffic volume.
    df = logs.select("*", delivery_date("run_date")).join(
        broadcast(deliveries), "run_date"
    )
    timestamp = col("timestamp")
    watermark = col("mark")

    # Only skipped rows are parsed and counted. The rest are only used to find earlier duplicates.
    skipped = checkpoint_to_scratch(
        filter_valid_time(df.filter(timestamp <= watermark))
        .groupBy(*LOG_FIELDS, "run_date", "mark")
        .count()
    )
    skipped_counts = skipped.groupBy("run_date").agg(
        F.sum(when(timestamp == watermark, col("count"))).alias("tied_rows"),
        F.sum(when(timestamp < watermark, col("count"))).alias("late_rows"),
    )
    lost_counts = (
        prefilter_by_keys(df.filter(timestamp > watermark), skipped, LOG_FIELDS)
        .select(*LOG_FIELDS, "run_date", lit(0).alias("count"))
        .unionByName(skipped.drop("mark"))
        .groupBy(*LOG_FIELDS)
        .agg(
            F.min("run_date").alias("run_date"),
            min_by("count", "run_date").alias("lost"),
        )
        .groupBy("run_date")
        .agg(F.sum("lost").alias("lost_rows"))
    )
    loaded_count = expr("received_rows - bad_time_rows - tied_rows - late_rows").alias(
        "taken_rows"
    )
    return (
        deliveries.join(skipped_counts, "run_date", "left")
        .join(lost_counts, "run_date", "left")
        .fillna(0)
        .select(
            *deliveries.columns, loaded_count, "tied_rows", "late_rows", "lost_rows"
        )
    )


def delivery_lag(logs: DataFrame) -> DataFrame:
    """Compute exact percentiles of ingestion lag, in seconds, for each delivery.

    This shows the watermark delay a batch or streaming job needs to retain a given share of rows.
    ``early_rows`` counts rows received before their event time, which indicates clock skew.
    """
    lag = epoch_seconds(col("received_at")) - epoch_seconds(col("event_time"))
    counts = (
        filter_valid_time(logs, "received_at")
        .groupBy(delivery_date(), lag.alias("lag"))
        .agg(count("*").alias("total_logs"))
        .withColumn("early_rows", when(col("lag") < 0, col("total_logs")).otherwise(0))
    )
    percents = {
        "p50_seconds": 50,
        "p95_seconds": 95,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    return exact_percentiles(counts, ["delivery_date"], "lag", percents, ["early_rows"])


def losses_by_watermark_delay(
    logs: DataFrame, delay_minutes: Sequence[int]
) -> DataFrame:
    """Count the rows a nightly job would skip with its watermark ``delay_minutes`` before midnight.

    A row is skipped if its event time is at or before the watermark set the night before it arrived.
    Rows are aggregated once, by the whole minutes from their event time to their arrival day's start.
    """
    midnight = time_bucket(col("received_at"), DAY) * DAY
    minutes_late = floor((midnight - epoch_seconds(col("event_time"))) / MINUTE)
    is_skipped = col("overdue") >= col("settle_minutes")
    return (
        filter_valid_time(logs, "received_at")
        .groupBy(clamp(minutes_late, -1, max(delay_minutes)).alias("overdue"))
        .count()
        .withColumn("settle_minutes", explode(lit(sorted(set(delay_minutes)))))
        .groupBy("settle_minutes")
        .agg(
            F.sum("count").alias("total_logs"),
            F.sum(when(is_skipped, col("count")).otherwise(0)).alias("skipped_rows"),
        )
        .withColumn("skipped_share", col("skipped_rows") / col("total_logs"))
    )
