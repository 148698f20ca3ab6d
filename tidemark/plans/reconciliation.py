"""Reconcile delivered rows with the published metrics, counting excluded rows by reason."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tidemark.functions.times import delivery_date
from tidemark.operators.selection import with_event_time
from tidemark.plans.reports import Outcome, Run
from tidemark.sources.tables import literal_table


def reconcile(
    logs: DataFrame, published: DataFrame, runs: Mapping[date, Run]
) -> DataFrame:
    """Compare the delivered and published row counts of the daily ``runs`` for each service.

    An unpublished row has no valid timestamp, was ``skipped`` as not newer than its run's
    watermark, is ``held`` in a batch that has not passed the quality gate yet, or is
    ``incomplete``. Any remainder is ``unexplained``: a positive value means the table has lost
    rows, and a negative value means it double-counts some.
    """
    written_dates = [day for day, run in runs.items() if run.outcome is Outcome.WRITTEN]
    last_written = max(written_dates, default=date.min)
    run_lookup = literal_table(
        logs.sparkSession,
        [
            {"run_date": d, "mark": run.mark_before, "waits": d > last_written}
            for d, run in runs.items()
        ],
        "run_date date, mark string, waits boolean",
    )
    # Listed in priority order: a row is counted under the first reason that matches.
    reasons = {
        "bad_time_rows": isnull("event_time"),
        "skipped_rows": col("timestamp") <= col("mark"),
        "held_rows": col("waits"),
        "incomplete_rows": isnull("service") | isnull("response_time_ms"),
    }
    reason = coalesce(*[when(condition, name) for name, condition in reasons.items()])
    delivered = (
        with_event_time(logs)
        .withColumn("run_date", delivery_date())
        # There is one run per calendar day, so the broadcast does not grow with log volume.
        .join(broadcast(run_lookup), "run_date")
        .select("service", lit(1).alias("received"), reason.alias("reason"))
    )
    totals = published.join(run_lookup, "run_date", "left_semi").select(
        "service", "total_logs"
    )
    explained_rows = sum(map(col, reasons), col("published_rows"))
    return (
        delivered.unionByName(totals, allowMissingColumns=True)
        .groupBy("service")
        .agg(
            count("received").alias("received_rows"),
            zeroifnull(F.sum("total_logs")).alias("published_rows"),
            *[count_if(col("reason") == name).alias(name) for name in reasons],
        )
        .withColumn("unexplained_rows", col("received_rows") - explained_rows)
    )
