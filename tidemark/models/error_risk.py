"""Predict a request's error probability from its service, hour of day and response time.

The model is a logistic regression that uses each service's log odds of an error as an offset. Its
main feature is *relative latency*: the response time relative to what is typical for the service,
discretised into bins. Binning lets both timeouts and fast failures raise the risk, and lets effects
learned on high-traffic services generalise to low-traffic and unseen ones.
"""

import math
from dataclasses import asdict, dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    exp,
    floor,
    hour,
    lit,
    log,
    log1p,
    transform,
)

from tidemark import storage
from tidemark.functions.general import clamp
from tidemark.functions.measures import is_error
from tidemark.operators.quality import DEFAULT_GATE
from tidemark.operators.selection import filter_response_range, filter_valid_time
from tidemark.scratch import checkpoint_to_scratch

_HOURS_PER_DAY = 24
_NUM_BINS = 25
# Bin width on the natural log scale of response time; the first and last bins are open-ended.
_BIN_WIDTH = 0.25
# Smoothing prior: at this row count, a service's error rate and the global rate have equal weight.
_PRIOR_ROWS = 200
# L2 regularisation strength, relative to the summed log loss.
_PENALTY = 2.0
# Keeps every probability strictly between 0 and 1.
_MAX_LOG_ODDS = 20


def request_counts(logs: DataFrame) -> DataFrame:
    """Count valid training rows and their errors per service, hour of day and response time."""
    labelled_logs = filter_response_range(logs).filter(
        col("level").isin(*DEFAULT_GATE.levels)
    )
    return (
        filter_valid_time(labelled_logs, "service")
        .groupBy("service", hour("event_time").alias("hour_of_day"), "response_time_ms")
        .agg(count("*").alias("total_logs"), count_if(is_error()).alias("error_count"))
    )


@dataclass(frozen=True)
class Coefficients:
    """Shared parameters: the defaults for unseen services and the regression coefficients."""

    typical: float
    log_odds: float
    intercept: float = 0.0
    effects: tuple[float, ...] = (0.0,) * (_HOURS_PER_DAY + _NUM_BINS)


@dataclass(frozen=True)
class ErrorRiskModel:
    """A fitted model. ``services`` holds the mean log response time and error log odds per service."""

    services: DataFrame
    shared: Coefficients

    @classmethod
    def fit(cls, counts: DataFrame) -> "ErrorRiskModel":
        """Fit on the output of :func:`request_counts`, so iterations never scan the raw logs."""
        counts = checkpoint_to_scratch(counts)
        row_count = F.sum("total_logs")
        error_count = F.sum("error_count")
        mean_log_latency = (
            F.sum(log1p("response_time_ms") * col("total_logs")) / row_count
        )
        totals = counts.select(row_count, error_count, mean_log_latency).first()
        total_rows, total_errors, global_mean_log_latency = (
            value or 0 for value in totals
        )

        base_rate = (total_errors + 0.5) / (total_rows + 1)
        smoothed_rate = (error_count + _PRIOR_ROWS * base_rate) / (
            row_count + _PRIOR_ROWS
        )
        services = counts.groupBy("service").agg(
            mean_log_latency.alias("typical"),
            log(smoothed_rate / (1 - smoothed_rate)).alias("log_odds"),
        )
        shared = Coefficients(
            global_mean_log_latency, math.log(base_rate / (1 - base_rate))
        )
        model = cls(checkpoint_to_scratch(services), shared)
        if total_errors in (0, total_rows):
            return model

        feature_indices = lit(list(range(_HOURS_PER_DAY + _NUM_BINS)))
        indicators = transform(
            feature_indices, lambda i: array_contains("slots", i).cast("double")
        )
        examples = (
            model._with_terms(counts)
            .groupBy("log_odds", "slots")
            .agg(row_count.alias("weight"), (error_count / row_count).alias("label"))
            .withColumn("features", array_to_vector(indicators))
        )
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            offsetCol="log_odds",
            # Spark scales the penalty by the summed variance of the labels.
            regParam=_PENALTY / (total_rows * base_rate * (1 - base_rate)),
            tol=1e-3,
        ).fit(checkpoint_to_scratch(examples))
        effects = tuple(regression.coefficients.toArray().tolist())
        return cls(
            model.services,
            replace(shared, intercept=regression.intercept, effects=effects),
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Add ``error_probability`` to rows with a service, hour of day and response time."""
        effects = lit(list(self.shared.effects))
        indices = col("slots")
        log_odds = (
            col("log_odds")
            + self.shared.intercept
            + effects[indices[0]]
            + effects[indices[1]]
        )
        probability = 1 / (1 + exp(-clamp(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
        features = self._with_terms(requests)
        return features.select(
            *requests.columns, probability.alias("error_probability")
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.services.write.parquet(f"{path}/services")
        spark = self.services.sparkSession
        storage.write_document(spark, f"{path}/coefficients.json", asdict(self.shared))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ErrorRiskModel":
        """Load a model written by :meth:`save`."""
        reader = spark.read.schema("service string, typical double, log_odds double")
        shared = Coefficients(
            **storage.read_document(spark, f"{path}/coefficients.json")
        )
        return cls(reader.parquet(f"{path}/services"), shared)

    def _with_terms(self, requests: DataFrame) -> DataFrame:
        """Add the service's log odds and ``slots``, the hour and latency bin feature indices."""
        latency_bin = floor((log1p("response_time_ms") - col("typical")) / _BIN_WIDTH)
        feature_index = _HOURS_PER_DAY + clamp(
            latency_bin + _NUM_BINS // 2, 0, _NUM_BINS - 1
        ).cast("int")
        return (
            requests.join(self.services, "service", "left")
            .fillna({"typical": self.shared.typical, "log_odds": self.shared.log_odds})
            .withColumn("slots", array("hour_of_day", feature_index))
        )
