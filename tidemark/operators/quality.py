"""Data quality metrics for log rows and the quality gate that evaluates them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tidemark.functions.general import matching_labels
from tidemark.functions.times import parse_time

SCHEMA_CHECK = "schema_ok"


@dataclass(frozen=True)
class Check:
    """A threshold on one quality metric, either as a count or as a rate over all rows."""

    name: str
    measure: str
    threshold: float = 0.0
    is_rate: bool = False

    def observed(self) -> Column:
        """Return the value to compare with the threshold, as an expression over a metrics row."""
        denominator = greatest("total_rows", lit(1)) if self.is_rate else 1
        return col(self.measure) / denominator

    def observed_in(self, metrics: Mapping[str, int]) -> float:
        """Compute :meth:`observed` from metrics collected to the driver."""
        denominator = max(metrics["total_rows"], 1) if self.is_rate else 1
        return metrics[self.measure] / denominator


@dataclass(frozen=True)
class QualityGate:
    """Data quality rules that a batch must pass before its metrics are published."""

    # Default thresholds.
    max_null_rate: float = 0.005
    max_response_ms: int = 10_000
    levels: tuple[str, ...] = ("INFO", "WARN", "ERROR")

    def faults(self) -> dict[str, Column]:
        """Return the violation predicate for each metric. Null levels do not count as invalid."""
        response_time = col("response_time_ms")
        return {
            "service_nulls": isnull("service"),
            "response_time_ms_nulls": response_time.isNull(),
            "negative_response_time_count": response_time < 0,
            "response_time_over_10s_count": response_time > self.max_response_ms,
            "invalid_level_count": ~col("level").isin(*self.levels),
        }

    @property
    def checks(self) -> tuple[Check, ...]:
        """The checks, in report order."""
        threshold = self.max_null_rate
        return (
            Check("service_nulls_rate", "service_nulls", threshold, is_rate=True),
            Check(
                "response_time_ms_nulls_rate",
                "response_time_ms_nulls",
                threshold,
                is_rate=True,
            ),
            Check("negative_response_time_count", "negative_response_time_count"),
            Check("response_time_over_10s_count", "response_time_over_10s_count"),
            Check("invalid_level_count", "invalid_level_count"),
        )

    @property
    def measure_names(self) -> list[str]:
        """The output column names of :meth:`measures`."""
        return ["total_rows", *(check.measure for check in self.checks)]

    def measures(self, weight: str | None = None) -> list[Column]:
        """Return aggregate expressions that compute all quality metrics in one pass.

        ``weight`` names a column of row weights, either a boolean flag or a count.
        """
        row_weight = col(weight).cast("bigint") if weight else lit(1)
        violations = {
            name: when(cond, row_weight) for name, cond in self.faults().items()
        }
        return [
            coalesce(F.sum(value), lit(0)).alias(name)
            for name, value in {"total_rows": row_weight, **violations}.items()
        ]

    def failed_checks(self, schema_ok: Column) -> Column:
        """List the failed checks for a metrics row. A value equal to the threshold passes."""
        exceeded = {
            check.name: check.observed() > check.threshold for check in self.checks
        }
        return matching_labels({SCHEMA_CHECK: ~schema_ok, **exceeded})

    def failed_in(
        self, metrics: Mapping[str, int], schema_ok: bool = True
    ) -> list[str]:
        """Compute :meth:`failed_checks` from metrics collected to the driver."""
        exceeded = [c.name for c in self.checks if c.observed_in(metrics) > c.threshold]
        return exceeded if schema_ok else [SCHEMA_CHECK, *exceeded]


DEFAULT_GATE = QualityGate()


def compute_quality_metrics(
    logs: DataFrame, keys: Sequence[str | Column] = (), gate: QualityGate = DEFAULT_GATE
) -> DataFrame:
    """Count rows and violations of each rule per group, or globally if no keys are given."""
    return logs.groupBy(*keys).agg(*gate.measures())


def evaluate_checks(metrics: DataFrame, gate: QualityGate = DEFAULT_GATE) -> DataFrame:
    """Explode each metrics row into one row per check, with its observed value and threshold."""
    results = [
        struct(
            lit(check.name).alias("check_name"),
            col("total_rows"),
            check.observed().alias("observed"),
            lit(float(check.threshold)).alias("threshold"),
        )
        for check in gate.checks
    ]
    keys = [name for name in metrics.columns if name not in gate.measure_names]
    return metrics.select(*keys, inline(array(*results))).withColumn(
        "passed", col("observed") <= col("threshold")
    )


def failures_by_source(
    metrics: DataFrame, batch_col: str, gate: QualityGate = DEFAULT_GATE
) -> DataFrame:
    """Break down the violation counts of each batch's failed checks by source.

    ``metrics`` has one row per ``batch_col`` value and source, such as a service.
    """
    keys = [name for name in metrics.columns if name not in gate.measure_names]

    def explode_checks(count_col: str) -> Column:
        names = lit([check.name for check in gate.checks])
        counts = array(*[check.measure for check in gate.checks])
        return explode(map_from_arrays(names, counts)).alias("check_name", count_col)

    failures = (
        metrics.groupBy(batch_col)
        .agg(*[F.sum(name).alias(name) for name in gate.measure_names])
        .select(
            batch_col,
            gate.failed_checks(lit(True)).alias("failed"),
            explode_checks("all_offending"),
        )
        .filter(array_contains("failed", col("check_name")))
    )
    violation_count = col("offending_rows")
    return (
        metrics.select(*keys, "total_rows", explode_checks("offending_rows"))
        .filter(violation_count > 0)
        .join(failures, [batch_col, "check_name"])
        .select(
            *keys,
            "check_name",
            "total_rows",
            violation_count,
            (violation_count / col("all_offending")).alias("share_of_failure"),
        )
    )


def with_failure_reasons(
    logs: DataFrame, gate: QualityGate = DEFAULT_GATE
) -> DataFrame:
    """Add a ``reasons`` column listing the rules that each row violates."""
    violations = gate.faults()
    reasons = {
        "bad_timestamp": parse_time(col("timestamp")).isNull(),
        "null_service": violations["service_nulls"],
        "null_response_time": violations["response_time_ms_nulls"],
        "negative_response_time": violations["negative_response_time_count"],
        "response_time_over_10s": violations["response_time_over_10s_count"],
        "invalid_level": violations["invalid_level_count"],
    }
    return logs.withColumn("reasons", matching_labels(reasons))
