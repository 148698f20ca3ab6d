"""What a gated run leaves behind: its result and its quality report."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from pyspark.sql.types import StructType

from tidemark.operators.quality import QualityGate
from tidemark.sources.schemas import ExpectedSchema

REPORT_FILE = "dq_report.json"


class Outcome(StrEnum):
    """How a run ended. Only a written run publishes anything or moves the mark."""

    STOPPED = "stopped"
    EMPTY = "empty"
    FAILED = "failed"
    WRITTEN = "written"


# Stands for :meth:`Run.summary` when a damaged state file keeps a run from starting.
STOPPED_SUMMARY = {"outcome": Outcome.STOPPED.value, "exit_code": 1, "mark_after": None}


@dataclass(frozen=True)
class Run:
    """A batch as the gate saw it. Everything else about the run follows from that."""

    mark_before: str | None
    latest_time: str | None
    measures: Mapping[str, int]
    failed_checks: Sequence[str] = ()

    @property
    def outcome(self) -> Outcome:
        """Empty without rows, otherwise failed or written."""
        if not self.measures["total_rows"]:
            return Outcome.EMPTY
        return Outcome.FAILED if self.failed_checks else Outcome.WRITTEN

    @property
    def exit_code(self) -> int:
        """1 for a failed gate, so that a scheduler raises an alarm; otherwise 0."""
        return int(self.outcome is Outcome.FAILED)

    @property
    def mark_after(self) -> str | None:
        """The batch's latest valid time if the run is written and has one, else the old mark."""
        moved = self.outcome is Outcome.WRITTEN and self.latest_time
        return self.latest_time if moved else self.mark_before

    def summary(self) -> dict[str, Any]:
        """Describe the run as one row of a run history."""
        return {
            "mark_before": self.mark_before,
            "batch_rows": self.measures["total_rows"],
            "failed_checks": list(self.failed_checks),
            "outcome": self.outcome.value,
            "exit_code": self.exit_code,
            "mark_after": self.mark_after,
        }


@dataclass(frozen=True)
class ObservedField:
    """A field that the input really has. ``kinds`` are the types of its non-null values."""

    name: str
    type: str
    kinds: Sequence[str]
    nullable: bool = True


def describe_fields(schema: StructType) -> list[ObservedField]:
    """Describe the columns of a typed table."""
    types = {field.name: field.dataType.simpleString() for field in schema}
    return [
        ObservedField(name, text, [text.partition("<")[0]], schema[name].nullable)
        for name, text in types.items()
    ]


@dataclass(frozen=True)
class SchemaCheck:
    """How the input departs from the expected schema."""

    schema_version: str
    missing_fields: list[str]
    extra_fields: Iterable[str]
    type_mismatches: list[dict[str, Any]]
    nullable_mismatches: list[dict[str, Any]]

    @classmethod
    def of(
        cls, expected: ExpectedSchema, found: Sequence[ObservedField]
    ) -> "SchemaCheck":
        """Compare by name. One value of another type is enough to make a field mistyped."""
        wanted = {field.name: field for field in expected.fields}
        actual = {field.name: field for field in found}
        shared = [
            (wanted[name], actual[name])
            for name in sorted(wanted.keys() & actual.keys())
        ]
        return cls(
            expected.version,
            sorted(wanted.keys() - actual.keys()),
            sorted(actual.keys() - wanted.keys()),
            [
                {
                    "field": want.name,
                    "expected": want.type,
                    "actual": " or ".join(have.kinds),
                }
                for want, have in shared
                if not set(have.kinds) <= set(want.accepted_kinds)
            ],
            [
                {"field": want.name, "expected": False, "actual": True}
                for want, have in shared
                if have.nullable and not want.nullable
            ],
        )

    @property
    def ok(self) -> bool:
        """Extra fields are harmless; every other departure fails the gate."""
        return not (
            self.missing_fields or self.type_mismatches or self.nullable_mismatches
        )


def build_quality_report(
    run: Run, schema: SchemaCheck, gate: QualityGate, schema_path: str | None = None
) -> dict[str, Any]:
    """Lay out the quality report of a non-empty run as a JSON document."""
    rates = [check for check in gate.checks if check.is_rate]
    counts = dict(run.measures)
    null_counts = {check.measure: counts.pop(check.measure) for check in rates}
    return {
        "schema_ok": schema.ok,
        "schema_path": schema_path,
        **vars(schema),
        "dq": {**counts, "null_counts": null_counts},
        "quality_passed": not run.failed_checks,
        "failed_checks": list(run.failed_checks),
        "null_rate_threshold": gate.max_null_rate,
        **{
            f"{check.measure.removesuffix('s')}_rate": round(
                check.observed_in(run.measures), 6
            )
            for check in rates
        },
    }
