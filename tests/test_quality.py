"""Tests for the quality gate's checks and the profiling and quarantine tools used on failure."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, create_df, json_line, make_log_row, rows_of
from tidemark.operators.profiling import count_nulls, spelling_variants
from tidemark.operators.quality import (
    DEFAULT_GATE,
    QualityGate,
    compute_quality_metrics,
)
from tidemark.operators.records import parse_lines
from tidemark.operators.schema_drift import build_file_reports
from tidemark.plans.quarantine import separate_bad_rows
from tidemark.sources.tables import read_table


def failed_checks(spark, rows, gate=DEFAULT_GATE) -> list[str]:
    """Return the failed checks, asserting that Spark and driver-side evaluation agree."""
    metrics_df = compute_quality_metrics(create_df(spark, "app_logs", rows), gate=gate)
    result = metrics_df.withColumn("failed", gate.failed_checks(lit(True))).first()
    assert result.failed == gate.failed_in(result.asDict())
    return result.failed


@pytest.mark.parametrize(
    ("fault", "sound_rows", "expected"),
    [
        ({"service": None}, 199, []),
        ({"service": None}, 198, ["service_nulls_rate"]),
        ({"service": ""}, 0, []),
        ({"response_time_ms": None}, 199, []),
        ({"response_time_ms": None}, 198, ["response_time_ms_nulls_rate"]),
        ({"response_time_ms": 0}, 0, []),
        ({"response_time_ms": -1}, 999, ["negative_response_time_count"]),
        ({"response_time_ms": 10_000}, 0, []),
        ({"response_time_ms": 10_001}, 999, ["response_time_over_10s_count"]),
        ({"level": None}, 0, []),
        ({"level": "error"}, 999, ["invalid_level_count"]),
    ],
)
def test_checks_at_threshold_boundaries(spark, fault, sound_rows, expected):
    assert (
        failed_checks(spark, [make_log_row(**fault)] + [make_log_row()] * sound_rows)
        == expected
    )


def test_empty_input_passes_all_checks(spark):
    assert failed_checks(spark, []) == []


def test_thresholds_are_configurable(spark):
    rows = [
        make_log_row(level="DEBUG", response_time_ms=20_000),
        make_log_row(service=None),
    ]
    assert len(failed_checks(spark, rows)) == 3
    assert failed_checks(spark, rows, QualityGate(0.5, 20_000, ("DEBUG", "INFO"))) == []


def test_file_is_validated_even_when_checked_fields_are_missing(spark):
    # The truncated line is synthetic.
    files = {
        "extra": [json_line(host="a"), '{"cut', ""],
        "missing": [
            '{"timestamp": "2025-03-01T10:00:00", "request_id": "r", "user_id": 1}'
        ],
        "mistyped": [json_line(), json_line(user_id="1")],
    }
    lines = [
        {"file_name": name, "line": line} for name in files for line in files[name]
    ]
    reports_df = build_file_reports(
        parse_lines(create_df(spark, "canary_lines", lines))
    )
    null_checks = ["service_nulls_rate", "response_time_ms_nulls_rate"]
    array_columns = [
        "missing_fields",
        "extra_fields",
        "mistyped_fields",
        "failed_checks",
    ]
    assert rows_of(reports_df.select("file_name", "broken_lines", *array_columns)) == [
        ("extra", 1, [], ["host"], [], []),
        (
            "missing",
            0,
            ["level", "response_time_ms", "service"],
            [],
            [],
            ["schema_ok", *null_checks],
        ),
        ("mistyped", 0, [], [], ["user_id"], ["schema_ok"]),
    ]


def test_clean_and_quarantine_tables_contain_each_row_exactly_once(
    spark, awkward_dir, tmp_path
):
    logs_df = read_table(spark, awkward_dir, "app_logs")
    clean_df, quarantined_df = separate_bad_rows(logs_df, str(tmp_path / "split"))
    assert_same_rows(
        clean_df.union(quarantined_df.drop("reasons")).collect(), rows_of(logs_df)
    )
    assert (
        DEFAULT_GATE.failed_in(compute_quality_metrics(clean_df).first().asDict()) == []
    )


def test_rerun_with_valid_rows_clears_quarantine(spark, tmp_path, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for row in (make_log_row(level="DEBUG"), make_log_row()):
        tables = separate_bad_rows(
            create_df(spark, "app_logs", [row]), str(tmp_path / "split")
        )
    assert [table.count() for table in tables] == [1, 0]


def test_count_nulls_handles_special_characters_in_column_names(spark):
    df = spark.range(3).select(lit(None).alias("cpu.load"), col("id").alias("a`b"))
    assert count_nulls(df).first().asDict() == {"cpu.load": 3, "a`b": 0}


def test_variants_map_to_most_frequent_spelling(spark):
    services = ["auth", "auth", "Auth", "auth\t", "feed", "", " ", None]
    logs_df = create_df(
        spark, "app_logs", [make_log_row(service=service) for service in services]
    )
    variants_df = spelling_variants(logs_df, ["service", "level"]).select(
        "variant", "usual_value"
    )
    assert dict(variants_df.collect()) == {"Auth": "auth", "auth\t": "auth", " ": ""}
