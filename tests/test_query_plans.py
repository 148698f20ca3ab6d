"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest

from tidemark.operators import activity, duplicates, latency, metrics, selection
from tidemark.operators.quality import compute_quality_metrics
from tidemark.operators.records import parse_records
from tidemark.operators.user_plans import metrics_by_plan
from tidemark.sources.tables import read_table


@pytest.fixture
def logs(spark, awkward_dir):
    return read_table(spark, awkward_dir, "app_logs")


@pytest.fixture
def plan_of(setting, capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""
    setting("spark.sql.maxMetadataStringLength", "1000")

    def get_final_plan(df) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def extract_pushed_filters(plan: str) -> str:
    return re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan)[1]


def test_service_metrics_scan_three_columns_once(logs, plan_of):
    plan = plan_of(metrics.metrics_by_service(logs))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "service:string,level:string,response_time_ms:bigint"
    ]
    assert (
        extract_pushed_filters(plan)
        == "IsNotNull(service), IsNotNull(response_time_ms)"
    )


def test_hourly_and_endpoint_metrics_use_one_aggregation(
    spark, awkward_dir, logs, plan_of
):
    requests_df = read_table(spark, awkward_dir, "http_logs")
    endpoint_metrics_df = metrics.sketched_latency_metrics(requests_df, ["endpoint"])
    for plan in map(plan_of, (metrics.hourly_metrics(logs), endpoint_metrics_df)):
        assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
        assert not re.search("Join|Window|SinglePartition|Python", plan)


def test_deduplication_scans_once_and_activity_avoids_expand(
    spark, awkward_dir, logs, plan_of
):
    assert plan_of(duplicates.deduplicate_requests(logs)).count("FileScan") == 1
    users_df = read_table(spark, awkward_dir, "app_users")
    assert "Expand" not in plan_of(activity.activity_by_user(logs, users_df))


def test_deduplication_without_skewed_keys_uses_one_shuffle_and_one_sort(logs, plan_of):
    plan = plan_of(duplicates.deduplicate_requests(logs))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize("operator", [latency.percentiles, latency.daily_drift])
def test_exact_ranks_use_one_scan_and_no_global_sort(logs, plan_of, operator):
    plan = plan_of(operator(logs))
    assert plan.count("FileScan") == 1
    assert not re.search("SinglePartition|rangepartitioning|Python|HashJoin", plan)


def test_quality_metrics_share_one_scan(logs, plan_of):
    assert plan_of(compute_quality_metrics(logs)).count("FileScan") == 1


def test_watermark_and_date_filters_are_pushed_down(logs, plan_of):
    watermark_plan = plan_of(selection.rows_after(logs, "2025-03-01T00:00:00"))
    assert "GreaterThan(timestamp,2025-03-01T00:00:00)" in extract_pushed_filters(
        watermark_plan
    )
    range_plan = plan_of(
        selection.filter_date_range(logs, date(2025, 3, 1), date(2025, 3, 2))
    )
    assert "LessThanOrEqual(timestamp,2025-03-02T23:59:59)" in extract_pushed_filters(
        range_plan
    )
    received_plan = plan_of(logs.filter(selection.is_received_after(date(2025, 3, 1))))
    assert "GreaterThanOrEqual(received_at," in extract_pushed_filters(received_plan)


def test_logs_are_aggregated_by_user_before_join(spark, awkward_dir, logs, plan_of):
    plan = plan_of(metrics_by_plan(logs, read_table(spark, awkward_dir, "app_users")))
    join_subtree = plan.split("Join", 1)[1]
    assert re.search(
        r"HashAggregate\(keys=\[user_id#\d+L\], functions=\[partial_", join_subtree
    )


def test_filter_on_parsed_fields_does_not_repeat_parsing(spark, awkward_dir, plan_of):
    records_df = parse_records(read_table(spark, awkward_dir, "log_lines"))
    plan = plan_of(
        selection.filter_valid_time(selection.filter_errors(records_df), "service")
    )
    plan_fragments = [r"\A\{", "split(", "parseJson", "as timestamp_ntz", "Exchange"]
    assert [plan.count(fragment) for fragment in plan_fragments] == [1, 1, 1, 1, 0]
