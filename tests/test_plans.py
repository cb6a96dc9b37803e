"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from tests.support import to_datetime
from wearmart.operators.enrich import build_mart
from wearmart.operators.frames import create_literal_df
from wearmart.operators.requests import validate_requests
from wearmart.operators.rollup import rollup_period
from wearmart.operators.skew import hot_key_filter
from wearmart.periods import Period
from wearmart.plans.reporting import answer_requests, read_report, read_requested_rows
from wearmart.queries.catalog import all_queries
from wearmart.queries.workspace import create_backfilled_warehouse
from wearmart.schemas import REPORT_REQUESTS
from wearmart.sources.files import FileSources
from wearmart.sources.warehouse import MART


@pytest.fixture
def plan_of(spark, capsys):
    """Disable automatic broadcast joins and yield a function that returns the physical plan."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_hourly_rollup_uses_predicate_pushdown_and_partial_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        rollup_period(
            FileSources(spark, sample_dir).events(), Period.hour("2024-03-01")
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_ts.*LessThan\(event_ts", plan
    )
    assert (
        "event_id" not in plan and "partial_count" in plan and count_shuffles(plan) == 1
    )


def test_customer_join_does_not_force_broadcast(spark, sample_dir, plan_of):
    sources = FileSources(spark, sample_dir)
    assert "Broadcast" not in plan_of(build_mart(sources.events(), sources.customers()))


def test_report_prunes_partitions_and_avoids_global_sort(spark, odd_dir, plan_of):
    warehouse = create_backfilled_warehouse(FileSources(spark, odd_dir))
    report_df = read_report(warehouse, "u-2", "2024-03-01", "2024-03-02")
    (file,) = report_df.inputFiles()
    assert "period_month=202403/user_bucket=" in file
    plan = plan_of(report_df)
    assert re.search(r"PushedFilters: .*EqualTo\(user_id,u-2\)", plan)
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


def test_request_batch_scans_mart_once_with_user_and_time_pushdown(
    spark, odd_dir, plan_of
):
    warehouse = create_backfilled_warehouse(FileSources(spark, odd_dir))
    # Synthetic token claims.
    request_row = (
        1,
        to_datetime("2024-03-02"),
        '{"preferred_username": "u-2"}',
        to_datetime("2024-03-01"),
        None,
        None,
    )
    requests_df = create_literal_df(spark, [request_row], REPORT_REQUESTS)
    plan = plan_of(read_requested_rows(warehouse, validate_requests(requests_df)))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(period_start.*user_id,u-2", plan
    )
    responses_df = answer_requests(warehouse, requests_df)
    assert not responses_df.isEmpty() and not any(
        MART in file for file in responses_df.inputFiles()
    )


def test_hot_key_filter_is_pushed_down(spark, odd_dir, plan_of):
    mart_df = create_backfilled_warehouse(FileSources(spark, odd_dir)).mart.read()
    plan = plan_of(mart_df.where(hot_key_filter(mart_df, ["user_id"], crowd=20)))
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(user_id", plan)


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("hourly_mart", 3),
        ("mart_as_of", 2),
        ("usage_sessions", 2),
        ("battery_discharge_cycles", 1),
        ("signal_outliers", 1),
        ("smoothed_signal_baseline", 2),
        ("rolling_day_metrics", 2),
        ("noise_trend", 1),
        ("monthly_user_statement", 3),
        ("report_pages", 1),
        ("sensor_dropouts", 2),
    ],
)
def test_query_is_jvm_only_distributed_and_within_shuffle_limit(
    spark, sample_dir, plan_of, name, most_shuffles
):
    plan = plan_of(all_queries()[name](spark, sample_dir))
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
    assert count_shuffles(plan) <= most_shuffles


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(all_queries()["top_error_devices"](spark, sample_dir)),
    )
