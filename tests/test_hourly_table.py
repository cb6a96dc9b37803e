"""Test the mart layout: monthly partitions bucketed by user, with hourly overrides and row revisions."""

import re

import pytest

from tests.support import (
    TASK_FAILURE_ERRORS,
    to_datetime,
    list_data_files,
    make_event,
    make_events_df,
    with_task_failure,
    values,
)
from wearmart.operators.rollup import rollup_hours
from wearmart.periods import HOUR, HourSet, Period
from wearmart.plans.maintenance import compact_months

TEN = to_datetime("2024-01-31 10:00")
ELEVEN = to_datetime("2024-01-31 11:00")
FEBRUARY = to_datetime("2024-02-01")
MARCH = to_datetime("2024-03-01")


def make_usage_df(spark, *hourly_users):
    return rollup_hours(
        make_events_df(
            spark,
            [make_event(ts, user) for ts, users in hourly_users for user in users],
        )
    )


def read_users_by_hour(table, *read_args):
    rows = values(
        table.read(*read_args), "period_start", "user_id", "telemetry_events_count"
    )
    hours = dict.fromkeys(hour for hour, _, _ in rows)
    return {
        hour: "".join(
            user * event_count for ts, user, event_count in rows if ts == hour
        )
        for hour in hours
    }


@pytest.fixture
def table(spark, warehouse):
    """Return a table with two monthly partitions and one hourly partition in a third month."""
    table = warehouse.telemetry_staging
    table.replace(
        make_usage_df(spark, (TEN, "ab"), (ELEVEN, "a"), (FEBRUARY, "ab")),
        Period(end=MARCH),
    )
    table.replace(make_usage_df(spark, (MARCH, "ab")), Period.hour(MARCH))
    return table


def test_user_filter_reads_one_bucket_per_month_plus_uncompacted_hours(table):
    user_df = table.read(users=["a"])
    assert sorted(
        re.search("period_month.*/", file)[0] for file in user_df.inputFiles()
    ) == [
        "period_month=202401/user_bucket=3/",
        "period_month=202402/user_bucket=3/",
        "period_month=202403/period_day=20240301/period_hour=2024030100/",
    ]
    assert values(user_df, "period_start") == [TEN, ELEVEN, FEBRUARY, MARCH]


def test_corrections_to_compacted_month_preserve_existing_files(spark, table):
    files_before = list_data_files(table.path)
    table.replace(
        make_usage_df(spark, (TEN, "c"), (ELEVEN, "x")), HourSet((TEN, FEBRUARY))
    )
    assert read_users_by_hour(table) == {TEN: "c", ELEVEN: "a", MARCH: "ab"}
    table.clear(Period.hour(ELEVEN))
    assert read_users_by_hour(table, Period(end=MARCH), "abc") == {TEN: "c"}
    assert files_before < list_data_files(table.path)


def test_replace_can_span_compacted_and_uncompacted_months(spark, table):
    table.replace(
        make_usage_df(spark, (ELEVEN, "c"), (MARCH, "d")), Period(ELEVEN, MARCH + HOUR)
    )
    assert read_users_by_hour(table) == {TEN: "ab", ELEVEN: "c", MARCH: "d"}


def test_row_revisions_apply_until_their_hour_is_rebuilt(spark, table):
    files_before = list_data_files(table.path)
    hours = HourSet((TEN, MARCH))
    table.revise(make_usage_df(spark, (TEN, "aaac"), (MARCH, "bb")), hours)
    table.revise(make_usage_df(spark, (TEN, "aa")), hours)
    assert read_users_by_hour(table, hours) == {
        TEN: "aabc",
        MARCH: "abb",
    } and files_before < list_data_files(table.path)
    table.replace(make_usage_df(spark, (MARCH, "b")), Period.hour(MARCH))
    assert table.settle() == HourSet((TEN,))
    assert (
        read_users_by_hour(table, hours) == {TEN: "aabc", MARCH: "b"}
        and not table.settle()
    )


def test_compaction_merges_corrections_and_preserves_other_months(spark, table):
    table.replace(
        make_usage_df(spark, (TEN, "c"), (FEBRUARY, "d")), HourSet((TEN, FEBRUARY))
    )
    compact_months(table, Period(start=FEBRUARY))
    assert read_users_by_hour(table) == {
        TEN: "c",
        ELEVEN: "a",
        FEBRUARY: "d",
        MARCH: "ab",
    }
    assert all(
        "user_bucket" in file
        for file in table.read(Period(start=FEBRUARY)).inputFiles()
    )
    with pytest.raises(ValueError, match="whole months"):
        compact_months(table, Period(start=TEN))


def test_failed_overwrite_leaves_table_unchanged(spark, table):
    users_before = read_users_by_hour(table)
    with pytest.raises(TASK_FAILURE_ERRORS):
        table.replace(with_task_failure(make_usage_df(spark, (TEN, "c"))))
    assert read_users_by_hour(table) == users_before
