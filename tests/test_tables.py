"""Tests for table overwrite semantics, partition isolation and recovery from failed writes."""

import shutil
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    TASK_FAILURE_ERRORS,
    to_datetime,
    customer,
    make_customers_df,
    list_data_files,
    make_event,
    make_events_df,
    with_task_failure,
    values,
)
from wearmart.folders import Folder
from wearmart.operators.rollup import rollup_hours
from wearmart.periods import HOUR, HourSet, Period
from wearmart.schemas import CUSTOMERS, HOURLY_USAGE, DEVICE_KEY
from wearmart.scratch import CHECKPOINT_DIR, materialize, scratch_path, scratch_scope
from wearmart.sources.tables import BatchTable, KeyedTable, Table, VersionedTable
from wearmart.sources.time_table import GRAINS, TimePartitionedTable

TEN = to_datetime("2024-01-31 10:00")
ELEVEN = to_datetime("2024-01-31 11:00")
NEXT_MONTH = to_datetime("2024-02-01 00:00")


def make_usage_df(spark, *rows):
    return rollup_hours(
        make_events_df(spark, [make_event(ts, user) for ts, user in rows])
    )


def make_usage_table(warehouse, grain):
    path = warehouse.location("usage")
    sort_columns = [*DEVICE_KEY, "period_start"]
    return TimePartitionedTable(
        warehouse.spark, path, HOURLY_USAGE, "period_start", sort_columns, grain
    )


def read_stored_rows(table):
    return values(table.read(), "period_start", "user_id")


@pytest.fixture(params=GRAINS)
def table(spark, warehouse, request):
    table = make_usage_table(warehouse, request.param)
    table.replace(
        make_usage_df(spark, (TEN, "a"), (TEN, "b"), (ELEVEN, "a"), (NEXT_MONTH, "a"))
    )
    return table


def test_replace_overwrites_only_target_hour(spark, table):
    february_files = list_data_files(f"{table.path}/period_month=202402")
    table.replace(
        make_usage_df(spark, (TEN, "c"), (NEXT_MONTH, "stray")), Period.hour(TEN)
    )
    assert read_stored_rows(table) == [(TEN, "c"), (ELEVEN, "a"), (NEXT_MONTH, "a")]
    assert list_data_files(f"{table.path}/period_month=202402") == february_files


def test_replace_range_clears_hours_without_new_rows(spark, table):
    table.replace(
        make_usage_df(spark, (ELEVEN, "c")), Period(ELEVEN, NEXT_MONTH + HOUR)
    )
    assert read_stored_rows(table) == [(TEN, "a"), (TEN, "b"), (ELEVEN, "c")]


def test_writing_new_hour_preserves_existing_files(spark, table):
    files_before = list_data_files(table.path)
    table.replace(
        make_usage_df(spark, (ELEVEN + HOUR, "a")), Period.hour(ELEVEN + HOUR)
    )
    assert files_before < list_data_files(table.path)


def test_replace_non_contiguous_hours_preserves_hours_between(spark, table):
    table.replace(
        make_usage_df(spark, (TEN, "c"), (ELEVEN, "stray")), HourSet((TEN, NEXT_MONTH))
    )
    assert read_stored_rows(table) == [(TEN, "c"), (ELEVEN, "a")]


def test_single_hour_operations_do_not_list_other_month_partitions(spark, table):
    # Deliberately break the partition layout so that listing February fails.
    invalid_file = Path(table.path) / "period_month=202402/stray=1/part.parquet"
    invalid_file.parent.mkdir()
    invalid_file.write_text("not Parquet")
    table.replace(make_usage_df(spark, (TEN, "c")), Period.hour(TEN))
    assert values(table.read(Period.hour(TEN)), "user_id") == ["c"]
    with pytest.raises(TASK_FAILURE_ERRORS):
        table.scan()


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.mart.read()


def test_greatest_handles_cleared_partitions(spark, table):
    table.append(make_usage_df(spark, *[(ELEVEN, "b")] * 3, *[(NEXT_MONTH, "b")] * 7))
    table.clear(Period.hour(NEXT_MONTH))
    assert table.greatest("telemetry_events_count") == 3


def test_failed_replace_leaves_table_unchanged(spark, table):
    rows_before = read_stored_rows(table)
    with pytest.raises(TASK_FAILURE_ERRORS):
        table.replace(
            with_task_failure(make_usage_df(spark, (TEN, "c"))), Period.hour(TEN)
        )
    assert read_stored_rows(table) == rows_before


def test_table_retains_partition_grain_and_reads_as_plain_parquet(
    spark, warehouse, table
):
    table.clear(Period.hour(NEXT_MONTH))
    assert make_usage_table(warehouse, "day").grain == table.grain
    assert values(spark.read.parquet(table.path), "period_month") == [202401] * 3


def test_files_are_sorted_with_disjoint_key_ranges(spark, warehouse):
    rows = [(TEN + i % 5 * HOUR, f"u{i * 37 % 200:03d}") for i in range(600)]
    table = make_usage_table(warehouse, "month")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.replace(make_usage_df(spark, *rows))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sort_columns = [*DEVICE_KEY, "period_start"]
    keys_per_file = sorted(
        [
            tuple(row.values())
            for row in pq.read_table(file, columns=sort_columns).to_pylist()
        ]
        for file in Path(table.path).rglob("*.parquet")
    )
    assert len(keys_per_file) > 1 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert all(
        prev_keys[-1] < next_keys[0] for prev_keys, next_keys in pairwise(keys_per_file)
    )


def test_append_does_not_commit_orphaned_task_output(spark, tmp_path):
    table = Table(spark, tmp_path, CUSTOMERS)
    table.append(make_customers_df(spark, [customer("a")]))
    orphaned_task_dir = tmp_path / "_temporary/0/task_202401010000_0001_m_000000"
    orphaned_task_dir.mkdir(parents=True)
    shutil.copy(
        next(tmp_path.glob("*.parquet")), orphaned_task_dir / "part-left.parquet"
    )
    table.append(make_customers_df(spark, [customer("b")]))
    assert values(table.read(), "user_id") == ["a", "b"]


def test_write_batch_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, tmp_path, CUSTOMERS)
    for batch_id, user in [(0, "a"), (1, "b"), (1, "b")]:
        table.write_batch(make_customers_df(spark, [customer(user)]), batch_id)
    assert values(table.read(), "user_id") == ["a", "b"]


def test_failed_replace_keeps_previous_version_active(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, CUSTOMERS)
    assert table.read().collect() == []
    table.replace(make_customers_df(spark, [customer("old")]))
    with pytest.raises(TASK_FAILURE_ERRORS):
        table.replace(with_task_failure(table.read()))
    assert values(table.read(), "user_id") == ["old"]
    table.replace(make_customers_df(spark, [customer("new")]))
    assert values(VersionedTable(spark, tmp_path, CUSTOMERS).read(), "user_id") == [
        "new"
    ]


def test_cleanup_removes_only_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, tmp_path, CUSTOMERS).replace(
        make_customers_df(spark, [customer("earlier")])
    )
    table = VersionedTable(spark, tmp_path, CUSTOMERS)
    for user in "abcd":
        table.replace(make_customers_df(spark, [customer(user)]))
    assert [values(v.read(), "user_id") for v in table.all_versions()] == [
        ["earlier"],
        ["c"],
        ["d"],
    ]


def test_repeated_publish_retains_two_versions(spark, warehouse):
    for users in ("a", "b", "c", ""):
        warehouse.publish("people", make_customers_df(spark, map(customer, users)))
    assert len(list(Path(warehouse.location("people")).glob("version-*"))) == 2
    assert warehouse.published("people").columns == CUSTOMERS.names


def test_merge_preserves_existing_files_and_compacts_at_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wearmart.sources.tables.CHANGES_PER_COMPACTION", 3)
    table = KeyedTable(spark, tmp_path, CUSTOMERS, DEVICE_KEY)
    table.replace(make_customers_df(spark, [customer("a"), customer("b")]))
    for name, expected_version in [("Bea", 0), ("Bo", 0), ("Britt", 1)]:
        files_before = list_data_files(tmp_path)
        table.merge(make_customers_df(spark, [customer("b", name=name)]))
        assert values(table.read(), "client_name") == ["Ann", name]
        assert table.version() == expected_version and files_before < list_data_files(
            tmp_path
        )


def test_folder_protects_preexisting_files(spark, tmp_path):
    (tmp_path / "found").touch()
    folder = Folder(spark, tmp_path)
    with pytest.raises(PermissionError):
        folder.discard("found")
    with pytest.raises(FileExistsError):
        folder.make_folder("found")


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = scratch_path(spark, "test")
    assert path.startswith(
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_scope_removes_files_on_exit(spark):
    with scratch_scope(spark):
        (file,) = materialize(
            make_customers_df(spark, [customer()]), "test"
        ).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
    assert not Path(file.removeprefix("file:")).exists()
