"""Tests that replaying a table as a stream keeps per-task memory bounded as the table grows."""

import uuid
from functools import partial

from pyspark.sql.functions import spark_partition_id, xxhash64

from tests.support import (
    InMemorySources,
    to_datetime,
    make_event,
    make_events_df,
    values,
)
from wearmart.streaming import monitoring
from wearmart.streaming.feeds import for_each_batch, replay


def is_sorted_when_written(df):
    """Return whether Spark plans a sort when writing ``df`` partitioned by ``piece``."""
    session = df.sparkSession
    table_name = f"pieces_{uuid.uuid4().hex}"
    schema_ddl = df.schema.toDDL()
    session.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet PARTITIONED BY (piece)"
    )
    (plan,) = session.sql(
        f"EXPLAIN INSERT INTO {table_name} TABLE {{rows}}", rows=df
    ).first()
    assert "WriteFiles" in plan
    return "Sort [" in plan


def test_battery_readings_are_split_into_batches_without_sort(
    spark, warehouse, written
):
    levels = {6: 3, 1: 14, 4: 9, 2: 13, 5: 80, 3: 15}
    events_df = make_events_df(
        spark, [make_event(f"2024-01-0{day}", battery=levels[day]) for day in levels]
    )
    job = partial(monitoring.watch_batteries, warehouse, sources=InMemorySources(spark))
    replay(events_df.coalesce(1), "event_ts", job)
    alerts_df = monitoring.low_battery_alerts_table(warehouse).read()
    assert values(alerts_df, "previous_level", "battery_level") == [
        (None, 14),
        (15, 9),
        (80, 3),
    ]
    assert not is_sorted_when_written(*written["waiting"])


def test_inactivity_is_detected_across_batches_written_without_sort(
    spark, warehouse, written
):
    events_df = make_events_df(
        spark, [make_event(f"2024-01-{day}") for day in (21, 10, 16, 11, 20, 15)]
    )
    replay(
        events_df.coalesce(1), "event_ts", partial(monitoring.watch_silences, warehouse)
    )
    alerts_df = monitoring.silence_alerts_table(warehouse).read()
    assert values(alerts_df, "last_event_ts") == [
        to_datetime("2024-01-11"),
        to_datetime("2024-01-16"),
    ]
    assert not is_sorted_when_written(*written["waiting"])


def test_large_batch_is_split_across_small_tasks(spark, warehouse, monkeypatch):
    bytes_per_task, rows_per_task = 64 << 10, []
    monkeypatch.setattr("wearmart.session._TASK_BYTES", bytes_per_task)
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")

    def count_rows(batch_df, _):
        rows_per_task.extend(
            values(batch_df.groupBy(spark_partition_id()).count(), "count")
        )

    # Hash values do not compress, so each row takes at least eight bytes.
    df = spark.range(0, 120_000, 1, 1).withColumn("filler", xxhash64("id"))
    replay(
        df, "id", lambda feed: for_each_batch(feed, warehouse, "count_rows", count_rows)
    )
    assert sum(rows_per_task) == 120_000
    assert max(rows_per_task) <= 2 * bytes_per_task // 8
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size
