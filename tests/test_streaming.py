"""Tests for streaming job output, emission timing and idempotency under micro-batch replay."""

from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import substring
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    InMemorySources,
    to_datetime,
    customer,
    make_customers_df,
    list_data_files,
    make_event,
    make_events_df,
    values,
    write_table,
)
from wearmart import schemas
from wearmart.periods import ALL_TIME, Period
from wearmart.plans.customers import copy_customers, rejected_changes_table
from wearmart.plans.intake import copy_events, inbox_quarantine_table
from wearmart.plans.maintenance import backfill
from wearmart.session import SHUFFLE_PARTITIONS, clone_session
from wearmart.sources.time_table import TimePartitionedTable
from wearmart.streaming import intake, mart, monitoring, requests, takeover
from wearmart.streaming.feeds import (
    run_available_now,
    job_state_dir,
    read_parquet_stream,
    replay,
)

NOON = to_datetime("2024-01-01 12:00")


@pytest.fixture
def sources(spark):
    # Synthetic customer data.
    return InMemorySources(
        spark, customers=[customer("a", name="Ann", email="ann@example.com")]
    )


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that lands rows and runs a job, failing each batch once to force a replay."""
    landing_dir = tmp_path / "landed"
    file_counter = count()
    attempts = []
    landing_dir.mkdir()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, write_batch):
        def write_then_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            attempts.append(batch_id)
            if attempts.count(batch_id) == 1:
                raise InterruptedError("stopped before the commit")

        return original_foreach_batch(writer, write_then_fail_once)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)

    def run(job, rows, schema=schemas.EVENTS):
        write_table(landing_dir / f"{next(file_counter)}.parquet", rows, schema)
        while True:
            try:
                return run_available_now(
                    job(read_parquet_stream(spark, str(landing_dir), schema))
                )
            except StreamingQueryException as error:
                if "stopped before the commit" not in str(error):
                    raise

    yield run
    assert attempts and all(attempts.count(batch_id) == 2 for batch_id in attempts)


def test_writes_closed_hours_with_customer_details_at_close(
    warehouse, sources, deliver
):
    def job(stream_df):
        return mart.maintain_mart(warehouse, stream_df, sources)

    def read_mart_rows():
        columns = [F.hour("period_start"), "crm_client_name", "telemetry_events_count"]
        return values(warehouse.mart.read(), *columns)

    deliver(
        job,
        [
            make_event("2024-01-01 09:10"),
            make_event("2024-01-01 10:10"),
            make_event(NOON),
        ],
    )
    assert read_mart_rows() == [(9, "Ann", 1)]
    sources.customer_rows = [customer("a", name="Anna")]
    late_event = make_event("2024-01-01 09:20")
    on_time_event = make_event("2024-01-01 10:20")
    deliver(job, [late_event, on_time_event, make_event("2024-01-01 13:00")])
    assert read_mart_rows() == [(9, "Ann", 1), (10, "Anna", 2)]


def test_evicts_state_for_closed_hours(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landed"
    make_events_df(
        spark, [make_event(f"2024-01-01 {hour:02d}:30") for hour in range(10)]
    ).write.parquet(str(landing_dir))
    writer = mart.stage_closed_hours(
        warehouse, read_parquet_stream(spark, str(landing_dir), schemas.EVENTS)
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    assert warehouse.telemetry_staging.read().count() == 7


def test_replay_uses_multiple_batches_and_default_parallelism_for_state(
    spark, warehouse
):
    cluster_session = clone_session(spark, {SHUFFLE_PARTITIONS: "5000"})
    events_df = make_events_df(cluster_session, [make_event(NOON) for _ in range(9)])
    replay(
        events_df,
        "event_id",
        partial(monitoring.track_devices, warehouse),
        has_state=True,
    )
    checkpoint_dir = Path(job_state_dir(warehouse, "track_devices")) / "checkpoint"
    assert len(list(checkpoint_dir.glob("commits/[0-9]*"))) == 3
    assert (
        len(list(checkpoint_dir.glob("state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert cluster_session.conf.get(SHUFFLE_PARTITIONS) == "5000"


def test_late_events_update_only_affected_rows(warehouse, sources, deliver):
    def job(stream_df):
        return mart.correct_mart(warehouse, stream_df, sources)

    deliver(
        job,
        [
            make_event(NOON, signal=1.0),
            make_event(NOON, signal=2.0),
            make_event(NOON, "b", signal=7.0),
        ],
    )
    deliver(job, [make_event(NOON, signal=9.0), make_event("2000-01-01", "c")])
    mart_df = warehouse.mart.read()
    assert values(mart_df, "user_id", "telemetry_events_count", "avg_signal_level") == [
        ("a", 3, 4.0),
        ("b", 1, 7.0),
        ("c", 1, 0.0),
    ]


@pytest.fixture
def filled(warehouse, sources):
    """Populate the mart and telemetry staging from noon events: three for user a, one for b."""
    sources.event_rows = [
        *(make_event(NOON, signal=s) for s in (1.0, 2.0, None)),
        make_event(NOON, "b"),
    ]
    backfill(warehouse.mart, sources.events(ALL_TIME), sources.customers())
    warehouse.telemetry_staging.replace(warehouse.mart.read())
    return warehouse


@pytest.mark.parametrize("name", [mart.MART_JOB, mart.STAGING_JOB])
def test_late_event_does_not_overwrite_existing_hour(filled, sources, deliver, name):
    job, table = {
        mart.MART_JOB: (
            partial(mart.maintain_mart, filled, sources=sources),
            filled.mart,
        ),
        mart.STAGING_JOB: (
            partial(mart.stage_closed_hours, filled),
            filled.telemetry_staging,
        ),
    }[name]
    deliver(
        job,
        [
            make_event(NOON),
            make_event("2024-01-01 13:00", "c"),
            make_event("2024-01-01 16:00", "d"),
        ],
    )
    columns = ["user_id", "telemetry_events_count"]
    assert values(table.read(), *columns) == [("a", 3), ("b", 1), ("c", 1)]
    assert values(mart.deferred_usage_table(filled, name).read(), *columns) == [
        ("a", 1)
    ]


@pytest.mark.parametrize("batches_per_compaction", [1, 24])
def test_late_events_update_backfilled_row(
    filled, sources, deliver, monkeypatch, batches_per_compaction
):
    monkeypatch.setattr(mart, "CHANGES_PER_COMPACTION", batches_per_compaction)
    files_before = list_data_files(filled.mart.path)
    for signal, expected_row in [(9.0, ("a", 4, 4.0)), (0.0, ("a", 5, 3.0))]:
        sources.event_rows.append(late_event := make_event(NOON, signal=signal))
        deliver(partial(mart.correct_mart, filled, sources=sources), [late_event])
        rows = values(
            filled.mart.read(), "user_id", "telemetry_events_count", "avg_signal_level"
        )
        assert rows == [expected_row, ("b", 1, 0.0)] and files_before < list_data_files(
            filled.mart.path
        )


def test_correction_fails_when_source_events_are_missing(spark, filled, sources):
    sources.event_rows = sources.event_rows[2:]
    job = partial(mart.correct_mart, filled, sources=sources)
    with pytest.raises(
        StreamingQueryException, match="too few events for 1 stored rows"
    ):
        replay(make_events_df(spark, [make_event(NOON)]), "event_id", job)
    assert values(filled.mart.read(), "telemetry_events_count") == [1, 3]


def test_error_rates_include_customers_added_after_job_creation(
    spark, warehouse, sources, tmp_path
):
    (landing_dir := tmp_path / "landed").mkdir()
    stream_df = read_parquet_stream(spark, str(landing_dir), schemas.EVENTS)
    job = monitoring.watch_error_rates(warehouse, stream_df, sources)
    sources.customer_rows = [customer("new", country="SE")]
    write_table(
        landing_dir / "0.parquet",
        [make_event(NOON, "new"), make_event("2024-01-02")],
        schemas.EVENTS,
    )
    run_available_now(job)
    assert (
        values(monitoring.error_rates_table(warehouse).read(), "country") == ["SE"] * 4
    )


def test_deduplicates_messages_across_batches(warehouse, deliver):
    def job(stream_df):
        return intake.ingest_messages(warehouse, stream_df)

    valid_row = (1, NOON, *make_event(NOON)[1:])
    invalid_row = (2, NOON, *make_event(None)[1:])
    deliver(job, [valid_row, invalid_row], schemas.INBOX)
    deliver(job, [valid_row, invalid_row, (3, *valid_row[1:])], schemas.INBOX)
    assert values(intake.accepted_messages_table(warehouse).read(), "message_id") == [
        1,
        3,
    ]
    assert values(inbox_quarantine_table(warehouse).read(), "message_id") == [2]


def test_applies_customer_changes_exactly_once(warehouse, deliver):
    def job(stream_df):
        return intake.maintain_customers(warehouse, stream_df)

    deliver(
        job,
        [(1, 1, NOON, *customer("a")), (2, 1, NOON, *customer("b"))],
        schemas.CUSTOMER_CHANGES,
    )
    deliver(
        job,
        [(3, 2, NOON, *customer("a")), (4, 3, NOON, *customer(None))],
        schemas.CUSTOMER_CHANGES,
    )
    assert values(warehouse.customers.read(), "user_id", "last_change_id") == [
        ("a", 3),
        ("b", 2),
    ]
    assert values(rejected_changes_table(warehouse).read(), "change_id") == [4]


def test_late_event_fills_nulls_without_overwriting_device_state(warehouse, deliver):
    def job(stream_df):
        return monitoring.track_devices(warehouse, stream_df)

    deliver(job, [make_event(NOON, kind="error", signal=5.0)])
    deliver(job, [make_event("2024-01-01 08:00", signal=9.0, battery=40)])
    assert monitoring.device_state_table(warehouse).read().collect() == [
        ("a", "p1", NOON, "error", 5.0, None, 40, 2)
    ]


def test_alerts_once_while_battery_stays_low(warehouse, sources, deliver):
    def job(stream_df):
        return monitoring.watch_batteries(warehouse, stream_df, sources)

    for levels in ([14, None], [13, 15], [-1]):
        deliver(job, [make_event(NOON, battery=level) for level in levels])
    alerts_df = monitoring.low_battery_alerts_table(warehouse).read()
    assert values(alerts_df, "previous_level", "battery_level", "crm_email") == [
        (None, 14, "ann@example.com"),
        (15, -1, "ann@example.com"),
    ]


def test_computes_battery_alerts_and_state_in_single_pass(
    warehouse, sources, deliver, written
):
    job = partial(monitoring.watch_batteries, warehouse, sources=sources)
    deliver(job, [make_event(NOON, battery=level) for level in (40, 9, 8)])
    plans = [
        df._jdf.queryExecution().analyzed() for dfs in written.values() for df in dfs
    ]
    # A micro-batch appears in the query plan as a LogicalRDD.
    assert sum("LogicalRDD" in plan.toString() for plan in plans) == 1
    assert values(
        monitoring.low_battery_alerts_table(warehouse).read(), "battery_level"
    ) == [9]


@pytest.mark.parametrize("hot", [False, True])
def test_tracks_latest_battery_level_with_ties_duplicates_and_nulls(
    warehouse, sources, deliver, request, hot
):
    if hot:
        request.getfixturevalue("split_hot_keys")
    job = partial(monitoring.watch_batteries, warehouse, sources=sources)
    schema = schemas.EVENTS.toNullable()
    duplicate_event = make_event(NOON, "b", battery=7)
    first_batch = [make_event(NOON, battery=level) for level in (90, 30, None)]
    first_batch += [
        make_event("2024-01-01 08:00", battery=60),
        duplicate_event,
        duplicate_event,
    ]
    first_batch += [
        make_event(NOON, None, battery=50),
        make_event(None, "c", battery=20),
    ]
    deliver(job, first_batch, schema)
    deliver(job, [], schema)
    deliver(
        job,
        [make_event("2024-01-02", user, battery=5) for user in ("a", "b", "c", None)],
        schema,
    )
    alerts_df = monitoring.low_battery_alerts_table(warehouse).read()
    assert values(alerts_df, "user_id", "previous_level", "battery_level") == [
        (None, 50, 5),
        ("a", 30, 5),
        ("b", None, 7),
        ("c", 20, 5),
    ]


def test_inactivity_alert_fires_once_when_another_device_advances_event_time(
    warehouse, deliver
):
    def job(stream_df):
        return monitoring.watch_silences(warehouse, stream_df)

    def read_alerted_users():
        return values(monitoring.silence_alerts_table(warehouse).read(), "user_id")

    deliver(job, [make_event(NOON, "quiet"), make_event("2024-01-03 12:00", "busy")])
    assert read_alerted_users() == []
    deliver(job, [make_event("2024-01-03 12:00:00.000001", "busy")])
    assert read_alerted_users() == ["quiet"]
    deliver(job, [make_event("2024-01-04", "quiet")])
    assert read_alerted_users() == ["quiet"]


def test_serves_each_request_once_in_requested_format(
    spark, warehouse, sources, deliver
):
    def job(stream_df):
        return requests.serve_requests(warehouse, stream_df)

    backfill(
        warehouse.mart, make_events_df(spark, [make_event(NOON)]), sources.customers()
    )
    # Synthetic token claims.
    claims = '{"preferred_username": "a"}'
    formats = [None, "json", "csv", "pdf"]
    deliver(
        job,
        [(i, NOON, claims, None, None, fmt) for i, fmt in enumerate(formats)],
        schemas.REPORT_REQUESTS,
    )
    responses = values(
        requests.read_served_reports(warehouse), "request_id", substring("body", 1, 12)
    )
    assert responses == [(0, '{"user_id":"'), (1, '{"user_id":"'), (2, "period_start")]
    rejected_df = requests.rejected_requests_table(warehouse).read()
    assert values(rejected_df, "request_id", "reason") == [(3, "unknown format")]


def make_message(message_id, ts, user="a", signal=None):
    return (
        message_id,
        NOON,
        to_datetime(ts),
        user,
        "p1",
        "movement",
        signal,
        None,
        None,
    )


def make_customer_change(change_id, batch_id, user, name):
    return (change_id, batch_id, NOON, *customer(user, name=name))


@pytest.fixture
def take_over(spark, warehouse, tmp_path, deliver):
    """Seed the warehouse and return a helper that streams in messages and customer changes."""
    rows = [
        make_event("2024-01-01 09:10", signal=signal) for signal in (10.0, None, 20.0)
    ]
    rows += [
        make_event("2024-01-01 09:20", "b"),
        make_event("2023-12-31 08:00"),
        make_event(NOON, "c"),
    ]
    events_df = make_events_df(spark, rows)
    customers_df = make_customers_df(spark, [customer("a"), customer("b")])
    backfill(warehouse.mart, events_df, customers_df)
    copy_events(warehouse, events_df)
    copy_customers(warehouse, customers_df)
    landing_dir = tmp_path / "writes"
    file_counter = count()
    landing_dir.mkdir()

    def job(inbox_df):
        changes_df = read_parquet_stream(
            spark, str(landing_dir), schemas.CUSTOMER_CHANGES
        )
        return takeover.maintain_warehouse(warehouse, inbox_df, changes_df)

    def run(messages, changes):
        write_table(
            landing_dir / f"{next(file_counter)}.parquet",
            changes,
            schemas.CUSTOMER_CHANGES,
        )
        deliver(job, messages, schemas.INBOX)

    return run


def test_takeover_updates_affected_rows_once_without_data_loss(
    warehouse, take_over, monkeypatch
):
    def read_mart_rows():
        columns = ["crm_client_name", "telemetry_events_count", "avg_signal_level"]
        return values(
            warehouse.mart.read(), "user_id", F.hour("period_start"), *columns
        )

    backfilled_files = list_data_files(warehouse.mart.path)
    late_message = make_message(1, "2024-01-01 09:50", signal=60.0)
    messages = [late_message, late_message, make_message(2, NOON, user=None)]
    duplicate_key_changes = [
        make_customer_change(2, 2, "b", "Bo"),
        make_customer_change(3, 2, "b", "Bob"),
    ]
    changes = [make_customer_change(1, 1, "a", "Anna"), *duplicate_key_changes]
    take_over(messages, changes)
    unaffected_row = ("b", 9, "Ann", 1, 0)
    user_a_rows = [("a", 8, "Anna", 1, 0), ("a", 9, "Anna", 4, 30)]
    assert read_mart_rows() == [*user_a_rows, unaffected_row, ("c", 12, "", 1, 0)]
    assert backfilled_files < list_data_files(warehouse.mart.path)

    monkeypatch.setattr(takeover, "CHANGES_PER_COMPACTION", 2)
    take_over(
        [],
        [
            make_customer_change(4, 3, "a", "Anne"),
            make_customer_change(5, 3, "c", "Cy"),
        ],
    )
    assert not warehouse.mart.revised_hours()
    compacted_files = list_data_files(warehouse.mart.path)
    take_over(messages, changes)
    user_a_rows = [("a", 8, "Anne", 1, 0), ("a", 9, "Anne", 4, 30)]
    assert read_mart_rows() == [*user_a_rows, unaffected_row, ("c", 12, "Cy", 1, 0)]
    assert list_data_files(warehouse.mart.path) == compacted_files

    event_ids = values(warehouse.events.read(), "event_id")
    assert len(event_ids) == len(set(event_ids)) == 7
    assert values(inbox_quarantine_table(warehouse).read(), "missing_column") == [
        "user_id"
    ]
    assert (
        values(rejected_changes_table(warehouse).read(), "reason")
        == ["repeated_key"] * 2
    )


def test_takeover_fails_until_missing_events_are_restored(spark, warehouse, take_over):
    messages = [make_message(1, NOON, "c")]
    warehouse.events.clear(Period.hour(NOON))
    with pytest.raises(StreamingQueryException, match="too few events for 1 hours"):
        take_over(messages, [])
    assert warehouse.events.read().count() == 5

    copy_events(
        warehouse, make_events_df(spark, [make_event(NOON, "c")]), Period.hour(NOON)
    )
    take_over(messages, [])
    assert values(warehouse.mart.read(users=["c"]), "telemetry_events_count") == [2]


def test_takeover_applies_message_and_change_to_same_row_in_large_batch(
    warehouse, take_over, split_hot_keys
):
    other_changes = [make_customer_change(i, 1, f"u{i}", "Uma") for i in range(300)]
    take_over([make_message(1, "2024-01-01 09:50", signal=60.0)], [])
    take_over(
        [make_message(2, "2024-01-01 09:55")],
        [*other_changes, make_customer_change(300, 1, "a", "Anna")],
    )
    columns = [
        "user_id",
        "crm_client_name",
        "telemetry_events_count",
        "avg_signal_level",
    ]
    assert values(warehouse.mart.read(), *columns) == [
        ("a", "Anna", 1, 0),
        ("a", "Anna", 5, 30),
        ("b", "Ann", 1, 0),
        ("c", "", 1, 0),
    ]


def test_takeover_rereads_mart_only_for_already_ingested_messages(
    warehouse, take_over, written
):
    def reads_mart(df):
        return any(warehouse.mart.path in file for file in df.inputFiles())

    first = make_message(1, "2024-01-01 09:50")
    second = make_message(2, "2024-01-01 09:55", "b")
    take_over(
        [first, first, make_message(3, None), make_message(4, NOON, user=None)], []
    )
    first_attempt_df, replayed_df = written["recounted"]
    assert not reads_mart(first_attempt_df) and reads_mart(replayed_df)

    take_over([first, second], [])
    columns = ["user_id", "telemetry_events_count"]
    assert values(warehouse.mart.read(), *columns) == [
        ("a", 1),
        ("a", 4),
        ("b", 2),
        ("c", 1),
    ]
    *_, revisions_table = warehouse.mart.stored_tables()
    assert values(revisions_table.read(), *columns) == [("a", 4), ("b", 2)]
    assert values(inbox_quarantine_table(warehouse).read(), "message_id") == [3, 4]


@pytest.mark.parametrize("grain", ["hour", "day"])
def test_takeover_pushes_down_event_count_for_hourly_partitions(
    spark, warehouse, sources, grain, monkeypatch
):
    path = warehouse.location("telemetry_events")
    TimePartitionedTable(
        spark, path, schemas.STORED_EVENTS, "event_ts", [], grain
    ).create()
    events_df = make_events_df(
        spark, [make_event(NOON), make_event(NOON, "b"), make_event("2024-03-10 02:30")]
    )
    backfill(warehouse.mart, events_df, sources.customers())
    copy_events(warehouse, events_df)
    copy_customers(warehouse, sources.customers())
    plans, original_count = [], type(events_df).count

    def capture_plan_and_count(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_count(df)

    monkeypatch.setattr(type(events_df), "count", capture_plan_and_count)
    takeover._validate_mart_sources(warehouse)
    assert any("PushedAggregation: [COUNT(*)]" in plan for plan in plans) == (
        grain == "hour"
    )

    copy_events(warehouse, events_df.filter("user_id = 'b'"))
    with pytest.raises(mart.MissingReadingsError, match="too few events for 2 hours"):
        takeover._validate_mart_sources(warehouse)
