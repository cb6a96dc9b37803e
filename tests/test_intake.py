"""Tests for event seeding, inbox ingestion and archive imports."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from tests.support import (
    assert_matches_sql,
    to_datetime,
    customer,
    make_customers_df,
    make_event,
    make_events_df,
    values,
)
from wearmart.operators.frames import create_literal_df
from wearmart.operators.intake import (
    generate_events,
    assign_seed_event_counts,
    with_unique_ids,
)
from wearmart.periods import to_utc
from wearmart.plans import intake
from wearmart.queries.intake import (
    LOADED_MESSAGES_SQL,
    SEEDED_READINGS_SQL,
    inbox_load,
    seed_telemetry,
)
from wearmart.schemas import ARCHIVE, EVENTS, INBOX, REQUIRED_READING_COLUMNS
from wearmart.sources.files import FileSources

NOON = to_datetime("2024-02-05 12:00")


def make_message(message_id, **overrides):
    return (message_id, NOON, *make_event(**{"ts": NOON, **overrides})[1:])


def test_seeded_events_match_sql_and_have_unique_ids(spark, data_dir):
    seeded_df = seed_telemetry(spark, data_dir)
    assert_matches_sql(seeded_df.drop("event_id"), SEEDED_READINGS_SQL, data_dir)
    ids = values(seeded_df, "event_id")
    assert ids[0] > 0 and len(set(ids)) == len(ids)


def test_seeding_defaults_to_current_time_and_never_reuses_ids(spark, warehouse):
    for anchor_ts in (NOON, None):
        intake.seed_events(warehouse, make_customers_df(spark, [customer()]), anchor_ts)
    seeded_df = warehouse.events.read()
    id_count, latest_ts = seeded_df.agg(
        count_distinct("event_id"), F.max("event_ts")
    ).first()
    assert id_count == 240
    assert timedelta(0) < to_utc(datetime.now(UTC)) - latest_ts < timedelta(minutes=10)


def test_seeding_is_distributed_across_partitions(spark):
    customers_df = make_customers_df(spark, [customer(f"u{i}") for i in range(200)])
    events_df = generate_events(assign_seed_event_counts(customers_df), NOON)
    assert (
        max(values(events_df.groupBy(spark_partition_id()).count(), "count"))
        < 200 * 120 / 4
    )


def test_loaded_messages_get_ids_above_max_event_id(spark, data_dir):
    loaded_df = inbox_load(spark, data_dir)
    assert_matches_sql(loaded_df.drop("event_id"), LOADED_MESSAGES_SQL, data_dir)
    ids = values(loaded_df, "event_id")
    assert (
        ids[0] > FileSources(spark, data_dir).events().agg(F.max("event_id")).first()[0]
    )
    assert len(set(ids)) == len(ids)


def test_ids_are_independent_of_partitioning(spark):
    single_df, multi_df = (
        with_unique_ids(spark.range(500).repartition(n), "new", ["id"]) for n in (1, 7)
    )
    assert values(single_df, "id", "new") == values(multi_df, "id", "new")


def test_inbox_rerun_appends_only_new_messages(spark, warehouse):
    first_batch = [
        make_message(1),
        make_message(1),
        make_message(2, user=None, kind=None),
    ]
    for batch in (first_batch, first_batch + [make_message(3)]):
        intake.load_inbox(warehouse, create_literal_df(spark, batch, INBOX))
    assert [
        m for _, m in values(warehouse.events.read(), "event_id", "message_id")
    ] == [1, 3]
    quarantined_df = intake.inbox_quarantine_table(warehouse).read()
    assert values(quarantined_df, "message_id", "missing_column") == [(2, "user_id")]


def test_archive_import_is_insert_only_and_idempotent(spark, warehouse):
    intake.copy_events(
        warehouse, make_events_df(spark, [(1, *make_event(NOON, "stored")[1:])])
    )
    # Synthetic export lines; the last three are deliberately malformed.
    raw_lines = [
        "1,2024-02-05 12:00:00,imported,p,movement,,,",
        '2,2024-02-05 12:00:00,"new, quoted",p,movement,,,',
        "3,2024-02-05 12:00:00,u,p,movement,n/a,,",
        "4,2024-02-05 12:00:00,,p,movement,,,",
        "5,2024-02-05 12:0",
    ]
    lines_df = create_literal_df(
        spark, [(i, "day.csv", line) for i, line in enumerate(raw_lines)], ARCHIVE
    )
    for expected_status in ("loaded", "duplicate"):
        statuses = dict(
            values(intake.import_archive(warehouse, lines_df), "line_id", "status")
        )
        assert (statuses[0], statuses[1]) == ("duplicate", expected_status)
        assert values(warehouse.events.read(), "user_id") == ["new, quoted", "stored"]
        quarantined_df = intake.archive_quarantine_table(warehouse).read()
        assert values(quarantined_df, "file_name", "raw_line", "reason") == [
            ("day.csv", raw_lines[2], "unreadable signal_level"),
            ("day.csv", raw_lines[3], "missing user_id"),
            ("day.csv", raw_lines[4], "not a record of 8 fields"),
        ]


def test_deduplication_accounts_for_every_input_event(spark, warehouse):
    rows = [
        make_event(NOON),
        make_event(NOON),
        make_event(NOON),
        make_event(NOON, battery=1),
    ]
    ids = [row[0] for row in rows]
    duplicates_df = intake.deduplicate_events(warehouse, make_events_df(spark, rows))
    assert values(duplicates_df, "event_id", "kept_event_id") == [
        (ids[1], ids[0]),
        (ids[2], ids[0]),
    ]
    distinct_df = intake.distinct_events_table(warehouse).read()
    assert values(distinct_df, *EVENTS.names) == [rows[0], rows[3]]


def test_audit_stores_null_violations_with_all_missing_columns(spark, warehouse):
    inbox_df = create_literal_df(
        spark, [make_message(1, user=""), make_message(2, ts=None, kind=None)], INBOX
    )
    intake.audit_required_columns(
        warehouse, {"inbox": (inbox_df, REQUIRED_READING_COLUMNS)}
    )
    violations_df = warehouse.published("inbox_null_violations")
    assert values(violations_df, "message_id", "missing_columns") == [
        (2, ["event_ts", "event_type"])
    ]
