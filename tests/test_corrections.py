"""Test that streaming mart corrections minimize shuffles per micro-batch."""

from functools import partial

from tests.support import (
    InMemorySources,
    customer,
    make_event,
    get_shuffle_keys,
    values,
    write_table,
)
from wearmart.periods import ALL_TIME, Period
from wearmart.plans.maintenance import backfill
from wearmart.schemas import EVENTS, HOURLY_KEY, DEVICE_KEY
from wearmart.streaming.feeds import run_available_now, read_parquet_stream, replay
from wearmart.streaming.mart import correct_mart

NOON = "2024-01-01 12:00"


def test_totals_and_revisions_each_shuffle_a_batch_once(
    spark, warehouse, written, split_hot_keys
):
    sources = InMemorySources(
        spark, [make_event(NOON, signal=s) for s in (1.0, 2.0, 9.0)], [customer()]
    )
    replay(
        sources.events(ALL_TIME),
        "event_id",
        partial(correct_mart, warehouse, sources=sources),
    )
    assert values(
        warehouse.mart.read(), "telemetry_events_count", "avg_signal_level"
    ) == [(3, 4.0)]
    assert [get_shuffle_keys(df) for df in written["totals"]] == [[HOURLY_KEY]] * 3
    # The second shuffle is on the customer side of the join.
    assert [get_shuffle_keys(df) for df in written["revisions"]] == [
        [DEVICE_KEY, DEVICE_KEY]
    ] * 3


def test_stale_totals_are_ignored_after_backfill(spark, warehouse, tmp_path):
    sources = InMemorySources(spark)
    (landing_dir := tmp_path / "landed").mkdir()

    def ingest_event(row):
        sources.event_rows.append(row)
        write_table(landing_dir / f"{row[0]}.parquet", [row], EVENTS)
        run_available_now(
            correct_mart(
                warehouse, read_parquet_stream(spark, str(landing_dir), EVENTS), sources
            )
        )

    ingest_event(make_event(NOON, signal=1.0))
    sources.event_rows.append(make_event(NOON, signal=2.0))
    backfill(
        warehouse.mart, sources.events(ALL_TIME), sources.customers(), Period.hour(NOON)
    )
    ingest_event(make_event(NOON, signal=9.0))
    assert values(
        warehouse.mart.read(), "telemetry_events_count", "avg_signal_level"
    ) == [(3, 4.0)]
