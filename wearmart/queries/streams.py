"""Queries that replay source tables through streaming jobs, restarting them between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearmart.plans.customers import copy_customers
from wearmart.plans.intake import copy_events, inbox_quarantine_table
from wearmart.plans.maintenance import backfill
from wearmart.queries import sql_parts as sql
from wearmart.queries.workspace import create_backfilled_warehouse, create_warehouse
from wearmart.session import run_in_parallel
from wearmart.sources.files import FileSources
from wearmart.streaming import intake, mart, monitoring, requests, takeover
from wearmart.streaming.feeds import replay, replay_tables

_WATERMARK = "(SELECT max(event_ts) - INTERVAL 2 HOUR FROM telemetry_events)"


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events in event-time order, and return hourly rollups finalized by the watermark."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    job = partial(mart.stage_closed_hours, warehouse)
    replay(sources.events(), "event_ts", job, has_state=True)
    return warehouse.telemetry_staging.read()


STREAM_HOURLY_ROLLUP_SQL = f"FROM {sql.HOURLY} WHERE period_end <= {_WATERMARK}"


def stream_mart_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events in event-time order, and return mart rows finalized by the watermark."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    job = partial(mart.maintain_mart, warehouse, sources=sources)
    replay(sources.events(), "event_ts", job, has_state=True)
    return warehouse.mart.read()


STREAM_MART_UPKEEP_SQL = f"FROM {sql.MART} WHERE period_end <= {_WATERMARK}"


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events in arrival order, and return the mart corrected for out-of-order events."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    replay(
        sources.events(),
        "event_id",
        partial(mart.correct_mart, warehouse, sources=sources),
    )
    return warehouse.mart.read()


STREAM_LATE_CORRECTIONS_SQL = f"FROM {sql.MART}"


def stream_inbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inbox messages, and return the union of accepted and quarantined messages."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    replay(sources.inbox(), "received_at", partial(intake.ingest_messages, warehouse))
    accepted = intake.accepted_messages_table(warehouse)
    quarantined = inbox_quarantine_table(warehouse)
    return accepted.read().unionByName(quarantined.read(), allowMissingColumns=True)


STREAM_INBOX_INGEST_SQL = """
SELECT DISTINCT *,
    CASE WHEN event_ts IS NULL THEN 'event_ts' WHEN user_id IS NULL THEN 'user_id'
        WHEN prosthesis_id IS NULL THEN 'prosthesis_id' WHEN event_type IS NULL THEN 'event_type'
    END AS missing_column
FROM telemetry_inbox"""


def stream_crm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of customer changes into a copy of the customer table, and return it."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    copy_customers(warehouse, sources.customers())
    replay(
        sources.customer_changes(),
        "batch_id",
        partial(intake.maintain_customers, warehouse),
    )
    return warehouse.customers.read()


STREAM_CRM_UPSERT_SQL = f"FROM {sql.UPSERTED_CUSTOMERS}"


def stream_warehouse_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inbox messages and customer changes into a backfilled warehouse; return its mart."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    run_in_parallel(
        spark,
        lambda: backfill(warehouse.mart, sources.events(), sources.customers()),
        lambda: copy_events(warehouse, sources.events()),
        lambda: copy_customers(warehouse, sources.customers()),
    )
    feeds = [(sources.inbox(), "received_at"), (sources.customer_changes(), "batch_id")]
    replay_tables(feeds, partial(takeover.maintain_warehouse, warehouse))
    return warehouse.mart.read()


STREAM_WAREHOUSE_TAKEOVER_SQL = f"""
WITH readings AS (FROM telemetry_events UNION ALL BY NAME FROM {sql.VALID_MESSAGES})
FROM {sql.mart("readings", sql.UPSERTED_CUSTOMERS)}"""


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events in arrival order, and return each device's latest known state."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    job = partial(monitoring.track_devices, warehouse)
    replay(sources.events(), "event_id", job, has_state=True)
    return monitoring.device_state_table(warehouse).read()


STREAM_DEVICE_STATE_SQL = """
SELECT user_id, prosthesis_id, max(event_ts) AS last_event_ts,
    arg_max(event_type, (event_ts, event_id)) AS last_event_type,
    arg_max(signal_level, (event_ts, event_id)) AS last_signal_level,
    arg_max(noise_level, (event_ts, event_id)) AS last_noise_level,
    arg_max(battery_level, (event_ts, event_id)) AS last_battery_level,
    count(*) AS event_count
FROM telemetry_events GROUP BY ALL"""


def stream_low_battery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events in event-time order, and return an alert for each transition to low battery."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    job = partial(monitoring.watch_batteries, warehouse, sources=sources)
    replay(sources.events(), "event_ts", job)
    return monitoring.low_battery_alerts_table(warehouse).read()


STREAM_LOW_BATTERY_ALERTS_SQL = """
SELECT event_id, event_ts, user_id, prosthesis_id, battery_level,
    lag(battery_level) OVER (PARTITION BY user_id, prosthesis_id ORDER BY event_ts, event_id)
        AS previous_level,
    coalesce(email, '') AS crm_email
FROM telemetry_events LEFT JOIN crm_users USING (user_id, prosthesis_id)
WHERE battery_level IS NOT NULL
QUALIFY battery_level < 15 AND coalesce(previous_level >= 15, true)"""


def stream_sliding_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events in event-time order; return one-hour sliding window error rates by country."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    job = partial(monitoring.watch_error_rates, warehouse, sources=sources)
    replay(sources.events(), "event_ts", job, has_state=True)
    return monitoring.error_rates_table(warehouse).read()


STREAM_SLIDING_ERRORS_SQL = f"""
WITH spread AS (
    SELECT country, event_type,
        time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM {sql.EVENTS_WITH_COUNTRY})
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, country, count(*) AS event_count,
    count(*) FILTER (event_type = 'error') AS errors_count, errors_count / event_count AS error_rate
FROM spread WHERE window_start + INTERVAL 1 HOUR <= {_WATERMARK} GROUP BY window_start, country"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events in event-time order, and return an alert per inactivity gap over 48 hours."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    replay(sources.events(), "event_ts", partial(monitoring.watch_silences, warehouse))
    return monitoring.silence_alerts_table(warehouse).read()


STREAM_SILENCE_ALERTS_SQL = """
SELECT user_id, prosthesis_id, event_ts AS last_event_ts, event_ts + INTERVAL 48 HOUR AS due_at
FROM telemetry_events
QUALIFY due_at < coalesce(
    lead(event_ts) OVER (PARTITION BY user_id, prosthesis_id ORDER BY event_ts),
    max(event_ts) OVER ())"""


def stream_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream report requests against a backfilled mart, and return a summary per served report."""
    sources = FileSources(spark, data_dir)
    warehouse = create_backfilled_warehouse(sources)
    replay(
        sources.report_requests(),
        "requested_at",
        partial(requests.serve_requests, warehouse),
    )
    return requests.read_served_reports(warehouse).drop("body")


STREAM_REPORT_REQUESTS_SQL = f"""
WITH served AS (
    FROM {sql.VALIDATED_REQUESTS} LEFT JOIN {sql.HOURLY} ON {sql.REQUEST_JOIN_CONDITION}
    WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {sql.REPORT_ORDER}) <= 5000)
SELECT request_id, caller AS user_id, report_format, count(period_start) AS row_count,
    coalesce(sum(telemetry_events_count), 0)::BIGINT AS event_count,
    max(period_start) AS newest_period, min(period_start) AS oldest_period
FROM served GROUP BY request_id, caller, report_format"""
