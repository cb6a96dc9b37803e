"""Queries that build and maintain the report mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wearmart.operators.enrich import LEGACY_NULL_TEXT, build_mart, build_mart_as_of
from wearmart.operators.intake import get_valid_messages
from wearmart.operators.rollup import rollup_hours, rollup_period
from wearmart.periods import Period
from wearmart.plans import maintenance, refresh
from wearmart.plans.customers import restore_staging
from wearmart.plans.erasure import erase_departed_users
from wearmart.plans.intake import copy_events
from wearmart.queries import sql_parts as sql
from wearmart.queries.workspace import create_backfilled_warehouse, create_warehouse
from wearmart.session import run_in_parallel
from wearmart.sources.files import FileSources

LAST_HOUR_OF_FEBRUARY = Period.hour("2024-02-29 23:00")
FIRST_HOUR_OF_MARCH = Period.hour("2024-03-01 00:00")


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly refresh for the two hours around a month boundary, and return the mart."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    restore_staging(warehouse, sources.customer_snapshots())
    for hour in (LAST_HOUR_OF_FEBRUARY, FIRST_HOUR_OF_MARCH):
        refresh.refresh_hour(warehouse, sources, hour)
    return warehouse.mart.read()


HOURLY_REFRESH_SQL = f"""
WITH latest AS (
    FROM (FROM crm_snapshots UNION ALL BY NAME FROM crm_users)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, prosthesis_id ORDER BY updated_at DESC, load_id DESC NULLS FIRST) = 1)
FROM {sql.mart(customers="latest")}
WHERE period_start IN ('2024-02-29 23:00:00', '2024-03-01 00:00:00')"""


def telemetry_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two consecutive hours, rerun the first, and return the telemetry staging table."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    for hour in (LAST_HOUR_OF_FEBRUARY, FIRST_HOUR_OF_MARCH, LAST_HOUR_OF_FEBRUARY):
        refresh.stage_telemetry(warehouse, sources.events(hour), hour)
    return warehouse.telemetry_staging.read()


TELEMETRY_STAGE_LOAD_SQL = f"""
FROM {sql.HOURLY} WHERE period_start IN ('2024-02-29 23:00:00', '2024-03-01 00:00:00')"""


def mart_window_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both staging tables, build one hour of the mart from them, and return the mart."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    run_in_parallel(
        spark,
        lambda: warehouse.telemetry_staging.replace(rollup_hours(sources.events())),
        lambda: restore_staging(warehouse, sources.customer_snapshots()),
    )
    refresh.build_mart_hour(warehouse, FIRST_HOUR_OF_MARCH)
    return warehouse.mart.read()


MART_WINDOW_BUILD_SQL = f"""
FROM {sql.mart(customers=sql.LATEST_SNAPSHOTS)} WHERE period_start = '2024-03-01 00:00:00'"""


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate four weeks of metrics per user and prosthesis, using bounds in two time zones."""
    period = Period.between("2024-02-12 03:00:00+03:00", "2024-03-11T00:00:00Z")
    return rollup_period(FileSources(spark, data_dir).events(), period)


WINDOW_ROLLUP_SQL = f"""
SELECT TIMESTAMP '2024-02-12' AS period_start, TIMESTAMP '2024-03-11' AS period_end,
    user_id, prosthesis_id, {sql.METRICS}
FROM telemetry_events WHERE event_ts >= '2024-02-12' AND event_ts < '2024-03-11'
GROUP BY user_id, prosthesis_id"""


def hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart directly from the sources for ad hoc analysis, without writing it."""
    sources = FileSources(spark, data_dir)
    return build_mart(sources.events(), sources.customers())


HOURLY_MART_SQL = f"FROM {sql.MART}"


def mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history in one run, and return the stored mart."""
    return create_backfilled_warehouse(FileSources(spark, data_dir)).mart.read()


MART_BACKFILL_SQL = HOURLY_MART_SQL


def mart_legacy_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart with the legacy placeholder for null strings, for migration reconciliation."""
    sources = FileSources(spark, data_dir)
    return build_mart(sources.events(), sources.customers(), LEGACY_NULL_TEXT)


MART_LEGACY_TEXT_SQL = f"""
WITH spelt AS (
    SELECT * REPLACE (coalesce(email, 'None') AS email, coalesce(country, 'None') AS country)
    FROM crm_users)
FROM {sql.mart(customers="spelt")}"""


def mart_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart with point-in-time customer attributes for each hour."""
    sources = FileSources(spark, data_dir)
    return build_mart_as_of(sources.events(), sources.customer_snapshots())


MART_AS_OF_SQL = f"""
SELECT {sql.MART_COLUMNS}, updated_at AS crm_updated_at
FROM (
    SELECT h.*, s.* EXCLUDE (user_id, prosthesis_id)
    FROM {sql.HOURLY} h LEFT JOIN crm_snapshots s
        ON h.user_id = s.user_id AND h.prosthesis_id = s.prosthesis_id AND updated_at <= period_end)
QUALIFY row_number() OVER (
    PARTITION BY period_start, user_id, prosthesis_id ORDER BY updated_at DESC, load_id DESC) = 1"""


def mart_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving inbox readings into a backfilled mart, and return the updated mart."""
    sources = FileSources(spark, data_dir)
    mart = create_backfilled_warehouse(sources).mart
    late_readings = get_valid_messages(sources.inbox())
    maintenance.repair_late_hours(
        mart, sources.events(), late_readings, sources.customers()
    )
    return mart.read()


MART_LATE_REPAIR_SQL = f"""
WITH readings AS (FROM telemetry_events UNION ALL BY NAME FROM {sql.VALID_MESSAGES})
FROM {sql.mart(events="readings")}"""


def mart_window_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete an hour twice, then a window matching no rows; return hourly row and event counts."""
    mart = create_backfilled_warehouse(FileSources(spark, data_dir)).mart
    unmatched_window = Period.between("2024-03-01 00:00", "2024-03-01 02:00")
    for window in (LAST_HOUR_OF_FEBRUARY, LAST_HOUR_OF_FEBRUARY, unmatched_window):
        maintenance.delete_window(mart, window)
    return (
        mart.read()
        .groupBy("period_start", "period_end")
        .agg(
            count("*").alias("row_count"),
            F.sum("telemetry_events_count").alias("event_count"),
        )
    )


MART_WINDOW_DELETE_SQL = f"""
SELECT period_start, period_end, count(*) AS row_count,
    sum(telemetry_events_count)::BIGINT AS event_count
FROM {sql.HOURLY} WHERE period_start <> '2024-02-29 23:00:00' GROUP BY ALL"""


def missed_hours_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hours with no successful scheduled run, and return their rows."""
    sources = FileSources(spark, data_dir)
    mart = create_warehouse(sources).mart
    runs = sources.refresh_runs()
    missed_hours = maintenance.catch_up(
        mart, sources.events(), sources.customers(), runs
    )
    return mart.read(missed_hours)


MISSED_HOURS_CATCHUP_SQL = (
    f"FROM {sql.MART} ANTI JOIN {sql.BUILT_HOURS} USING (period_start)"
)


def schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the mart from the run log, using customers as of each hour's last successful run."""
    sources = FileSources(spark, data_dir)
    return maintenance.restore_from_run_log(
        create_warehouse(sources).mart,
        sources.events(),
        sources.customer_snapshots(),
        sources.refresh_runs(),
    )


SCHEDULE_REPLAY_SQL = f"""
SELECT {sql.MART_COLUMNS}, built_at
FROM (
    SELECT h.*, built_at, s.* EXCLUDE (user_id, prosthesis_id)
    FROM {sql.HOURLY} h JOIN {sql.BUILT_HOURS} USING (period_start) LEFT JOIN crm_snapshots s
        ON h.user_id = s.user_id AND h.prosthesis_id = s.prosthesis_id AND loaded_at <= built_at)
QUALIFY row_number() OVER (
    PARTITION BY period_start, user_id, prosthesis_id ORDER BY updated_at DESC, load_id DESC) = 1"""


def departed_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users no longer in the CRM from events, staging and the mart; count deleted rows."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    run_in_parallel(
        spark,
        lambda: copy_events(warehouse, sources.events()),
        lambda: restore_staging(warehouse, sources.customer_snapshots()),
        lambda: maintenance.backfill(
            warehouse.mart, sources.events(), sources.customers()
        ),
    )
    return erase_departed_users(warehouse, sources.customers())


DEPARTED_USER_ERASURE_SQL = f"""
SELECT user_id,
    (SELECT count(*) FROM telemetry_events e WHERE e.user_id = s.user_id) AS events_removed,
    count(*) AS snapshot_rows_removed,
    (SELECT count(*) FROM {sql.HOURLY} h WHERE h.user_id = s.user_id) AS mart_rows_removed
FROM crm_snapshots s ANTI JOIN crm_users USING (user_id) GROUP BY user_id"""
