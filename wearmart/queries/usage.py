"""Fleet usage queries by day, week, month and country."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wearmart.operators import sketches, usage
from wearmart.plans.summaries import refresh_daily_mart, refresh_user_summaries
from wearmart.queries import sql_parts as sql
from wearmart.queries.workspace import create_warehouse
from wearmart.sources.files import FileSources


def daily_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the daily mart, averaging over events rather than hourly means."""
    sources = FileSources(spark, data_dir)
    return refresh_daily_mart(
        create_warehouse(sources), sources.events(), sources.customers()
    ).read()


DAILY_DEVICE_ROLLUP_SQL = f"""
SELECT event_ts::DATE AS event_day, user_id, prosthesis_id, {sql.CRM_DETAILS}, {sql.METRICS},
    count(signal_level) AS signal_readings, count(noise_level) AS noise_readings,
    count(DISTINCT hour(event_ts)) AS active_hours
FROM telemetry_events LEFT JOIN crm_users USING (user_id, prosthesis_id) GROUP BY ALL"""


def monthly_user_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's monthly usage across all their devices."""
    return usage.build_monthly_statements(FileSources(spark, data_dir).events())


MONTHLY_USER_STATEMENT_SQL = f"""
WITH events AS (
    SELECT *, date_trunc('hour', event_ts) AS event_hour,
        count(*) OVER (PARTITION BY user_id, date_trunc('hour', event_ts)) AS hour_events
    FROM telemetry_events)
SELECT user_id, (year(event_ts) * 100 + month(event_ts))::INTEGER AS period_month, {sql.METRICS},
    count(DISTINCT prosthesis_id) AS device_count, count(DISTINCT event_ts::DATE) AS active_days,
    count(DISTINCT event_hour) AS active_hours,
    first(event_hour ORDER BY hour_events DESC, event_hour) AS busiest_hour
FROM events GROUP BY ALL"""


def country_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet usage by country and day, with subtotals and a grand total."""
    sources = FileSources(spark, data_dir)
    return usage.compute_country_totals(sources.events(), sources.customers())


COUNTRY_USAGE_TOTALS_SQL = f"""
SELECT ['country_day', 'country', 'day', 'total'][grouping(country, event_day) + 1] AS grain,
    country, event_day, count(DISTINCT user_id) AS active_users, {sql.METRICS}
FROM (SELECT *, event_ts::DATE AS event_day FROM {sql.EVENTS_WITH_COUNTRY})
GROUP BY CUBE (country, event_day)"""


def top_error_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten devices with the most errors per country and week, for service calls."""
    sources = FileSources(spark, data_dir)
    return usage.rank_devices_by_errors(sources.events(), sources.customers())


TOP_ERROR_DEVICES_SQL = f"""
WITH weekly AS (
    SELECT country, date_trunc('week', event_ts)::DATE AS week_start, user_id, prosthesis_id,
        count(*) FILTER (event_type = 'error') AS errors_count, count(*) AS event_count
    FROM {sql.EVENTS_WITH_COUNTRY} GROUP BY ALL)
SELECT country, week_start,
    row_number() OVER (PARTITION BY country, week_start
        ORDER BY errors_count DESC, user_id, prosthesis_id)::INTEGER AS rank_no,
    user_id, prosthesis_id, errors_count, event_count, errors_count / event_count AS error_rate
FROM weekly WHERE errors_count > 0 QUALIFY rank_no <= 10"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly user retention, with cohorts defined by week of first use."""
    return usage.compute_weekly_retention(FileSources(spark, data_dir).events())


WEEKLY_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', event_ts)::DATE AS week_start
    FROM telemetry_events WHERE event_type = 'movement' AND event_ts >= '2024-01-01'),
cohorts AS (
    SELECT user_id, min(week_start) AS cohort_week,
        count(*) OVER (PARTITION BY min(week_start)) AS cohort_users
    FROM active GROUP BY user_id)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS week_no, cohort_users,
    count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) GROUP BY 1, 2, 3"""


def daily_wear_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of daily activity per registered device, with active and idle streaks."""
    sources = FileSources(spark, data_dir)
    first_day = date(2024, 2, 12)
    last_day = date(2024, 3, 10)
    return usage.build_wear_calendar(
        sources.events(), sources.customers(), first_day, last_day
    )


DAILY_WEAR_CALENDAR_SQL = """
WITH calendar AS (
    SELECT user_id, prosthesis_id, DATE '2024-02-12' + unnest(range(28))::INTEGER AS event_day
    FROM crm_users),
days AS (
    SELECT user_id, prosthesis_id, event_day, count(event_id) AS event_count,
        count(DISTINCT hour(event_ts)) AS active_hours
    FROM calendar LEFT JOIN (SELECT *, event_ts::DATE AS event_day FROM telemetry_events)
        USING (user_id, prosthesis_id, event_day)
    GROUP BY ALL),
islands AS (
    SELECT *, event_day - row_number() OVER (
        PARTITION BY user_id, prosthesis_id, event_count > 0 ORDER BY event_day)::INTEGER AS island
    FROM days)
SELECT * EXCLUDE (island),
    if(event_count > 0, row_number() OVER streak, 0)::INTEGER AS active_streak,
    if(event_count = 0, row_number() OVER streak, 0)::INTEGER AS idle_streak
FROM islands
WINDOW streak AS (
    PARTITION BY user_id, prosthesis_id, event_count > 0, island ORDER BY event_day)"""


def rolling_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour metrics for each device and active hour."""
    return usage.compute_rolling_24h_usage(FileSources(spark, data_dir).events())


ROLLING_DAY_METRICS_SQL = """
SELECT period_start, user_id, prosthesis_id,
    count(*) OVER (PARTITION BY period_start, user_id, prosthesis_id) AS hour_events,
    count(*) OVER last_day AS events_24h,
    count(*) FILTER (event_type = 'movement') OVER last_day AS movements_24h,
    count(*) FILTER (event_type = 'error') OVER last_day AS errors_24h,
    count(*) FILTER (battery_level < 15) OVER last_day AS battery_low_24h,
    coalesce(avg(signal_level) OVER last_day, 0) AS avg_signal_24h,
    coalesce(avg(noise_level) OVER last_day, 0) AS avg_noise_24h
FROM (SELECT *, date_trunc('hour', event_ts) AS period_start FROM telemetry_events)
WINDOW last_day AS (PARTITION BY user_id, prosthesis_id ORDER BY period_start
    RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER (PARTITION BY period_start, user_id, prosthesis_id) = 1"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and use them to estimate daily and trailing-week active users."""
    sources = FileSources(spark, data_dir)
    summaries = refresh_user_summaries(create_warehouse(sources), sources.events())
    return sketches.estimate_active_users(summaries.read())


def approx_signal_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate signal percentiles per country and day to show variation that hourly means hide."""
    sources = FileSources(spark, data_dir)
    return sketches.estimate_signal_percentiles(sources.events(), sources.customers())


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter devices with their estimated event counts."""
    return sketches.find_heavy_hitters(FileSources(spark, data_dir).events())
