"""Device-level usage and health queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wearmart.models.anomalies import rank_device_days
from wearmart.models.error_risk import train_and_validate
from wearmart.models.load_forecast import forecast_and_validate
from wearmart.models.usage_profiles import cluster_devices
from wearmart.operators import episodes, sensors
from wearmart.periods import Period
from wearmart.queries import sql_parts as sql
from wearmart.queries.workspace import create_warehouse
from wearmart.sources.files import FileSources


def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events and compute usage metrics per session."""
    return episodes.sessionize_events(FileSources(spark, data_dir).events())


USAGE_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(event_ts >= INTERVAL 30 MINUTE + lag(event_ts) OVER (
        PARTITION BY user_id, prosthesis_id ORDER BY event_ts), true) AS begins
    FROM telemetry_events),
assigned AS (
    SELECT *, max(event_ts) FILTER (begins) OVER (
        PARTITION BY user_id, prosthesis_id ORDER BY event_ts) AS session_start
    FROM marked)
SELECT user_id, prosthesis_id, session_start, max(event_ts) AS session_end, {sql.METRICS}
FROM assigned GROUP BY ALL"""


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error bursts with the device's last battery and noise readings before each burst."""
    return episodes.detect_error_bursts(FileSources(spark, data_dir).events())


ERROR_BURSTS_SQL = """
WITH marked AS (
    SELECT *, coalesce(event_ts > INTERVAL 5 MINUTE + lag(event_ts) OVER (
        PARTITION BY user_id, prosthesis_id ORDER BY event_ts), true) AS begins
    FROM telemetry_events WHERE event_type = 'error'),
assigned AS (
    SELECT *, max(event_ts) FILTER (begins) OVER (
        PARTITION BY user_id, prosthesis_id ORDER BY event_ts) AS burst_start
    FROM marked),
bursts AS (
    SELECT user_id, prosthesis_id, burst_start, max(event_ts) AS burst_end, count(*) AS errors_count
    FROM assigned GROUP BY ALL HAVING errors_count >= 3)
SELECT b.*, arg_max(battery_level, (event_ts, event_id)) AS battery_before,
    arg_max(noise_level, (event_ts, event_id)) AS noise_before
FROM bursts b LEFT JOIN telemetry_events e
    ON b.user_id = e.user_id AND b.prosthesis_id = e.prosthesis_id AND event_ts < burst_start
GROUP BY ALL"""


def battery_discharge_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's battery discharge cycles with drain rate and start and end levels."""
    return episodes.detect_discharge_cycles(FileSources(spark, data_dir).events())


BATTERY_DISCHARGE_CYCLES_SQL = """
WITH marked AS (
    SELECT *, coalesce(battery_level > lag(battery_level) OVER (
        PARTITION BY user_id, prosthesis_id ORDER BY event_ts, event_id), true) AS begins
    FROM telemetry_events WHERE battery_level BETWEEN 0 AND 100),
assigned AS (
    SELECT *, count(*) FILTER (begins) OVER (
        PARTITION BY user_id, prosthesis_id ORDER BY event_ts, event_id) AS cycle_no
    FROM marked)
SELECT user_id, prosthesis_id, cycle_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
    arg_min(battery_level, (event_ts, event_id)) AS start_level,
    arg_max(battery_level, (event_ts, event_id)) AS end_level,
    count(*) AS reading_count, count(*) FILTER (battery_level < 15) AS low_count,
    (start_level - end_level) / (nullif(epoch_us(end_ts) - epoch_us(start_ts), 0) / 3600e6)
        AS drain_per_hour
FROM assigned GROUP BY user_id, prosthesis_id, cycle_no"""


def device_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's usage intervals for prostheses shared by multiple users."""
    return episodes.build_wearer_intervals(FileSources(spark, data_dir).events())


DEVICE_HANDOVERS_SQL = """
WITH marked AS (
    SELECT *, lag(user_id) OVER (PARTITION BY prosthesis_id ORDER BY event_ts, event_id) AS previous
    FROM telemetry_events QUALIFY count(DISTINCT user_id) OVER (PARTITION BY prosthesis_id) > 1),
assigned AS (
    SELECT *, count(*) FILTER (previous IS DISTINCT FROM user_id) OVER (
        PARTITION BY prosthesis_id ORDER BY event_ts, event_id) AS stint_no
    FROM marked)
SELECT prosthesis_id, stint_no, user_id,
    first(previous ORDER BY event_ts, event_id) AS previous_user_id,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts, count(*) AS event_count
FROM assigned GROUP BY ALL"""


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where an active device's sensor reported only nulls (0 in the mart)."""
    return sensors.detect_dropouts(FileSources(spark, data_dir).events())


SENSOR_DROPOUTS_SQL = """
WITH readings AS (
    SELECT *, unnest(['signal_level', 'noise_level', 'battery_level']) AS sensor,
        unnest([signal_level, noise_level, battery_level]) AS reading
    FROM telemetry_events),
hours AS (
    SELECT user_id, prosthesis_id, sensor, date_trunc('hour', event_ts) AS period_start,
        min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS events,
        count(reading) = 0 AS is_dead
    FROM readings GROUP BY ALL),
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id, prosthesis_id, sensor ORDER BY period_start DESC)
        - row_number() OVER (
            PARTITION BY user_id, prosthesis_id, sensor, is_dead ORDER BY period_start DESC)
        AS island
    FROM hours)
SELECT user_id, prosthesis_id, sensor, min(first_ts) AS dropout_start, max(last_ts) AS dropout_end,
    count(*) AS hour_count, sum(events)::BIGINT AS event_count, island = 0 AS is_ongoing,
    event_count >= 5 AS is_sustained
FROM islands WHERE is_dead
GROUP BY user_id, prosthesis_id, sensor, island"""


def signal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-device signal outliers, which distort the reported averages."""
    return sensors.detect_signal_outliers(FileSources(spark, data_dir).events())


SIGNAL_OUTLIERS_SQL = """
WITH readings AS (FROM telemetry_events WHERE isfinite(signal_level)),
quartiles AS (
    SELECT user_id, prosthesis_id,
        list(signal_level ORDER BY signal_level)[(count(*) + 3) // 4] AS q1,
        list(signal_level ORDER BY signal_level)[(3 * count(*) + 3) // 4] AS q3
    FROM readings GROUP BY ALL HAVING count(*) >= 20)
SELECT event_id, event_ts, user_id, prosthesis_id, signal_level, q1, q3
FROM readings JOIN quartiles USING (user_id, prosthesis_id)
WHERE signal_level < q1 - 3 * (q3 - q1) OR signal_level > q3 + 3 * (q3 - q1)"""


def smoothed_signal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each device's hourly signal to reveal gradual loss of sensor contact."""
    return sensors.compute_signal_baselines(FileSources(spark, data_dir).events())


SMOOTHED_SIGNAL_BASELINE_SQL = """
WITH means AS (
    SELECT date_trunc('hour', event_ts) AS period_start, user_id, prosthesis_id,
        avg(signal_level) AS avg_signal_level
    FROM telemetry_events WHERE isfinite(signal_level) GROUP BY ALL)
SELECT *, list_reduce(
    list(avg_signal_level) OVER (PARTITION BY user_id, prosthesis_id ORDER BY period_start),
    lambda smoothed, mean: 0.2 * mean + 0.8 * smoothed) AS baseline
FROM means"""


def noise_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each device's noise level to detect sensor degradation."""
    return sensors.compute_noise_trends(FileSources(spark, data_dir).events())


NOISE_TREND_SQL = """
SELECT user_id, prosthesis_id, count(*) AS reading_count, avg(noise_level) AS avg_noise_level,
    regr_slope(noise_level, (epoch_us(event_ts) - epoch_us(TIMESTAMP '2024-01-01')) / 86400e6)
        AS slope_per_day
FROM telemetry_events WHERE isfinite(noise_level) AND event_ts >= '2024-01-01'
GROUP BY ALL HAVING count(*) >= 20 AND max(event_ts) >= min(event_ts) + INTERVAL 24 HOUR"""


def device_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into four usage profiles and save the scaling parameters and centroids."""
    sources = FileSources(spark, data_dir)
    return cluster_devices(create_warehouse(sources), sources.events())


def error_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the next-day error risk model and score each device-day in a holdout week."""
    sources = FileSources(spark, data_dir)
    return train_and_validate(
        create_warehouse(sources),
        sources.events(),
        last_training_day=date(2024, 3, 2),
        last_scored_day=date(2024, 3, 9),
    )


def hourly_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly event volume per country from the preceding three weeks."""
    sources = FileSources(spark, data_dir)
    training_period = Period.between("2024-02-12", "2024-03-04")
    return forecast_and_validate(
        create_warehouse(sources),
        sources.events(),
        sources.customers(),
        training_period,
    )


def device_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all device-days by anomaly score for inspection."""
    return rank_device_days(FileSources(spark, data_dir).events())
