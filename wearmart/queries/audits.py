"""Data quality audits of the source tables and the hourly job's runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wearmart.operators.frames import union_all
from wearmart.operators.intake import compute_arrival_delays, get_valid_messages
from wearmart.operators.quality import (
    detect_clock_faults,
    find_attribute_conflicts,
    check_customer_coverage,
    find_duplicate_keys,
    count_domain_violations,
)
from wearmart.operators.run_log import validate_windows, find_stale_hours
from wearmart.plans.intake import audit_required_columns
from wearmart.queries import sql_parts as sql
from wearmart.queries.workspace import create_warehouse
from wearmart.schemas import (
    DEVICE_KEY,
    REQUIRED_CUSTOMER_COLUMNS,
    REQUIRED_READING_COLUMNS,
)
from wearmart.sources.files import FileSources


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and store the rows in both intake tables that have nulls in required columns."""
    sources = FileSources(spark, data_dir)
    tables = {
        "telemetry_inbox": (sources.inbox(), REQUIRED_READING_COLUMNS),
        "crm_changes": (sources.customer_changes(), REQUIRED_CUSTOMER_COLUMNS),
    }
    return audit_required_columns(create_warehouse(sources), tables)


NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
        count(*) - count({column}) AS null_rows,
        count(*) FILTER ({" IS NULL OR ".join(columns)} IS NULL) AS table_bad_rows
    FROM {table}"""
    for table, columns in {
        "telemetry_inbox": ["event_ts", "user_id", "prosthesis_id", "event_type"],
        "crm_changes": ["user_id", "prosthesis_id", "client_name"],
    }.items()
    for column in columns
)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the intake tables, with total and distinct row counts for each."""
    sources = FileSources(spark, data_dir)
    duplicate_messages = find_duplicate_keys(sources.inbox(), ["message_id"]).select(
        lit("telemetry_inbox").alias("table_name"),
        col("message_id").alias("key_id"),
        *(lit("").alias(name) for name in DEVICE_KEY),
        "row_count",
        "variants",
    )
    duplicate_changes = (
        find_duplicate_keys(
            sources.customer_changes().drop("change_id"), ["batch_id", *DEVICE_KEY]
        )
        .withColumnRenamed("batch_id", "key_id")
        .withColumn("table_name", lit("crm_changes"))
    )
    return union_all(duplicate_messages, duplicate_changes)


KEY_VIOLATIONS_SQL = f"""
SELECT 'telemetry_inbox' AS table_name, message_id AS key_id, '' AS user_id, '' AS prosthesis_id,
    row_count, variants
FROM (
    SELECT message_id, count(*) AS row_count,
        count(DISTINCT (received_at, {sql.READING_COLUMNS_SQL})) AS variants
    FROM telemetry_inbox GROUP BY message_id HAVING count(*) > 1)
UNION ALL
SELECT 'crm_changes', batch_id, user_id, prosthesis_id,
    count(*), count(DISTINCT (received_at, client_name, email, country, updated_at))
FROM crm_changes WHERE user_id IS NOT NULL AND prosthesis_id IS NOT NULL
GROUP BY batch_id, user_id, prosthesis_id HAVING count(*) > 1"""


def value_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of event values that fit the schema but are outside the expected domain."""
    return count_domain_violations(FileSources(spark, data_dir).events())


VALUE_DOMAIN_AUDIT_SQL = f"""
SELECT event_ts::DATE AS event_day, count(*) AS event_count,
    count(*) FILTER (event_type NOT IN ('movement', 'error', 'other')) AS unknown_types,
    count(*) FILTER (event_type NOT IN ('movement', 'error', 'other')
        AND {sql.normalize_text_sql("event_type")} IN ('movement', 'error', 'other')) AS misspelt_types,
    count(*) FILTER (battery_level < 0 OR battery_level > 100) AS bad_battery,
    count(*) FILTER (regexp_matches(user_id, '^$|^ | $')
        OR regexp_matches(prosthesis_id, '^$|^ | $')) AS bad_ids,
    count(*) - count(signal_level) AS null_signal,
    count(*) - count(noise_level) AS null_noise,
    count(*) - count(battery_level) AS null_battery
FROM telemetry_events GROUP BY ALL"""


def device_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose clock runs ahead or was reset, which assigns usage to the wrong hours."""
    sources = FileSources(spark, data_dir)
    return detect_clock_faults(get_valid_messages(sources.inbox()), sources.events())


DEVICE_CLOCK_FAULTS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(event_ts > received_at + INTERVAL 1 MINUTE, false) AS is_ahead,
        event_ts < '2024-01-01' AS is_reset, is_ahead OR is_reset AS is_wrong,
        rank() OVER (PARTITION BY user_id, prosthesis_id, event_id IS NULL
            ORDER BY received_at DESC, event_id DESC) = 1 AS is_last
    FROM (FROM {sql.VALID_MESSAGES} UNION ALL BY NAME FROM telemetry_events))
SELECT user_id, prosthesis_id, count(message_id) AS message_count, count(event_id) AS event_count,
    count(*) FILTER (is_ahead) AS ahead_count,
    max(epoch_us(event_ts) - epoch_us(received_at)) FILTER (is_ahead) AS greatest_lead_us,
    count(*) FILTER (is_reset) AS reset_count,
    min(received_at) FILTER (is_wrong) AS first_fault_at,
    max(received_at) FILTER (is_wrong) AS last_fault_at,
    bool_or(is_wrong AND is_last) AS is_still_wrong
FROM marked GROUP BY ALL HAVING bool_or(is_wrong)"""


def crm_detail_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with conflicting names, emails or countries, along with the latest value."""
    return find_attribute_conflicts(FileSources(spark, data_dir).customers())


CRM_DETAIL_CONFLICTS_SQL = f"""
WITH details AS (
    SELECT *, unnest(['client_name', 'email', 'country']) AS detail,
        unnest([client_name, email, country]) AS typed
    FROM crm_users),
compared AS (
    SELECT *, {sql.normalize_text_sql("typed")} AS spelling,
        first_value(typed) OVER (
            PARTITION BY user_id, detail ORDER BY updated_at DESC, prosthesis_id DESC)
        AS latest_value
    FROM details WHERE trim(typed, ' ') <> '')
SELECT user_id, detail, count(DISTINCT spelling) AS variants, latest_value,
    count(*) FILTER (spelling <> {sql.normalize_text_sql("latest_value")}) AS differing_records
FROM compared GROUP BY ALL HAVING variants > 1"""


def crm_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile telemetry with the CRM, flagging devices with no customer record or no events."""
    sources = FileSources(spark, data_dir)
    return check_customer_coverage(
        sources.events(), sources.customers(), sources.customer_snapshots()
    )


CRM_COVERAGE_SQL = """
WITH pairs AS (
    FROM (
        SELECT user_id, prosthesis_id, count(*) AS events,
            min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
        FROM telemetry_events GROUP BY ALL)
    FULL JOIN crm_users USING (user_id, prosthesis_id))
SELECT user_id, prosthesis_id,
    CASE WHEN events IS NULL THEN 'idle'
        WHEN client_name IS NOT NULL THEN 'matched'
        WHEN EXISTS (FROM crm_snapshots s
            WHERE s.user_id = pairs.user_id AND s.prosthesis_id = pairs.prosthesis_id)
            THEN 'deleted'
        WHEN prosthesis_id IN (SELECT prosthesis_id FROM crm_users) THEN 'other_owner'
        ELSE 'unknown' END AS status,
    coalesce(events, 0) AS event_count, first_event_ts, last_event_ts
FROM pairs"""


def refresh_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduler's window bounds in UTC and validate that each window is one clock hour."""
    validated_windows = validate_windows(FileSources(spark, data_dir).refresh_runs())
    return validated_windows.select(
        "run_id", "period_start", "period_end", "period_month", "verdict"
    )


REFRESH_WINDOW_CHECK_SQL = f"""
SELECT run_id, period_start, period_end,
    (year(period_start) * 100 + month(period_start))::INTEGER AS period_month,
    CASE WHEN period_start IS NULL OR period_end IS NULL THEN 'unreadable'
        WHEN period_end <= period_start THEN 'reversed'
        WHEN period_end <> period_start + INTERVAL 1 HOUR THEN 'wrong_length'
        WHEN period_start <> date_trunc('hour', period_start) THEN 'unaligned'
        ELSE 'ok' END AS verdict
FROM {sql.RUN_WINDOWS}"""


def stale_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours that need a rerun because readings arrived after their last successful run."""
    sources = FileSources(spark, data_dir)
    return find_stale_hours(get_valid_messages(sources.inbox()), sources.refresh_runs())


STALE_HOURS_SQL = f"""
WITH messages AS (
    SELECT date_trunc('hour', event_ts) AS period_start, built_at, user_id, prosthesis_id,
        coalesce(built_at < received_at, true) AS missed
    FROM {sql.VALID_MESSAGES} LEFT JOIN {sql.BUILT_HOURS} b
        ON b.period_start = date_trunc('hour', event_ts))
SELECT period_start, built_at, count(*) AS message_count, count(*) FILTER (missed) AS missed_count,
    count(DISTINCT (user_id, prosthesis_id)) FILTER (missed) AS missed_pairs
FROM messages GROUP BY ALL HAVING missed_count > 0"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival delay statistics for uploaded readings."""
    return compute_arrival_delays(FileSources(spark, data_dir).inbox())


ARRIVAL_DELAY_PROFILE_SQL = """
WITH messages AS (
    SELECT DISTINCT message_id, received_at, epoch_us(received_at) - epoch_us(event_ts) AS delay,
        date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS hour_end
    FROM telemetry_inbox WHERE event_ts IS NOT NULL)
SELECT received_at::DATE AS received_day, count(*) AS message_count,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS delay_p50_us,
    list(delay ORDER BY delay)[(count(*) * 90 + 99) // 100] AS delay_p90_us,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS delay_p99_us,
    count(*) FILTER (received_at >= hour_end) AS after_hour_end,
    count(*) FILTER (received_at >= hour_end + INTERVAL 2 HOUR) AS after_two_hours,
    count(*) FILTER (delay < 0) AS ahead_count
FROM messages GROUP BY ALL"""
