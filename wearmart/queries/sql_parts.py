"""SQL fragments shared across queries."""

from string import ascii_lowercase, ascii_uppercase

METRICS = """
    count(*) AS telemetry_events_count,
    count(*) FILTER (event_type = 'movement') AS movements_count,
    coalesce(avg(signal_level), 0) AS avg_signal_level,
    coalesce(avg(noise_level), 0) AS avg_noise_level,
    count(*) FILTER (event_type = 'error') AS errors_count,
    count(*) FILTER (battery_level < 15) AS battery_low_events"""

METRIC_NAMES = """telemetry_events_count, movements_count, avg_signal_level, avg_noise_level,
    errors_count, battery_low_events"""

CRM_DETAILS = """coalesce(client_name, '') AS crm_client_name, coalesce(email, '') AS crm_email,
    coalesce(country, '') AS crm_country"""

MART_COLUMNS = (
    f"period_start, period_end, user_id, prosthesis_id, {CRM_DETAILS}, {METRIC_NAMES}"
)

READING_COLUMNS_SQL = "event_ts, user_id, prosthesis_id, event_type, signal_level, noise_level, battery_level"

REPORT_ORDER = "period_start DESC, prosthesis_id"


def hourly_rollup_sql(events: str = "telemetry_events") -> str:
    """Return a subquery that aggregates an event table by hour, user and prosthesis."""
    return f"""(
    SELECT date_trunc('hour', event_ts) AS period_start,
        date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS period_end,
        user_id, prosthesis_id, {METRICS}
    FROM {events} GROUP BY ALL)"""


def mart(events: str = "telemetry_events", customers: str = "crm_users") -> str:
    """Return a subquery that builds the mart from the given event and customer tables."""
    return f"""(
    SELECT {MART_COLUMNS}
    FROM {hourly_rollup_sql(events)} LEFT JOIN {customers} USING (user_id, prosthesis_id))"""


def normalize_text_sql(expr: str) -> str:
    """Return a SQL expression that trims surrounding spaces and lowercases ASCII letters."""
    return f"translate(trim({expr}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def _parse_utc_sql(expr: str) -> str:
    return rf"""CASE WHEN {expr} NOT LIKE '0000%' AND regexp_full_match({expr},
            '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
        THEN try_cast({expr}[1:19] AS TIMESTAMP) - to_minutes(coalesce(
            try_cast({expr}[20:22] AS INTEGER) * 60
            + try_cast({expr}[20] || {expr}[24:25] AS INTEGER), 0)) END"""


HOURLY = hourly_rollup_sql()
MART = mart()

LATEST_SNAPSHOTS = """(
    FROM crm_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY user_id, prosthesis_id ORDER BY updated_at DESC, load_id DESC) = 1)"""

EVENTS_WITH_COUNTRY = """(
    SELECT e.*, coalesce(translate(trim(country, ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS country
    FROM telemetry_events e LEFT JOIN crm_users USING (user_id, prosthesis_id))"""

VALID_MESSAGES = """(
    SELECT DISTINCT * FROM telemetry_inbox
    WHERE event_ts IS NOT NULL AND user_id IS NOT NULL
        AND prosthesis_id IS NOT NULL AND event_type IS NOT NULL)"""

RUN_WINDOWS = f"""(
    SELECT *, {_parse_utc_sql("window_start")} AS period_start, {_parse_utc_sql("window_end")} AS period_end
    FROM refresh_runs)"""

BUILT_HOURS = f"""(
    SELECT period_start, max(started_at) AS built_at FROM {RUN_WINDOWS}
    WHERE run_state = 'success' AND period_end = period_start + INTERVAL 1 HOUR
    GROUP BY ALL)"""

UPSERTED_CUSTOMERS = """(
    WITH accepted AS (
        SELECT batch_id FROM crm_changes GROUP BY ALL
        HAVING bool_and(user_id IS NOT NULL AND prosthesis_id IS NOT NULL)
            AND bool_and(client_name IS NOT NULL)
            AND count(*) = count(DISTINCT (user_id, prosthesis_id))),
    writes AS (
        SELECT user_id, prosthesis_id, client_name, email, country,
            coalesce(updated_at, received_at) AS updated_at, change_id AS last_change_id, batch_id
        FROM crm_changes JOIN accepted USING (batch_id)
        UNION ALL BY NAME FROM crm_users)
    SELECT * EXCLUDE (batch_id) FROM writes
    QUALIFY row_number() OVER (
        PARTITION BY user_id, prosthesis_id ORDER BY batch_id DESC NULLS LAST) = 1)"""

VALIDATED_REQUESTS = """(
    WITH claimed AS (
        SELECT *,
            json_extract(if(json_valid(claims), claims, NULL), '$.preferred_username') AS claim
        FROM report_requests)
    SELECT request_id, from_ts, to_ts, coalesce(report_format, 'json') AS report_format,
        CASE WHEN claim::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
            THEN claim ->> '$' END AS caller,
        CASE WHEN caller IS NULL THEN 401
            WHEN claimed.report_format NOT IN ('json', 'csv') THEN 422 ELSE 200 END AS status
    FROM claimed)"""

REQUEST_JOIN_CONDITION = """status = 200 AND caller = user_id
    AND period_start >= coalesce(from_ts, period_start)
    AND period_end <= coalesce(to_ts, period_end)"""
