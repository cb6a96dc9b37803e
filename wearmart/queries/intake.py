"""Queries that ingest telemetry readings into the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearmart.plans import intake
from wearmart.queries import sql_parts as sql
from wearmart.queries.workspace import create_warehouse
from wearmart.schemas import EVENTS
from wearmart.sources.files import FileSources


def seed_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an empty event table with sample events for every registered device, and return it."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    intake.seed_events(warehouse, sources.customers(), anchor="2024-03-11 00:00")
    return warehouse.events.read().select(EVENTS.names)


# event_id is omitted because the generated IDs only need to be unique.
SEEDED_READINGS_SQL = """
WITH devices AS (
    SELECT user_id, prosthesis_id,
        row_number() OVER (PARTITION BY user_id ORDER BY prosthesis_id) AS place
    FROM crm_users),
ages AS (
    SELECT *, unnest(generate_series(1, coalesce([120, 90][place], 60))) AS age FROM devices)
SELECT TIMESTAMP '2024-03-11' - to_minutes(age) AS event_ts, user_id, prosthesis_id,
    if(age % 17 = 0, 'error', if(age % 3 = 0, 'movement', 'other')) AS event_type,
    (50 + age % 20)::DOUBLE AS signal_level, (10 + age % 7)::DOUBLE AS noise_level,
    (100 - age % 30)::INTEGER AS battery_level
FROM ages"""


def inbox_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load inbox messages into a copy of the event table, and return the inserted events."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    intake.copy_events(warehouse, sources.events())
    intake.load_inbox(warehouse, sources.inbox())
    loaded_events = warehouse.events.read().filter(col("message_id").isNotNull())
    return loaded_events.select("message_id", *EVENTS.names)


# event_id is omitted because the generated IDs only need to be new and unique.
LOADED_MESSAGES_SQL = (
    f"SELECT message_id, {sql.READING_COLUMNS_SQL} FROM {sql.VALID_MESSAGES}"
)


def archive_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV exports into a copy of the event table, and return each line's status."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    intake.copy_events(warehouse, sources.events())
    return intake.import_archive(warehouse, sources.archive())


ARCHIVE_IMPORT_SQL = r"""
WITH split AS (
    SELECT line_id, raw_line,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",][^,]*|),){8}') AS has_eight,
        [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS f
    FROM telemetry_archive),
parsed AS (
    SELECT *,
        try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS event_id,
        try_cast(regexp_extract(if(f[2] LIKE '0000%', '', f[2]),
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP)
            AS event_ts,
        f[3] AS user_id, f[4] AS prosthesis_id, f[5] AS event_type,
        try_cast(regexp_extract(f[6], '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS signal_level,
        try_cast(regexp_extract(f[7], '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS noise_level,
        try_cast(regexp_extract(f[8], '^[+-]?\d+$') AS INTEGER) AS battery_level
    FROM split),
checked AS (
    SELECT *, CASE
        WHEN starts_with(raw_line, 'event_id,') THEN 'header'
        WHEN NOT has_eight OR [v IS NULL FOR v IN [f[1], f[2], f[6], f[7], f[8]]] <> [
            event_id IS NULL, event_ts IS NULL, signal_level IS NULL, noise_level IS NULL,
            battery_level IS NULL] THEN 'malformed'
        WHEN list_count(f[1:5]) < 5 THEN 'incomplete' END AS fault
    FROM parsed),
loaded AS (
    SELECT * EXCLUDE (raw_line, has_eight, f, fault)
    FROM checked ANTI JOIN telemetry_events USING (event_id) WHERE fault IS NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY event_id))
SELECT line_id, coalesce(fault, if(loaded.event_id IS NULL, 'duplicate', 'loaded')) AS status,
    loaded.* EXCLUDE (line_id)
FROM checked LEFT JOIN loaded USING (line_id)"""


def resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated event table, and return the removed duplicates."""
    sources = FileSources(spark, data_dir)
    return intake.deduplicate_events(create_warehouse(sources), sources.events())


RESENT_EVENTS_SQL = f"""
SELECT event_id, min(event_id) OVER (PARTITION BY {sql.READING_COLUMNS_SQL}) AS kept_event_id,
    event_ts, user_id, prosthesis_id
FROM telemetry_events QUALIFY event_id <> kept_event_id"""
