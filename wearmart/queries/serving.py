"""Queries that serve up-to-date reports as the mart is updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wearmart.operators.documents import JSON, summarise_json
from wearmart.operators.enrich import LEGACY_NULL_TEXT
from wearmart.operators.frames import union_all
from wearmart.operators.intake import get_valid_messages
from wearmart.periods import Period
from wearmart.plans import maintenance, refresh, reporting
from wearmart.queries import sql_parts as sql
from wearmart.queries.mart import FIRST_HOUR_OF_MARCH, LAST_HOUR_OF_FEBRUARY
from wearmart.queries.reports import EXAMPLE_USER
from wearmart.queries.workspace import create_warehouse
from wearmart.rules import Rules
from wearmart.schemas import READING_COLUMNS
from wearmart.scratch import materialize
from wearmart.sources.files import FileSources

FIRST_PUBLICATION = "2024-03-10 00:00:00"


def live_mart_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the example users' reports after each of four updates to the same mart.

    The updates backfill through February, refresh the first hour of March, rebuild the last hour
    of February with late-arriving readings, and backfill the remaining history.
    """
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources, Rules(null_text=LEGACY_NULL_TEXT))
    mart = warehouse.mart
    events = sources.events()
    customers = sources.customers()
    late_readings = get_valid_messages(sources.inbox())
    all_readings = union_all(
        events.select(READING_COLUMNS), late_readings.select(READING_COLUMNS)
    )
    period_before, period_after = FIRST_HOUR_OF_MARCH.outside()
    stages = (
        lambda: maintenance.backfill(mart, events, customers, period_before),
        lambda: refresh.refresh_hour(warehouse, sources, FIRST_HOUR_OF_MARCH),
        lambda: maintenance.rebuild_hours(
            mart, all_readings, customers, LAST_HOUR_OF_FEBRUARY
        ),
        lambda: maintenance.backfill(mart, events, customers, period_after),
    )
    user_ids = _select_example_users(customers)
    stage_reports = []
    for stage_no, update_mart in enumerate(stages, 1):
        update_mart()
        reports = union_all(
            *(reporting.read_report(warehouse, user_id) for user_id in user_ids)
        )
        stage_reports.append(
            materialize(reports.select(lit(stage_no).alias("stage_no"), "*"), "served")
        )
    return union_all(*stage_reports)


LIVE_MART_SERVING_SQL = f"""
WITH spelt AS (
    SELECT * REPLACE (coalesce(email, 'None') AS email, coalesce(country, 'None') AS country)
    FROM crm_users),
readers AS (
    SELECT '{EXAMPLE_USER}' AS user_id UNION ALL
    SELECT min(user_id) FROM crm_users
    WHERE email IS NULL AND user_id NOT IN ('', '{EXAMPLE_USER}')),
with_late AS (
    FROM telemetry_events UNION ALL BY NAME
    FROM {sql.VALID_MESSAGES} WHERE date_trunc('hour', event_ts) = '2024-02-29 23:00:00'),
built AS {sql.mart(customers="spelt")},
corrected AS {sql.mart("with_late", "spelt")},
stages AS (
    SELECT 1 AS stage_no, * FROM built WHERE period_start < '2024-03-01'
    UNION ALL SELECT 2, * FROM built WHERE period_start <= '2024-03-01'
    UNION ALL SELECT 3, * FROM corrected WHERE period_start <= '2024-03-01'
    UNION ALL SELECT 4, * FROM corrected)
SELECT stage_no,
    row_number() OVER (PARTITION BY stage_no, user_id ORDER BY {sql.REPORT_ORDER})::INTEGER
        AS row_no, * EXCLUDE (stage_no)
FROM stages SEMI JOIN readers USING (user_id) QUALIFY row_no <= 5000"""


def report_republication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports, republish with newer data, and return the action taken for each."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    snapshots = sources.customer_snapshots()
    initial_snapshot = snapshots.filter(
        col("load_id") == snapshots.agg(F.min("load_id")).scalar()
    )
    initial_events = sources.events(Period.between(end=FIRST_PUBLICATION))
    maintenance.backfill(warehouse.mart, initial_events, initial_snapshot)
    reporting.publish_documents(warehouse, initial_snapshot, JSON)

    customers = sources.customers()
    maintenance.roll_forward(
        warehouse.mart, sources.events(), customers, FIRST_PUBLICATION
    )
    actions = reporting.republish_documents(warehouse, customers, JSON)
    summaries = summarise_json(reporting.read_published_documents(warehouse, JSON))
    return actions.join(summaries, "user_id", "left")


def _publication_sql(events: str, customers: str) -> str:
    return f"""(
    SELECT user_id, count(period_start) AS row_count,
        coalesce(sum(telemetry_events_count), 0)::BIGINT AS event_count,
        list(struct_pack(period_start, prosthesis_id, telemetry_events_count,
            crm_client_name, crm_email, crm_country) ORDER BY {sql.REPORT_ORDER}) AS items
    FROM (SELECT DISTINCT user_id FROM {customers} WHERE user_id <> '') LEFT JOIN (
        FROM {sql.mart(events, customers)}
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {sql.REPORT_ORDER}) <= 5000
    ) USING (user_id) GROUP BY user_id)"""


REPORT_REPUBLICATION_SQL = f"""
WITH early_events AS (FROM telemetry_events WHERE event_ts < '{FIRST_PUBLICATION}'),
first_load AS (FROM crm_snapshots QUALIFY load_id = min(load_id) OVER ()),
earlier AS {_publication_sql("early_events", "first_load")},
later AS {_publication_sql("telemetry_events", "crm_users")}
SELECT coalesce(earlier.user_id, later.user_id) AS user_id,
    CASE WHEN earlier.user_id IS NULL THEN 'added' WHEN later.user_id IS NULL THEN 'withdrawn'
        WHEN earlier.items IS DISTINCT FROM later.items THEN 'replaced' ELSE 'kept' END AS action,
    later.row_count, later.event_count, later.items[1].period_start AS newest_period,
    later.items[1].crm_client_name AS crm_client_name, later.items[1].crm_email AS crm_email,
    later.items[1].crm_country AS crm_country
FROM earlier FULL JOIN later ON earlier.user_id = later.user_id"""


def _select_example_users(customers: DataFrame) -> list[str]:
    """Return the IDs of the example user and the first other user with a null email, if any."""
    candidates = customers.filter(
        col("email").isNull() & ~col("user_id").isin("", EXAMPLE_USER)
    )
    (other_user_id,) = candidates.agg(F.min("user_id")).first()
    return [EXAMPLE_USER] if other_user_id is None else [EXAMPLE_USER, other_user_id]
