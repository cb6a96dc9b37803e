"""Queries for the customer table, staged snapshots and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from wearmart.operators.customers import diff_snapshots
from wearmart.operators.identity import (
    group_linked_accounts,
    find_duplicate_registrations,
)
from wearmart.plans import customers
from wearmart.plans.refresh import stage_customers
from wearmart.queries import sql_parts as sql
from wearmart.queries.workspace import create_warehouse
from wearmart.schemas import CUSTOMERS
from wearmart.sources.files import FileSources


def crm_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the current customer snapshot to earlier loads and return the full staging table."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    customers.restore_staging(warehouse, sources.customer_snapshots())
    stage_customers(warehouse, sources.customers())
    return warehouse.customer_staging.read()


CRM_STAGE_LOAD_SQL = """
SELECT coalesce(load_id, (SELECT max(load_id) + 1 FROM crm_snapshots), 1) AS load_id,
    user_id, prosthesis_id, client_name,
    coalesce(email, '') AS email, coalesce(country, '') AS country, updated_at
FROM (FROM crm_snapshots UNION ALL BY NAME FROM crm_users)"""


def crm_staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the staged snapshots to the latest version of each record and return the result."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    customers.restore_staging(warehouse, sources.customer_snapshots())
    customers.compact_staging(warehouse)
    return warehouse.customer_staging.read().select(*CUSTOMERS.names, "load_id")


CRM_STAGING_COMPACTION_SQL = f"""
SELECT user_id, prosthesis_id, client_name,
    coalesce(email, '') AS email, coalesce(country, '') AS country, updated_at, load_id
FROM {sql.LATEST_SNAPSHOTS}"""


def crm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending change batches into a copy of the customer table and return it."""
    sources = FileSources(spark, data_dir)
    warehouse = create_warehouse(sources)
    customers.copy_customers(warehouse, sources.customers())
    customers.apply_change_batches(warehouse, sources.customer_changes())
    return warehouse.customers.read().select(CUSTOMERS.names)


CRM_UPSERT_SQL = f"SELECT * EXCLUDE (last_change_id) FROM {sql.UPSERTED_CUSTOMERS}"


def crm_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of inserts, updates and deletes from the full customer snapshots."""
    return diff_snapshots(FileSources(spark, data_dir).customer_snapshots())


_LOADS = """(
    SELECT load_id, lead(load_id) OVER (ORDER BY load_id) AS next_load_id,
        row_number() OVER (ORDER BY load_id) AS load_no
    FROM (SELECT DISTINCT load_id FROM crm_snapshots))"""

CRM_SNAPSHOT_DIFF_SQL = f"""
WITH present AS (
    SELECT load_id, user_id, prosthesis_id,
        struct_pack(client_name, email, country, updated_at) AS record
    FROM crm_snapshots),
previous AS (
    SELECT next_load_id AS load_id, user_id, prosthesis_id, record AS old_record
    FROM present JOIN {_LOADS} USING (load_id) WHERE next_load_id IS NOT NULL)
SELECT load_id,
    CASE WHEN old_record IS NULL THEN 'insert' WHEN record IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    user_id, prosthesis_id, unnest(coalesce(record, old_record))
FROM present FULL JOIN previous USING (load_id, user_id, prosthesis_id)
WHERE record IS DISTINCT FROM old_record"""


def crm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the customer attribute history with validity ranges (SCD Type 2)."""
    sources = FileSources(spark, data_dir)
    return customers.publish_history(
        create_warehouse(sources), sources.customer_snapshots()
    )


CRM_HISTORY_SQL = f"""
WITH islands AS (
    SELECT *, load_no - row_number() OVER (
        PARTITION BY user_id, prosthesis_id, client_name, email, country ORDER BY load_id) AS island
    FROM crm_snapshots JOIN {_LOADS} USING (load_id))
SELECT user_id, prosthesis_id,
    row_number() OVER (PARTITION BY user_id, prosthesis_id ORDER BY min(load_id))::INTEGER
        AS version_no,
    client_name, email, country,
    min(load_id) AS from_load_id, last(next_load_id ORDER BY load_id) AS until_load_id
FROM islands GROUP BY user_id, prosthesis_id, client_name, email, country, island"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user accounts into connected components by shared prosthesis id or email address."""
    return group_linked_accounts(FileSources(spark, data_dir).customers())


LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE ties AS (
    SELECT user_id, 'prosthesis ' || prosthesis_id AS tie FROM crm_users
    UNION SELECT user_id, 'email ' || nullif({sql.normalize_text_sql("email")}, '') FROM crm_users),
links AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM ties a JOIN ties b USING (tie)),
reachable AS (
    FROM links
    UNION SELECT r.user_id, l.other FROM reachable r JOIN links l ON r.other = l.user_id)
SELECT user_id, min(other) AS group_user_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reachable GROUP BY user_id"""


def duplicate_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers likely registered under two user ids, with match evidence and a score."""
    return find_duplicate_registrations(FileSources(spark, data_dir).customers())
