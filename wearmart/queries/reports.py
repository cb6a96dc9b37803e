"""Usage report queries, served from a newly backfilled mart."""

from pyspark.sql import DataFrame, SparkSession

from wearmart.operators.documents import CSV, JSON
from wearmart.operators.reports import build_page_index
from wearmart.operators.requests import (
    validate_requests,
    with_report_offsets,
    get_request_outcomes,
)
from wearmart.operators.rollup import rollup_hours
from wearmart.plans import reporting
from wearmart.queries import sql_parts as sql
from wearmart.queries.workspace import create_backfilled_warehouse
from wearmart.schemas import ACTIVITY_COLUMNS
from wearmart.scratch import materialize
from wearmart.sources.exports import read_csv_report, read_json_report
from wearmart.sources.files import FileSources

EXAMPLE_USER = "u-0000001"


def _reports_sql(condition: str) -> str:
    return f"""
    SELECT row_number() OVER (PARTITION BY user_id ORDER BY {sql.REPORT_ORDER})::INTEGER
        AS row_no, *
    FROM {sql.MART} WHERE {condition} QUALIFY row_no <= 5000"""


def user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 5,000 hourly usage rows for one user, newest first."""
    return reporting.read_report(
        create_backfilled_warehouse(FileSources(spark, data_dir)), EXAMPLE_USER
    )


USER_REPORT_SQL = _reports_sql(f"user_id = '{EXAMPLE_USER}'")


def user_report_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one user's report between timezone-aware bounds that are not hour-aligned."""
    warehouse = create_backfilled_warehouse(FileSources(spark, data_dir))
    return reporting.read_report(
        warehouse,
        EXAMPLE_USER,
        "2024-02-29T12:30:00+03:00",
        "2024-03-10T03:15:00-04:00",
    )


USER_REPORT_RANGE_SQL = _reports_sql(
    f"""user_id = '{EXAMPLE_USER}'
    AND period_start >= '2024-02-29 09:30:00' AND period_end <= '2024-03-10 07:15:00'"""
)


def user_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a week of one user's report as CSV, and read the file back."""
    warehouse = create_backfilled_warehouse(FileSources(spark, data_dir))
    output_dir = warehouse.location("download")
    path = reporting.export_report(
        warehouse, EXAMPLE_USER, output_dir, "2024-02-26 00:30", "2024-03-04 00:30", CSV
    )
    return read_csv_report(spark, path)


USER_REPORT_CSV_SQL = _reports_sql(
    f"""user_id = '{EXAMPLE_USER}'
    AND period_start >= '2024-02-26 00:30:00' AND period_end <= '2024-03-04 00:30:00'"""
)


def user_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one user's report through month end as JSON, and read the file back."""
    warehouse = create_backfilled_warehouse(FileSources(spark, data_dir))
    output_dir = warehouse.location("download")
    path = reporting.export_report(
        warehouse, EXAMPLE_USER, output_dir, end="2024-03-01 00:00"
    )
    return read_json_report(spark, path)


USER_REPORT_JSON_SQL = f"""
SELECT user_id AS report_user_id, *
FROM ({_reports_sql(f"user_id = '{EXAMPLE_USER}' AND period_end <= '2024-03-01 00:00:00'")})"""


def all_user_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all user reports to a single table, and return it."""
    return reporting.publish_all_reports(
        create_backfilled_warehouse(FileSources(spark, data_dir))
    )


ALL_USER_REPORTS_SQL = _reports_sql("user_id <> ''")


def bulk_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a downloadable CSV report for every customer, and return the documents."""
    sources = FileSources(spark, data_dir)
    return reporting.publish_documents(
        create_backfilled_warehouse(sources), sources.customers(), CSV
    )


def bulk_json_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a downloadable JSON report for every customer, and return the documents."""
    sources = FileSources(spark, data_dir)
    return reporting.publish_documents(
        create_backfilled_warehouse(sources), sources.customers(), JSON
    )


def request_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows for each request, filtered to its caller and time range."""
    sources = FileSources(spark, data_dir)
    return reporting.answer_requests(
        create_backfilled_warehouse(sources), sources.report_requests()
    )


REQUEST_REPORTS_SQL = f"""
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY {sql.REPORT_ORDER})::INTEGER AS row_no, m.*
FROM {sql.VALIDATED_REQUESTS} JOIN {sql.MART} m ON {sql.REQUEST_JOIN_CONDITION}
QUALIFY row_no <= 5000"""


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status code, row counts and truncation flag for each report request."""
    sources = FileSources(spark, data_dir)
    validated_requests = materialize(
        validate_requests(sources.report_requests()), "checked-requests"
    )
    return get_request_outcomes(
        with_report_offsets(validated_requests, rollup_hours(sources.events()))
    )


REQUEST_OUTCOMES_SQL = f"""
SELECT request_id, caller AS user_id, status, count(period_start) AS matching_rows,
    least(matching_rows, 5000) AS returned_rows, matching_rows > 5000 AS truncated
FROM {sql.VALIDATED_REQUESTS} LEFT JOIN {sql.HOURLY} ON {sql.REQUEST_JOIN_CONDITION}
GROUP BY request_id, caller, status"""


def report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a page index of each user's full history, for fetching rows beyond the report limit."""
    activity = rollup_hours(FileSources(spark, data_dir).events()).select(
        ACTIVITY_COLUMNS
    )
    return build_page_index(materialize(activity, "activity"))


REPORT_PAGES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {sql.REPORT_ORDER}) AS n
    FROM {sql.HOURLY} WHERE user_id <> '')
SELECT user_id, ((n - 1) // 5000 + 1)::INTEGER AS page_no,
    count(*) AS row_count, sum(telemetry_events_count)::BIGINT AS event_count,
    arg_min(period_start, n) AS first_period_start,
    arg_min(prosthesis_id, n) AS first_prosthesis_id,
    arg_max(period_start, n) AS last_period_start,
    arg_max(prosthesis_id, n) AS last_prosthesis_id
FROM numbered GROUP BY ALL"""
