"""Serve reports from the mart for a single user, all users, or a batch of requests.

Callers must pass an already verified user id or claims. Restricting a report to its owner is a
filter, not access control: anyone with the Spark session can read the whole mart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from wearmart.functions.claims import USER_CLAIM
from wearmart.operators.documents import (
    DEFAULT_FORMAT,
    KEPT,
    diff_documents,
    render_documents,
    validate_format,
)
from wearmart.operators.frames import create_single_row_df
from wearmart.operators.reports import build_all_reports, build_user_report
from wearmart.operators.requests import (
    OK,
    validate_requests,
    fetch_reports,
    with_report_offsets,
    get_rejected_requests,
    get_bounding_period,
)
from wearmart.periods import ALL_TIME, TimestampLike, Period
from wearmart.schemas import LONG, TEXT, required_fields
from wearmart.scratch import materialize
from wearmart.session import get_shuffle_partitions
from wearmart.sources.exports import write_document
from wearmart.sources.tables import Table, VersionedTable
from wearmart.sources.warehouse import Warehouse

USER_REPORTS_TABLE = "user_reports"
REJECTED_REQUESTS_TABLE = "refused_requests"

# Keep row groups small: a document can exceed 1 MB, and readers load a whole row group into memory.
DOCUMENT_FILE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "20",
    "parquet.enable.dictionary#body": "false",
}

_DOCUMENT_SCHEMA = StructType(required_fields(user_id=TEXT, row_count=LONG, body=TEXT))


def read_report(
    warehouse: Warehouse,
    user_id: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Read one user's report from the mart for the hours that fall entirely within the bounds.

    Each bound is optional and is treated as UTC unless it has an offset. An empty user id or an
    unparseable bound raises ``ValueError``; reversed bounds return no rows.
    """
    period = Period.between(start, end)
    user_rows = warehouse.mart.read(period, [user_id] if user_id else [])
    return build_user_report(user_rows, user_id, period, warehouse.rules.report_limit)


def export_report(
    warehouse: Warehouse,
    user_id: str,
    folder: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    report_format: str = DEFAULT_FORMAT,
    name: str = "report",
) -> str:
    """Write a user's report to a folder as ``<name>.json`` or ``<name>.csv`` and return its path.

    Existing files are never overwritten, so each export to the same folder needs a unique name.
    """
    validate_format(report_format)
    report_rows = read_report(warehouse, user_id, start, end)
    user = create_single_row_df(warehouse.spark, user_id=user_id)
    document = render_documents(user, report_rows, ["user_id"], lit(report_format))
    return write_document(document, folder, f"{name}.{report_format}")


def publish_all_reports(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Write every user's report for a period to a single table and return it."""
    report_rows = build_all_reports(
        warehouse.mart.read(period), period, warehouse.rules.report_limit
    )
    return warehouse.publish(USER_REPORTS_TABLE, report_rows)


def publish_documents(
    warehouse: Warehouse, customers: DataFrame, report_format: str
) -> DataFrame:
    """Publish and return a rendered report for every customer, including those with no usage."""
    republish_documents(warehouse, customers, report_format)
    return read_published_documents(warehouse, report_format)


def republish_documents(
    warehouse: Warehouse, customers: DataFrame, report_format: str
) -> DataFrame:
    """Refresh the published documents and return the ``action`` taken for each user.

    Readers switch to the new version atomically, so an interrupted run leaves the old one live.
    If no document changed, the draft is discarded. Documents of removed customers are then purged
    from superseded versions; a rerun completes an interrupted purge.
    """
    validate_format(report_format)
    users = customers.select("user_id").filter(col("user_id") != "").distinct()
    report_rows = build_all_reports(
        warehouse.mart.read(), limit=warehouse.rules.report_limit
    )
    documents = render_documents(users, report_rows, ["user_id"], lit(report_format))
    table = _document_table(warehouse, report_format)
    draft = table.draft(documents, shuffle=False)
    actions = materialize(
        diff_documents(table.read(), draft.read()), "document-changes"
    )
    if table.version() is not None and actions.filter(col("action") != KEPT).isEmpty():
        table.abandon(draft)
    else:
        table.adopt(draft)
    _purge_removed_users(table)
    return actions


def read_published_documents(warehouse: Warehouse, report_format: str) -> DataFrame:
    """Read all current documents in a format. The result is empty before the first publish."""
    validate_format(report_format)
    return _document_table(warehouse, report_format).read()


def fetch_document(warehouse: Warehouse, user_id: str, report_format: str) -> DataFrame:
    """Fetch one customer's published document, listing and scanning only their bucket."""
    validate_format(report_format)
    table = _document_table(warehouse, report_format)
    if table.version() is None:
        raise FileNotFoundError(f"no {report_format} documents are published")
    current_version = table.create()
    num_buckets = current_version.greatest("bucket_count") or 1
    (bucket,) = (
        create_single_row_df(warehouse.spark, user_id=user_id)
        .select(_user_bucket(num_buckets))
        .first()
    )
    partition_path = f"bucket_count={num_buckets}/user_bucket={bucket}"
    documents = current_version.scan(
        [partition_path] if current_version.folder.has(partition_path) else []
    )
    return documents.filter(col("user_id") == user_id).select(_DOCUMENT_SCHEMA.names)


def answer_requests(
    warehouse: Warehouse, requests: DataFrame, claim: str = USER_CLAIM
) -> DataFrame:
    """Return the report rows for each valid request and store rejected requests with a reason."""
    validated_requests = materialize(
        validate_requests(requests, claim), "checked-requests"
    )
    warehouse.publish(
        REJECTED_REQUESTS_TABLE, get_rejected_requests(validated_requests)
    )
    mart_rows = materialize(
        read_requested_rows(warehouse, validated_requests), "requested-rows"
    )
    requests_with_offsets = with_report_offsets(
        validated_requests, mart_rows, warehouse.rules.report_limit
    )
    return fetch_reports(
        materialize(requests_with_offsets, "located-requests"), mart_rows
    )


def read_requested_rows(
    warehouse: Warehouse, validated_requests: DataFrame
) -> DataFrame:
    """Read mart rows for users with accepted requests, within those requests' bounding period."""
    accepted_requests = validated_requests.filter(col("status") == OK)
    return warehouse.mart.read_users(
        accepted_requests, get_bounding_period(accepted_requests)
    )


def _document_table(warehouse: Warehouse, report_format: str) -> VersionedTable:
    """Return the document table, bucketed to match the rendering partitions to avoid a shuffle."""
    return warehouse.versioned(
        f"report_documents_{report_format}",
        _DOCUMENT_SCHEMA,
        partitions=_bucket_partition_columns(get_shuffle_partitions(warehouse.spark)),
        order=["user_id"],
        write_options=DOCUMENT_FILE_OPTIONS,
    )


def _purge_removed_users(table: VersionedTable) -> None:
    """Purge users with no document in the current version from all other versions."""
    spark = table.spark
    current_version = table.create()
    for version in table.all_versions():
        if version.path != current_version.path and (
            num_buckets := version.greatest("bucket_count")
        ):
            partition_columns = _bucket_partition_columns(num_buckets)
            options = DOCUMENT_FILE_OPTIONS
            version_table = Table(
                spark,
                version.path,
                _DOCUMENT_SCHEMA,
                partition_columns,
                write_options=options,
            )
            removed_users = (
                version_table.read()
                .select("user_id")
                .join(current_version.read(), "user_id", "left_anti")
            )
            removed_users = materialize(removed_users, "withdrawn")
            version_table.erase(removed_users, version_table.locate(removed_users))


def _bucket_partition_columns(num_buckets: int) -> dict[str, Column]:
    return {"bucket_count": lit(num_buckets), "user_bucket": _user_bucket(num_buckets)}


def _user_bucket(num_buckets: int) -> Column:
    return pmod(F.hash("user_id"), lit(num_buckets))
