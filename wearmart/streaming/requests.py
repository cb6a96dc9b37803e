"""Serve a stream of report requests from the mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, to_json
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wearmart.functions.claims import USER_CLAIM
from wearmart.operators.documents import render_documents
from wearmart.operators.requests import (
    OK,
    validate_requests,
    fetch_reports,
    with_report_offsets,
    get_rejected_requests,
)
from wearmart.operators.skew import lookup_join
from wearmart.plans.reporting import DOCUMENT_FILE_OPTIONS, read_requested_rows
from wearmart.schemas import INT, LONG, TEXT, TIME, nullable_fields, required_fields
from wearmart.scratch import materialize
from wearmart.session import run_in_parallel
from wearmart.sources.tables import BatchTable
from wearmart.sources.warehouse import Warehouse
from wearmart.streaming.feeds import for_each_batch

_RESPONSES_SCHEMA = StructType(required_fields(request_id=LONG, document_id=TEXT))
_DOCUMENTS_SCHEMA = StructType(
    required_fields(
        document_id=TEXT,
        user_id=TEXT,
        report_format=TEXT,
        row_count=LONG,
        event_count=LONG,
    )
    + nullable_fields(newest_period=TIME, oldest_period=TIME)
    + required_fields(body=TEXT)
)
_REJECTIONS_SCHEMA = StructType(
    required_fields(request_id=LONG)
    + nullable_fields(user_id=TEXT)
    + required_fields(report_format=TEXT, status=INT, reason=TEXT)
)


def serve_requests(
    warehouse: Warehouse, requests: DataFrame, claim: str = USER_CLAIM
) -> DataStreamWriter:
    """Process each request exactly once, storing either a report document or a rejection reason.

    Requests in a micro-batch that resolve to the same rows and format share one document.
    Responses are written last, so they never reference a missing document.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(
            validate_requests(batch_df, claim), "checked-requests"
        )
        run_in_parallel(
            warehouse.spark,
            lambda: _write_responses(
                warehouse, validated_df.filter(col("status") == OK), batch_id
            ),
            lambda: rejected_requests_table(warehouse).write_batch(
                get_rejected_requests(validated_df), batch_id
            ),
        )

    for table in (
        _responses_table(warehouse),
        _documents_table(warehouse),
        rejected_requests_table(warehouse),
    ):
        table.create()
    return for_each_batch(requests, warehouse, "serve_requests", process_batch)


def read_served_reports(warehouse: Warehouse) -> DataFrame:
    """Return each served request with its document's ``body`` and summary columns."""
    responses_df = _responses_table(warehouse).read()
    documents_df = _documents_table(warehouse).read()
    return lookup_join(responses_df, documents_df, ["document_id"], "inner").drop(
        "document_id"
    )


def rejected_requests_table(warehouse: Warehouse) -> BatchTable:
    """Return the table of requests rejected by :func:`serve_requests`, with their ``reason``."""
    return BatchTable(
        warehouse.spark, warehouse.location("served_refusals"), _REJECTIONS_SCHEMA
    )


def _write_responses(
    warehouse: Warehouse, accepted_df: DataFrame, batch_id: int
) -> None:
    mart_df = materialize(read_requested_rows(warehouse, accepted_df), "requested-rows")
    content_cols = ["user_id", "report_format", "skipped_rows", "returned_rows"]
    document_id = sha2(to_json(struct(lit(batch_id), *content_cols)), 256)
    offsets_df = with_report_offsets(accepted_df, mart_df, warehouse.rules.report_limit)
    responses_df = materialize(
        offsets_df.withColumn("document_id", document_id), "answers"
    )
    report_specs_df = responses_df.select("document_id", *content_cols).distinct()
    _documents_table(warehouse).write_batch(
        _render_reports(report_specs_df, mart_df), batch_id
    )
    _responses_table(warehouse).write_batch(responses_df, batch_id)


def _render_reports(report_specs_df: DataFrame, mart_df: DataFrame) -> DataFrame:
    key_cols = ["document_id", "report_format"]
    return render_documents(
        report_specs_df,
        fetch_reports(report_specs_df, mart_df, key_cols),
        key_cols,
        col("report_format"),
        event_count=F.sum("telemetry_events_count"),
        newest_period=F.max("period_start"),
        oldest_period=F.min("period_start"),
    ).fillna(0, ["event_count"])


def _responses_table(warehouse: Warehouse) -> BatchTable:
    return BatchTable(
        warehouse.spark, warehouse.location("served_answers"), _RESPONSES_SCHEMA
    )


def _documents_table(warehouse: Warehouse) -> BatchTable:
    path = warehouse.location("served_documents")
    return BatchTable(warehouse.spark, path, _DOCUMENTS_SCHEMA, DOCUMENT_FILE_OPTIONS)
