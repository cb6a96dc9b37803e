"""Render reports as CSV or JSON text.

Rows are serialized before the shuffle and then aggregated per report. The report row limit
bounds the size of each group.

JSON does not support non-finite numbers, so non-finite means are written as the strings "NaN",
"Infinity" or "-Infinity" to keep the document valid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from wearmart.functions.csv_text import quote_if_needed
from wearmart.schemas import CRM_COLUMNS, MART, TEXT, nullable_fields

JSON, CSV = "json", "csv"
FORMATS = (JSON, CSV)
DEFAULT_FORMAT = JSON

# Actions applied to a user's document when publishing.
ADDED = "added"
REPLACED = "replaced"
KEPT = "kept"
WITHDRAWN = "withdrawn"

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}


def validate_format(report_format: str) -> None:
    """Raise ``ValueError`` if the report format is not supported."""
    if report_format not in FORMATS:
        raise ValueError(
            f"the report format must be one of {FORMATS}, got {report_format!r}"
        )


def render_documents(
    reports: DataFrame,
    mart_rows: DataFrame,
    key_cols: Sequence[str],
    report_format: Column,
    **aggregates: Column,
) -> DataFrame:
    """Add ``row_count`` and the rendered ``body`` to each report, including empty reports.

    ``reports`` has one row per key with the owner's ``user_id``. ``mart_rows`` holds the rows for
    each key with their ``row_no``. ``aggregates`` are additional aggregations over those rows.
    """
    is_csv = report_format == CSV
    record = when(is_csv, _csv_record()).otherwise(_json_record())
    grouped_records = mart_rows.groupBy(*key_cols).agg(
        collect_list(struct("row_no", record.alias("text"))).alias("records"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    records = coalesce(sort_array("records")["text"], array())
    body = when(is_csv, _csv_body(records)).otherwise(_json_body(records))
    row_count = coalesce(array_size("records"), lit(0)).cast("long")
    return reports.join(grouped_records, list(key_cols), "left").select(
        *reports.columns, row_count.alias("row_count"), *aggregates, body.alias("body")
    )


def diff_documents(old_documents: DataFrame, new_documents: DataFrame) -> DataFrame:
    """Compare each user's old and new documents and return the resulting ``action``.

    Documents are compared by hash to avoid shuffling their bodies.
    """
    old_hashes = old_documents.select("user_id", sha2("body", 256).alias("old"))
    new_hashes = new_documents.select("user_id", sha2("body", 256).alias("new"))
    action = (
        when(col("old").isNull(), ADDED)
        .when(col("new").isNull(), WITHDRAWN)
        .when(col("old") != col("new"), REPLACED)
        .otherwise(KEPT)
    )
    return old_hashes.join(new_hashes, "user_id", "full").select(
        "user_id", action.alias("action")
    )


def summarise_json(documents: DataFrame) -> DataFrame:
    """Return each JSON document's row and event counts, and its first row's hour and CRM fields."""
    count_col = "telemetry_events_count"
    item_schema = StructType(
        [MART[name] for name in ("period_start", *CRM_COLUMNS, count_col)]
    )
    parsed = from_json(
        "body", StructType(nullable_fields(items=ArrayType(item_schema))), _JSON_OPTIONS
    )
    event_count = aggregate(
        "items", lit(0).cast("long"), lambda acc, item: acc + item[count_col]
    )
    first_item = get("items", 0)
    return documents.select("user_id", parsed["items"].alias("items")).select(
        "user_id",
        array_size("items").cast("long").alias("row_count"),
        event_count.alias("event_count"),
        first_item["period_start"].alias("newest_period"),
        *(first_item[name].alias(name) for name in CRM_COLUMNS),
    )


def _csv_record() -> Column:
    fields = [
        (
            quote_if_needed(col(field.name))
            if field.dataType == TEXT
            else col(field.name).cast("string")
        )
        for field in MART
    ]
    return concat_ws(",", *fields)


def _csv_body(records: Column) -> Column:
    return concat(concat_ws("\n", lit(",".join(MART.names)), records), lit("\n"))


def _json_record() -> Column:
    return to_json(struct(*MART.names), _JSON_OPTIONS)


def _json_body(records: Column) -> Column:
    user_id_json = to_json(col("user_id").cast("variant"))
    items = array_join(records, ",")
    return concat(lit('{"user_id":'), user_id_json, lit(',"items":['), items, lit("]}"))
