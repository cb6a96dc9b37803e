"""Customer record versioning: upserts, deduplication, change feeds and SCD Type 2 history.

The two conflict resolution rules differ intentionally. The customer table is last-write-wins,
regardless of ``updated_at``. Staging keeps the latest ``updated_at``, regardless of load order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    localtimestamp,
    max_by,
    struct,
    when,
)

from wearmart.functions.predicates import any_of
from wearmart.operators.frames import latest_per_key
from wearmart.operators.skew import lookup_join
from wearmart.schemas import (
    CUSTOMER_DETAILS,
    CUSTOMER_STAGING,
    DEVICE_KEY,
    REQUIRED_CUSTOMER_COLUMNS,
)
from wearmart.scratch import materialize

_RECORD_COLUMNS = [*CUSTOMER_DETAILS, "updated_at"]
_VERSION_COLUMNS = ["updated_at", "load_id"]


def with_default_updated_at(
    records: DataFrame, default: Column | None = None
) -> DataFrame:
    """Fill a missing or null ``updated_at``, defaulting to the current UTC time."""
    if default is None:
        default = convert_timezone(None, lit("UTC"), localtimestamp())
    existing_cols = [col("updated_at")] if "updated_at" in records.columns else []
    return records.withColumn("updated_at", coalesce(*existing_cols, default))


def to_staging(snapshots: DataFrame, null_text: str = "") -> DataFrame:
    """Select the staging columns, replacing a null email or country with ``null_text``."""
    return snapshots.select(CUSTOMER_STAGING.names).fillna(
        null_text, ["email", "country"]
    )


def get_latest_versions(staged: DataFrame) -> DataFrame:
    """Keep the latest row per user-device pair by ``updated_at``, then by ``load_id``."""
    return latest_per_key(
        staged.select(*DEVICE_KEY, *_RECORD_COLUMNS, "load_id"),
        DEVICE_KEY,
        _VERSION_COLUMNS,
    )


def find_rejected_batches(changes: DataFrame) -> DataFrame:
    """Return the ``batch_id`` and ``reason`` of each batch that must be rejected in full."""
    is_incomplete = any_of(col(name).isNull() for name in REQUIRED_CUSTOMER_COLUMNS)
    reason = when(bool_or("incomplete"), "missing_required_value").when(
        F.max("copies") > 1, "repeated_key"
    )
    return (
        changes.groupBy("batch_id", *DEVICE_KEY)
        .agg(bool_or(is_incomplete).alias("incomplete"), count("*").alias("copies"))
        .groupBy("batch_id")
        .agg(reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def with_rejection_reason(changes: DataFrame) -> DataFrame:
    """Add the batch rejection ``reason`` to each change, or null if its batch is accepted."""
    return lookup_join(changes, find_rejected_batches(changes), ["batch_id"])


def get_latest_writes(accepted_changes: DataFrame) -> DataFrame:
    """Return the latest accepted record per user-device pair, with its ``last_change_id``.

    Each write replaces the whole record, so keeping the write from each pair's last batch is
    equivalent to applying the batches sequentially.
    """
    writes = with_default_updated_at(accepted_changes, col("received_at"))
    writes = writes.withColumnRenamed("change_id", "last_change_id")
    writes = writes.select(*DEVICE_KEY, *_RECORD_COLUMNS, "last_change_id", "batch_id")
    return latest_per_key(writes, DEVICE_KEY, ["batch_id"]).drop("batch_id")


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between consecutive full loads."""
    upsert_type = when(~col("in_previous_load"), "insert").when(
        col("changed"), "update"
    )
    is_deleted = ~col("in_next_load") & col("next_load_id").isNotNull()
    changes = array(
        struct("load_id", upsert_type.alias("change_type")),
        struct(
            col("next_load_id").alias("load_id"),
            when(is_deleted, "delete").alias("change_type"),
        ),
    )
    return (
        _compare_adjacent_loads(snapshots, _RECORD_COLUMNS)
        .select(inline(changes), *DEVICE_KEY, *_RECORD_COLUMNS)
        .filter(col("change_type").isNotNull())
    )


def build_scd2_history(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per user-device pair and version.

    A version covers consecutive loads with unchanged attributes. It is valid from ``from_load_id``
    (inclusive) to ``until_load_id`` (exclusive), which is null for the current version.
    """
    is_new_version = ~col("in_previous_load") | col("changed")
    version_no = count_if(is_new_version).over(
        Window.partitionBy(*DEVICE_KEY).orderBy("load_id")
    )
    return (
        _compare_adjacent_loads(snapshots, CUSTOMER_DETAILS)
        .withColumn("version_no", version_no.cast("int"))
        .groupBy(*DEVICE_KEY, "version_no", *CUSTOMER_DETAILS)
        .agg(
            F.min("load_id").alias("from_load_id"),
            max_by("next_load_id", "load_id").alias("until_load_id"),
        )
    )


def _compare_adjacent_loads(
    snapshots: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Flag whether each row's key exists in adjacent loads and whether ``tracked_cols`` changed.

    Partitions of both windows hold at most one row per load, regardless of customer count. The load
    list is materialized so Spark knows its size and avoids shuffling the snapshots by load.
    """
    loads = (
        snapshots.select("load_id")
        .distinct()
        .withColumn("next_load_id", lead("load_id").over(Window.orderBy("load_id")))
    )
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("load_id")
    values = struct(*tracked_cols)
    return snapshots.join(materialize(loads, "loads"), "load_id").withColumns(
        {
            "in_previous_load": lag("next_load_id")
            .over(device_window)
            .eqNullSafe(col("load_id")),
            "in_next_load": lead("load_id")
            .over(device_window)
            .eqNullSafe(col("next_load_id")),
            "changed": ~lag(values).over(device_window).eqNullSafe(values),
        }
    )
