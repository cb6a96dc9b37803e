"""Data quality checks for constraints files do not enforce: nulls, keys, ranges and completeness."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from wearmart.functions.metrics import ERROR, MOVEMENT, OTHER
from wearmart.functions.predicates import any_of
from wearmart.functions.text import trimmed_lower
from wearmart.functions.time import day_of, micros_between, minutes, time_literal
from wearmart.operators.rollup import rollup_hours
from wearmart.operators.skew import with_group_totals
from wearmart.periods import EARLIEST_PLAUSIBLE
from wearmart.schemas import CUSTOMER_DETAILS, HOURLY_KEY, DEVICE_KEY, READING_COLUMNS


def find_incomplete_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in ``missing_columns``."""
    missing_columns = array_compact(
        array(*(when(col(name).isNull(), name) for name in required_columns))
    )
    incomplete = df.filter(any_of(col(name).isNull() for name in required_columns))
    return incomplete.withColumn("missing_columns", missing_columns)


def count_nulls(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return one row per required column with its null count and the total of incomplete rows."""
    totals = df.agg(
        count("*").alias("rows_checked"),
        count_if(any_of(col(name).isNull() for name in required_columns)).alias(
            "table_bad_rows"
        ),
        *(count_if(col(name).isNull()).alias(name) for name in required_columns),
    )
    per_column = totals.unpivot(
        ["rows_checked", "table_bad_rows"],
        list(required_columns),
        "column_name",
        "null_rows",
    )
    return per_column.select(
        "column_name", "rows_checked", "null_rows", "table_bad_rows"
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of distinct rows (``variants``).

    One variant means exact duplicates; more means conflicting rows. Keys with a null are skipped.
    """
    return (
        df.filter(~any_of(col(name).isNull() for name in key))
        .groupBy(df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*key)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("variants"))
        .filter(col("row_count") > 1)
    )


def count_domain_violations(events: DataFrame) -> DataFrame:
    """Count, per day, values that fit the event schema but fall outside the expected domain."""
    valid_types = [MOVEMENT, ERROR, OTHER]
    is_unknown_type = ~col("event_type").isin(valid_types)

    def is_invalid_id(value: Column) -> Column:
        return (value == "") | value.startswith(" ") | value.endswith(" ")

    checks = {
        "unknown_types": is_unknown_type,
        "misspelt_types": is_unknown_type
        & trimmed_lower(col("event_type")).isin(valid_types),
        "bad_battery": ~col("battery_level").between(0, 100),
        "bad_ids": any_of(is_invalid_id(col(name)) for name in DEVICE_KEY),
        "null_signal": col("signal_level").isNull(),
        "null_noise": col("noise_level").isNull(),
        "null_battery": col("battery_level").isNull(),
    }
    return events.groupBy(day_of(col("event_ts")).alias("event_day")).agg(
        count("*").alias("event_count"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return events that duplicate another except for their id, with the lowest id in each group."""
    return (
        with_group_totals(events, READING_COLUMNS, kept_event_id=F.min("event_id"))
        .filter(col("event_id") != col("kept_event_id"))
        .select("event_id", "kept_event_id", "event_ts", *DEVICE_KEY)
    )


def detect_clock_faults(
    messages: DataFrame,
    events: DataFrame,
    tolerance_minutes: int = 1,
    earliest_plausible: datetime = EARLIEST_PLAUSIBLE,
) -> DataFrame:
    """Find user-device pairs with clock faults in valid, deduplicated messages or stored events.

    A clock is reset if it reports a time before ``earliest_plausible``. It is ahead if a reading's
    timestamp exceeds its arrival time by more than the tolerance. Only messages have an arrival
    time, so only they can reveal a clock that is ahead or show when a fault occurred.
    ``is_still_wrong`` is true if the last message or the last event to arrive is faulty.
    """
    event_ts = col("event_ts")
    received_at = col("received_at")
    event_id = col("event_id")
    is_ahead = event_ts - received_at > minutes(tolerance_minutes)
    is_reset = event_ts < time_literal(earliest_plausible)
    fault_at = when(is_ahead | is_reset, received_at)

    def is_latest_faulty(arrival_order: Column) -> Column:
        return coalesce(
            F.max(when(is_ahead | is_reset, arrival_order)) == F.max(arrival_order),
            lit(False),
        )

    return (
        messages.unionByName(events, allowMissingColumns=True)
        .groupBy(*DEVICE_KEY)
        .agg(
            count(received_at).alias("message_count"),
            count(event_id).alias("event_count"),
            count_if(is_ahead).alias("ahead_count"),
            F.max(when(is_ahead, micros_between(received_at, event_ts))).alias(
                "greatest_lead_us"
            ),
            count_if(is_reset).alias("reset_count"),
            F.min(fault_at).alias("first_fault_at"),
            F.max(fault_at).alias("last_fault_at"),
            (is_latest_faulty(received_at) | is_latest_faulty(event_id)).alias(
                "is_still_wrong"
            ),
        )
        .filter(col("ahead_count") + col("reset_count") > 0)
    )


def find_attribute_conflicts(customers: DataFrame) -> DataFrame:
    """Find users whose device records conflict on an attribute (``detail``), so a report shows both.

    Blank values, leading and trailing spaces, and ASCII case are ignored. ``latest_value`` comes
    from the most recently updated record, with ties broken by the highest prosthesis id.
    ``differing_records`` counts the records that would need correcting to match it.
    """
    record = struct("updated_at", "prosthesis_id", "value")
    return (
        customers.unpivot(
            [*DEVICE_KEY, "updated_at"], CUSTOMER_DETAILS, "detail", "value"
        )
        .withColumn("variant", trimmed_lower(col("value")))
        .filter(col("variant") != "")
        .groupBy("user_id", "detail", "variant")
        .agg(count("*").alias("records"), F.max(record).alias("latest"))
        .groupBy("user_id", "detail")
        .agg(
            count("*").alias("variants"),
            F.max("latest")["value"].alias("latest_value"),
            (F.sum("records") - max_by("records", "latest")).alias("differing_records"),
        )
        .filter(col("variants") > 1)
    )


def check_customer_coverage(
    events: DataFrame, customers: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Check referential integrity between events and customers for each user-device pair in either.

    A registered pair is ``matched``, or ``idle`` if it has no events. An unregistered pair is
    ``deleted`` (former customer), ``other_owner`` (device registered to another user) or ``unknown``.
    """
    activity = events.groupBy(*DEVICE_KEY).agg(
        count("*").alias("event_count"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )

    def flag_keys(df: DataFrame, key: Sequence[str], flag_column: str) -> DataFrame:
        return df.select(*key).distinct().withColumn(flag_column, lit(True))

    status = (
        when(col("event_count").isNull(), "idle")
        .when(col("is_customer"), "matched")
        .when(col("was_customer"), "deleted")
        .when(col("has_owner"), "other_owner")
        .otherwise("unknown")
    )
    return (
        activity.join(
            flag_keys(snapshots, DEVICE_KEY, "was_customer"), DEVICE_KEY, "left"
        )
        .join(flag_keys(customers, DEVICE_KEY, "is_customer"), DEVICE_KEY, "full")
        .join(
            flag_keys(customers, ["prosthesis_id"], "has_owner"),
            "prosthesis_id",
            "left",
        )
        .select(
            *DEVICE_KEY,
            status.alias("status"),
            "event_count",
            "first_event_ts",
            "last_event_ts",
        )
        .fillna(0, ["event_count"])
    )


def reconcile_mart(mart: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile any mart against its source events by hour to find missing and duplicate rows."""
    event_count = col("telemetry_events_count")
    expected = rollup_hours(events).select(*HOURLY_KEY, event_count.alias("expected"))
    actual = mart.groupBy(*HOURLY_KEY).agg(
        F.sum(event_count).alias("stored"), count("*").alias("copies")
    )
    is_consistent = (
        (col("missing_keys") == 0)
        & (col("repeated_keys") == 0)
        & (col("source_events") == col("mart_events"))
    )
    return (
        expected.join(actual, HOURLY_KEY, "full")
        .fillna(0, ["expected", "stored", "copies"])
        .groupBy("period_start")
        .agg(
            F.sum("expected").alias("source_events"),
            F.sum("stored").alias("mart_events"),
            count_if(col("expected") > 0).alias("expected_rows"),
            F.sum("copies").alias("mart_rows"),
            count_if(col("copies") == 0).alias("missing_keys"),
            count_if(col("copies") > 1).alias("repeated_keys"),
        )
        .withColumn("consistent", is_consistent)
    )
