"""Parse the scheduler's run log for the hourly job to find which hours were built and when."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from wearmart.functions.time import (
    bucket_start,
    hour_start,
    hours,
    month_key,
    parse_utc,
)
from wearmart.schemas import DEVICE_KEY

SUCCESS = "success"


def validate_windows(runs: DataFrame) -> DataFrame:
    """Add each run's UTC bounds, its month, and a ``verdict`` on whether it spans one clock hour."""
    start = col("period_start")
    end = col("period_end")
    validation_status = (
        when(start.isNull() | end.isNull(), "unreadable")
        .when(end <= start, "reversed")
        .when(end != start + hours(1), "wrong_length")
        .when(start != hour_start(start), "unaligned")
        .otherwise("ok")
    )
    bounds = {
        "period_start": parse_utc(col("window_start")),
        "period_end": parse_utc(col("window_end")),
    }
    return runs.withColumns(bounds).withColumns(
        {"period_month": month_key(start), "verdict": validation_status}
    )


def get_built_hours(runs: DataFrame) -> DataFrame:
    """Return each built clock hour with ``built_at``, the start time of its latest successful run."""
    return (
        validate_windows(runs.filter(col("run_state") == SUCCESS))
        .groupBy("period_start")
        .agg(F.max(when(col("verdict") == "ok", col("started_at"))).alias("built_at"))
        .filter(col("built_at").isNotNull())
    )


def find_stale_hours(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Find hours with valid, deduplicated messages that no successful run has processed.

    The run log has one row per hour regardless of data volume, so Spark auto-broadcasts it.
    """
    is_unprocessed = col("built_at").isNull() | (col("built_at") < col("received_at"))
    return (
        messages.select(
            bucket_start("event_ts").alias("period_start"), *DEVICE_KEY, "received_at"
        )
        .join(get_built_hours(runs), "period_start", "left")
        .groupBy("period_start", "built_at", *DEVICE_KEY)
        .agg(count("*").alias("messages"), count_if(is_unprocessed).alias("missed"))
        .groupBy("period_start", "built_at")
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum("missed").alias("missed_count"),
            count_if(col("missed") > 0).alias("missed_pairs"),
        )
        .filter(col("missed_count") > 0)
    )
