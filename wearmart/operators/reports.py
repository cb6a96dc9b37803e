"""Usage reports: a user's own mart rows, newest first, up to a row limit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    max_by,
    min_by,
    row_number,
)

from wearmart.functions.time import time_literal
from wearmart.operators.sequences import SkewAwareWindow
from wearmart.operators.skew import hot_key_filter, get_hot_key_min_rows
from wearmart.periods import ALL_TIME, Period
from wearmart.schemas import ACTIVITY_COLUMNS, MART
from wearmart.scratch import materialize
from wearmart.session import estimate_scan_tasks

# Maximum number of rows per report.
REPORT_LIMIT = 5000


def report_order() -> list[Column]:
    """Return the sort order: newest hour first, then device so that truncation is deterministic."""
    return [desc("period_start"), asc("prosthesis_id")]


def filter_within_period(mart: DataFrame, period: Period) -> DataFrame:
    """Keep rows whose hour lies entirely within the period, excluding partial overlaps."""
    if period.start is not None:
        mart = mart.filter(col("period_start") >= time_literal(period.start))
    if period.end is not None:
        mart = mart.filter(col("period_end") <= time_literal(period.end))
    return mart


def build_user_report(
    mart: DataFrame, user_id: str, period: Period = ALL_TIME, limit: int = REPORT_LIMIT
) -> DataFrame:
    """Build one user's report for the hours entirely within the period, numbered by ``row_no``.

    Each task keeps only its top ``limit`` rows, which avoids a full sort of the user's history.
    If there are so many scan tasks that even those rows would add up, older hours are pruned first.
    """
    if not user_id:
        raise ValueError("a report needs a user id")
    usage = filter_within_period(mart.filter(col("user_id") == user_id), period)
    if estimate_scan_tasks(mart) * limit > get_hot_key_min_rows(mart.sparkSession):
        usage = _prune_to_latest_hours(usage, limit)
    row_no = row_number().over(Window.partitionBy("user_id").orderBy(*report_order()))
    return (
        usage.orderBy(*report_order())
        .limit(limit)
        .select(row_no.alias("row_no"), *MART.names)
    )


def build_all_reports(
    mart: DataFrame, period: Period = ALL_TIME, limit: int = REPORT_LIMIT
) -> DataFrame:
    """Build every user's report, equivalent to calling :func:`build_user_report` for each.

    To limit skew, hot-key users are pruned to their latest hours before any row is shuffled.
    """
    usage = filter_within_period(_drop_empty_user_ids(mart), period)
    position = row_number().over(Window.partitionBy("user_id").orderBy(*report_order()))
    is_hot = hot_key_filter(usage, ["user_id"])
    if is_hot is None:
        ranked = usage.withColumn("position", position)
    else:
        hot_ranked = with_row_numbers(
            materialize(_prune_to_latest_hours(usage.filter(is_hot), limit), "newest")
        )
        ranked = (
            usage.filter(~is_hot)
            .withColumn("position", position)
            .unionByName(hot_ranked)
        )
    row_no = col("position").cast("int").alias("row_no")
    return ranked.filter(col("position") <= limit).select(row_no, *MART.names)


def build_page_index(usage: DataFrame, page_size: int = REPORT_LIMIT) -> DataFrame:
    """Paginate each user's full history and return the boundaries of each page."""
    page_no = (expr(f"(position - 1) div {page_size:d}") + 1).cast("int")
    page_bounds = [
        agg_func(column, "position").alias(f"{bound}_{column}")
        for bound, agg_func in (("first", min_by), ("last", max_by))
        for column in ("period_start", "prosthesis_id")
    ]
    return (
        with_row_numbers(usage.select(ACTIVITY_COLUMNS))
        .groupBy("user_id", page_no.alias("page_no"))
        .agg(
            count("*").alias("row_count"),
            F.sum("telemetry_events_count").alias("event_count"),
            *page_bounds,
        )
    )


def with_row_numbers(usage: DataFrame) -> DataFrame:
    """Number each user's hourly rows in report order."""
    return (
        SkewAwareWindow.of(_drop_empty_user_ids(usage), ["user_id"], report_order())
        .numbered("position")
        .rows
    )


def _drop_empty_user_ids(usage: DataFrame) -> DataFrame:
    """Drop rows with an empty user id, which do not belong in any user's report."""
    return usage.filter(col("user_id") != "")


def _prune_to_latest_hours(usage: DataFrame, limit: int) -> DataFrame:
    """Keep only as many of each user's latest hours as are needed to fill a report.

    This broadcasts one row per user, so use it only for a single user or for hot keys.
    """
    latest_first_window = Window.partitionBy("user_id").orderBy(desc("period_start"))
    cutoffs = (
        usage.groupBy("user_id", "period_start")
        .count()
        .withColumn(
            "newer_rows", F.sum("count").over(latest_first_window) - col("count")
        )
        .filter(col("newer_rows") < limit)
        .groupBy("user_id")
        .agg(F.min("period_start").alias("oldest_needed"))
    )
    joined = usage.join(broadcast(cutoffs), "user_id")
    return joined.filter(col("period_start") >= col("oldest_needed")).select(
        usage.columns
    )
