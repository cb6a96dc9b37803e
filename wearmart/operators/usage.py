"""Daily, weekly and monthly usage aggregates per user and per country.

Events are first pre-aggregated to one row per user-device pair and hour or day, so downstream
group sizes are bounded by the calendar. Averages come from summed partial aggregates, never from
other averages.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    first,
    grouping_id,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from wearmart.functions.metrics import (
    ERROR,
    MOVEMENT,
    PARTIAL_COLUMNS,
    active_hours_of_day,
    final_metrics,
    partial_metrics,
    merge_partials,
)
from wearmart.functions.time import day_of, hour_number, month_key, week_start
from wearmart.operators.enrich import with_country, with_customer
from wearmart.operators.frames import create_single_row_df
from wearmart.operators.rollup import compute_daily_partials, compute_hourly_partials
from wearmart.periods import DAY, EARLIEST_PLAUSIBLE, Period
from wearmart.rules import Rules
from wearmart.schemas import CRM_COLUMNS, DEVICE_KEY


def compute_daily_usage(
    events: DataFrame, customers: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Compute the mart's metrics at daily grain, with reading counts for exact re-aggregation."""
    metrics = partial_metrics(rules.low_battery)
    daily_partials = events.groupBy(_event_day(), *DEVICE_KEY).agg(
        *metrics, _active_hours()
    )
    return with_customer(daily_partials, customers, rules.null_text).select(
        "event_day",
        *DEVICE_KEY,
        *CRM_COLUMNS,
        *final_metrics(),
        "signal_readings",
        "noise_readings",
        "active_hours",
    )


def build_monthly_statements(events: DataFrame) -> DataFrame:
    """Aggregate monthly usage per user across devices, with the busiest hour (earliest on ties)."""
    hour = col("period_start")
    device = col("prosthesis_id")
    group_keys = ["user_id", "period_month"]
    # Grouping sets produce the per-hour and per-device aggregates in one shuffle.
    grouped_df = (
        compute_hourly_partials(events)
        .withColumn("period_month", month_key(hour))
        .groupingSets(
            [[*group_keys, hour], [*group_keys, device]], *group_keys, hour, device
        )
        .agg(*merge_partials())
    )

    def when_hourly(value: Column) -> Column:
        return when(hour.isNotNull(), value)

    day_bit = expr("shiftleft(1L, dayofmonth(period_start))")
    busiest_hour = min_by(
        hour, when_hourly(struct(-col("telemetry_events_count"), hour))
    )
    return (
        grouped_df.groupBy(*group_keys)
        .agg(
            *(F.sum(when_hourly(col(name))).alias(name) for name in PARTIAL_COLUMNS),
            count(device).alias("device_count"),
            bit_count(bit_or(day_bit)).cast("long").alias("active_days"),
            count(hour).alias("active_hours"),
            busiest_hour.alias("busiest_hour"),
        )
        .select(
            *group_keys,
            *final_metrics(),
            "device_count",
            "active_days",
            "active_hours",
            "busiest_hour",
        )
    )


def compute_country_totals(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate fleet usage as a cube over country and day; ``grain`` labels each level."""
    grains = lit(["country_day", "country", "day", "total"])
    # An all-zero row guarantees a grand total even when there are no events.
    zero_row = create_single_row_df(
        events.sparkSession, **dict.fromkeys(PARTIAL_COLUMNS, 0)
    )
    return (
        with_country(compute_daily_partials(events), customers)
        .unionByName(zero_row, allowMissingColumns=True)
        .cube("country", "event_day")
        .agg(
            grouping_id().cast("int").alias("level"),
            count_distinct("user_id").alias("active_users"),
            *merge_partials(),
        )
        .select(
            grains[col("level")].alias("grain"),
            "country",
            "event_day",
            "active_users",
            *final_metrics(),
        )
        .filter((col("active_users") > 0) | (col("grain") == "total"))
    )


def rank_devices_by_errors(
    events: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` user-device pairs by error count for each country and week.

    Spark applies the limit within each task before the shuffle, so large countries cause no skew.
    """
    weekly = events.groupBy(
        week_start(col("event_ts")).alias("week_start"), *DEVICE_KEY
    ).agg(
        count_if(col("event_type") == ERROR).alias("errors_count"),
        count("*").alias("event_count"),
    )
    window = Window.partitionBy("country", "week_start").orderBy(
        desc("errors_count"), *DEVICE_KEY
    )
    return (
        with_country(weekly.filter(col("errors_count") > 0), customers)
        .select(
            "country",
            "week_start",
            row_number().over(window).alias("rank_no"),
            *DEVICE_KEY,
            "errors_count",
            "event_count",
            (col("errors_count") / col("event_count")).alias("error_rate"),
        )
        .filter(col("rank_no") <= top_n)
    )


def compute_weekly_retention(
    events: DataFrame, since: datetime = EARLIEST_PLAUSIBLE
) -> DataFrame:
    """Compute weekly retention from movement events, with cohorts by first active week."""
    is_movement = (col("event_type") == MOVEMENT) & Period(since).holds("event_ts")
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    # Every cohort member is active in the first week, so the maximum equals the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.filter(is_movement)
        .select("user_id", week_start(col("event_ts")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week", "week_no", cohort_users.alias("cohort_users"), "active_users"
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def build_wear_calendar(
    events: DataFrame, customers: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per registered user-device pair and day, with its active or idle streak."""
    if last_day < first_day:
        raise ValueError(
            f"the calendar ends on {last_day}, before it begins on {first_day}"
        )
    active_days = (
        events.filter(Period.days(first_day, last_day).holds("event_ts"))
        .groupBy(*DEVICE_KEY, _event_day())
        .agg(count("*").alias("event_count"), _active_hours())
    )
    # Each registered pair gets a sentinel row on the day before the range. Only sentinel rows and
    # active days are sorted; each is then exploded to fill in the idle days up to the next.
    sentinel_day = first_day - DAY
    sentinel_rows = customers.select(*DEVICE_KEY, lit(sentinel_day).alias("event_day"))
    day = col("event_day")
    window = Window.partitionBy(*DEVICE_KEY).orderBy("event_day")
    is_streak_start = (day == first_day) | (datediff(day, lag(day).over(window)) > 1)
    streak_start = F.max(when(col("begins_streak"), day)).over(window)
    next_active_day = coalesce(lead(day).over(window), lit(last_day + DAY))

    def zero_if_idle(name: str) -> Column:
        return when(col("idle_streak") == 0, col(name)).otherwise(0).alias(name)

    return (
        active_days.unionByName(sentinel_rows, allowMissingColumns=True)
        .withColumns(
            {
                "is_registered": first(day).over(window) == sentinel_day,
                "begins_streak": is_streak_start,
                "idle_days": datediff(next_active_day, day) - 1,
            }
        )
        .filter(col("is_registered"))
        .withColumn("active_streak", datediff(day, streak_start) + 1)
        .withColumn("idle_streak", explode(sequence(lit(0), "idle_days")))
        .select(
            *DEVICE_KEY,
            date_add(day, "idle_streak").alias("event_day"),
            *map(zero_if_idle, ["event_count", "active_hours", "active_streak"]),
            "idle_streak",
        )
        .filter(day != sentinel_day)
    )


def compute_rolling_24h_usage(events: DataFrame) -> DataFrame:
    """Compute trailing 24-hour metrics through each active hour of each user-device pair."""
    window = Window.partitionBy(*DEVICE_KEY).orderBy(hour_number("period_start"))
    trailing_window = window.rangeBetween(-23, 0)
    keys = ["period_start", *DEVICE_KEY]
    return (
        compute_hourly_partials(events)
        .select(
            *keys,
            col("telemetry_events_count").alias("hour_events"),
            *(
                F.sum(name).over(trailing_window).alias(name)
                for name in PARTIAL_COLUMNS
            ),
        )
        .select(*keys, "hour_events", *final_metrics())
        .select(
            *keys,
            "hour_events",
            col("telemetry_events_count").alias("events_24h"),
            col("movements_count").alias("movements_24h"),
            col("errors_count").alias("errors_24h"),
            col("battery_low_events").alias("battery_low_24h"),
            col("avg_signal_level").alias("avg_signal_24h"),
            col("avg_noise_level").alias("avg_noise_24h"),
        )
    )


def _event_day() -> Column:
    return day_of(col("event_ts")).alias("event_day")


def _active_hours() -> Column:
    return active_hours_of_day().alias("active_hours")
