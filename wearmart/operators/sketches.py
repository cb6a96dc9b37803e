"""Approximate fleet-wide aggregates from fixed-size sketches, built per task and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from wearmart.functions.predicates import is_finite
from wearmart.functions.text import null_to_empty
from wearmart.functions.time import day_of
from wearmart.operators.enrich import normalize_countries
from wearmart.operators.skew import lookup_join
from wearmart.schemas import DEVICE_KEY

# 2**14 registers give a standard error of 0.8% and take about 8 KB per day.
_USER_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact ``event_count`` and a HyperLogLog sketch of ``users`` for each day."""
    # The sketch ignores empty strings, so hash the ID to ensure an empty one is counted.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), _USER_SKETCH_BITS)
    return events.groupBy(day_of(col("event_ts")).alias("event_day")).agg(
        count("*").alias("event_count"), user_sketch.alias("users")
    )


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active users using only the daily sketches."""
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("event_day", "days_later").alias("event_day"))
        .agg(
            F.max(when(is_same_day, col("event_count"))).alias("event_count"),
            F.max(when(is_same_day, hll_sketch_estimate("users"))).alias("users_day"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_week"),
        )
        .filter(col("event_count").isNotNull())
    )


def estimate_signal_percentiles(
    events: DataFrame, customers: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate signal level percentiles per country and day."""
    readings = events.filter(is_finite(col("signal_level"))).select(
        *DEVICE_KEY, day_of(col("event_ts")).alias("event_day"), "signal_level"
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        lookup_join(readings, normalize_countries(customers), DEVICE_KEY)
        .groupBy(null_to_empty(col("country")).alias("country"), "event_day")
        .agg(
            count("*").alias("reading_count"),
            percentile_approx("signal_level", quantiles, _QUANTILE_ACCURACY).alias(
                "levels"
            ),
        )
        .withColumns(
            {f"signal_p{p:02d}": col("levels")[i] for i, p in enumerate(percentiles)}
        )
        .drop("levels")
    )


def find_heavy_hitters(events: DataFrame, support: float = 0.002) -> DataFrame:
    """Return the most frequent user-device pairs with their estimated event counts.

    Every pair with at least ``support`` of all events is reported, and none with under half that.
    A frequent-items sketch with m counters has an error below 4 / m of all events. It is sized to
    keep the error below ``support / 4``, and the cutoff is the midpoint of the tolerance band.
    """
    num_counters = math.ceil(16 / support)
    top_k = math.ceil(2 / support)
    merged_sketch_sql = f"approx_top_k_combine(sketch, {num_counters})"
    key_schema = events.select(*DEVICE_KEY).schema
    return (
        events.select(
            to_json(struct(*DEVICE_KEY)).alias("pair"),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {num_counters})").alias("sketch"),
            count("*").alias("events"),
        )
        # Merging zero sketches fails, so group by a constant to return no rows for empty input.
        .groupBy(lit("fleet"))
        .agg(
            expr(f"approx_top_k_estimate({merged_sketch_sql}, {top_k})").alias("top"),
            F.sum("events").alias("total_events"),
        )
        .select(inline("top"), "total_events")
        .filter(col("count") >= 0.75 * support * col("total_events"))
        .select(from_json("item", key_schema).alias("pair"), "count", "total_events")
        .select("pair.*", col("count").alias("estimated_events"), "total_events")
    )
