"""Ingest events from uploads and archives, and generate seed events."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from wearmart.functions.csv_text import parse_value, split_record, unquote
from wearmart.functions.metrics import ERROR, MOVEMENT, OTHER
from wearmart.functions.time import (
    day_of,
    hour_start,
    hours,
    micros_between,
    minutes,
    time_literal,
)
from wearmart.operators.sequences import rank_within_key, exact_quantile
from wearmart.schemas import EVENTS, DEVICE_KEY, REQUIRED_READING_COLUMNS
from wearmart.session import get_shuffle_partitions, estimate_partition_count

# Minutes of seed events for a user's first, second and any further device.
SEED_MINUTES = (120, 90, 60)

# Approximate size of one stored event.
_EVENT_BYTES = 16


def validate_messages(inbox: DataFrame) -> DataFrame:
    """Deduplicate messages and add ``missing_column``: the first null required column, if any.

    Redeliveries are exact duplicates, so they are combined map-side before the shuffle.
    """
    missing_columns = (
        when(col(name).isNull(), name) for name in REQUIRED_READING_COLUMNS
    )
    return inbox.distinct().withColumn("missing_column", coalesce(*missing_columns))


def get_valid_messages(inbox: DataFrame) -> DataFrame:
    """Return the deduplicated messages that have all required values."""
    return (
        validate_messages(inbox)
        .filter(col("missing_column").isNull())
        .drop("missing_column")
    )


def with_unique_ids(
    df: DataFrame, id_column: str, key: Sequence[str], id_offset: int = 0
) -> DataFrame:
    """Add an id greater than ``id_offset`` to rows that are unique by ``key``. Ids may have gaps.

    Rows are hashed into buckets that are numbered in parallel with interleaved ids. Unlike
    ``monotonically_increasing_id``, the ids are stable across task retries.
    """
    num_buckets = 16 * get_shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(*key), lit(num_buckets))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("long") - 1
    )
    return df.withColumn(id_column, row_index * num_buckets + bucket + 1 + id_offset)


def parse_archive(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into event columns, setting ``fault`` on lines that are not valid events.

    The fault is ``header``, ``malformed`` or ``incomplete``; ``reason`` gives the details.
    """
    raw_fields = [
        unquote(col("fields")[i]).alias(name) for i, name in enumerate(EVENTS.names)
    ]
    parsed = (
        lines.withColumn("fields", split_record(col("raw_line"), len(EVENTS)))
        .withColumn("text", struct(*raw_fields))
        .withColumns(
            {f.name: parse_value(col("text")[f.name], f.dataType) for f in EVENTS}
        )
    )
    malformed_reason = coalesce(
        when(col("fields").isNull(), f"not a record of {len(EVENTS)} fields"),
        *(
            when(
                col("text")[name].isNotNull() & col(name).isNull(), f"unreadable {name}"
            )
            for name in EVENTS.names
        ),
    )
    incomplete_reason = coalesce(
        *(
            when(col(f.name).isNull(), f"missing {f.name}")
            for f in EVENTS
            if not f.nullable
        )
    )
    fault = (
        when(col("raw_line").startswith("event_id,"), "header")
        .when(col("unfit").isNotNull(), "malformed")
        .when(col("missing").isNotNull(), "incomplete")
    )
    return parsed.withColumns(
        {"unfit": malformed_reason, "missing": incomplete_reason}
    ).select(
        *lines.columns,
        fault.alias("fault"),
        coalesce("unfit", "missing").alias("reason"),
        *EVENTS.names,
    )


def classify_archive_lines(parsed: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Assign a ``status`` to each parsed line; only ``loaded`` lines keep their event values.

    The first valid line for each event id is loaded, unless an event with that id already exists.
    All other valid lines are marked ``duplicate``.
    """
    valid_lines = parsed.filter(col("fault").isNull())
    # Ids increase over time, so filtering on their range lets the scan skip most existing events.
    min_id, max_id = valid_lines.agg(F.min("event_id"), F.max("event_id")).first()
    loaded_lines = (
        valid_lines.groupBy("event_id")
        .agg(F.min("line_id").alias("line_id"))
        .join(
            existing_events.filter(col("event_id").between(min_id, max_id)),
            "event_id",
            "left_anti",
        )
        .select("line_id", lit(True).alias("is_loaded"))
    )
    status = coalesce("fault", when(col("is_loaded"), "loaded").otherwise("duplicate"))
    return parsed.join(loaded_lines, "line_id", "left").select(
        "line_id",
        status.alias("status"),
        *(when(col("is_loaded"), col(name)).alias(name) for name in EVENTS.names),
    )


def assign_seed_event_counts(
    customers: DataFrame, counts: Sequence[int] = SEED_MINUTES
) -> DataFrame:
    """Assign each registered user-device pair an ``event_count`` by its rank among the user's devices."""
    # Only each user's top devices need a rank, and Spark applies that limit before the shuffle.
    rank = row_number().over(Window.partitionBy("user_id").orderBy("prosthesis_id"))
    top_devices = customers.select(*DEVICE_KEY, rank.alias("place")).filter(
        col("place") < len(counts)
    )
    event_count = element_at(lit(list(counts)), coalesce("place", lit(len(counts))))
    return customers.join(top_devices, DEVICE_KEY, "left").select(
        *DEVICE_KEY, event_count.alias("event_count")
    )


def generate_events(
    devices: DataFrame, anchor: datetime, id_offset: int = 0
) -> DataFrame:
    """Generate seed events for a new environment: one per device per minute before ``anchor``.

    ``devices`` has one row per user-device pair, with the ``event_count`` to generate for it.
    """
    # Reserve a block of ids per device, so assigning ids never shuffles the generated rows.
    id_block_size, total_events = (
        devices.agg(F.max("event_count"), F.sum("event_count")).fillna(0).first()
    )
    age = col("age")
    # Seed pattern: an error every 17th minute, otherwise a movement every 3rd, and readings
    # that cycle from 50, 10 and 100 with periods of 20, 7 and 30 minutes.
    event_type = (
        when(age % 17 == 0, ERROR).when(age % 3 == 0, MOVEMENT).otherwise(OTHER)
    )
    return (
        with_unique_ids(devices.filter(col("event_count") > 0), "device_no", DEVICE_KEY)
        # Each device explodes into about a hundred rows, so size the partitions by their output.
        .repartition(
            estimate_partition_count(devices.sparkSession, total_events * _EVENT_BYTES),
            *DEVICE_KEY,
        )
        .withColumn("age", explode(sequence(lit(1), col("event_count").cast("int"))))
        .select(
            ((col("device_no") - 1) * id_block_size + age + id_offset).alias(
                "event_id"
            ),
            (time_literal(anchor) - minutes(age)).alias("event_ts"),
            *DEVICE_KEY,
            event_type.alias("event_type"),
            (50.0 + age % 20).alias("signal_level"),
            (10.0 + age % 7).alias("noise_level"),
            (100 - age % 30).alias("battery_level"),
        )
    )


def compute_arrival_delays(
    inbox: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute delay statistics per arrival day, to help decide how long to wait for an hour's late data.

    The percentiles are exact.
    """
    event_ts = col("event_ts")
    received_at = col("received_at")
    received_day = day_of(received_at).alias("received_day")
    messages = (
        inbox.filter(event_ts.isNotNull())
        .select("message_id", event_ts, received_at)
        .distinct()
        .select(
            "message_id",
            received_day,
            micros_between(event_ts, received_at).alias("delay"),
            (received_at - hour_start(event_ts) - hours(1)).alias("since_hour_end"),
        )
    )
    deliveries = inbox.select(received_day)
    ranked = rank_within_key(
        messages, ["received_day"], ["delay", "message_id"], hot_among=deliveries
    )
    return ranked.rows.groupBy("received_day").agg(
        count("*").alias("message_count"),
        *(exact_quantile("delay", p, 100).alias(f"delay_p{p}_us") for p in percentiles),
        count_if(col("since_hour_end") >= hours(0)).alias("after_hour_end"),
        count_if(col("since_hour_end") >= hours(2)).alias("after_two_hours"),
        count_if(col("delay") < 0).alias("ahead_count"),
    )
