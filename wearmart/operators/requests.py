"""Process a table of report requests in one batch.

Joining requests to the mart by user would pair each request with the user's entire history,
causing a row explosion for heavy users. In report order, the rows of any period are contiguous,
so each request is first resolved to a range of row positions and only that range is fetched.
"""

from collections.abc import Callable, Sequence
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    year,
)

from wearmart.functions.claims import USER_CLAIM, claim_text, claim_value
from wearmart.functions.time import hour_start
from wearmart.operators.documents import DEFAULT_FORMAT, FORMATS
from wearmart.operators.reports import REPORT_LIMIT, with_row_numbers
from wearmart.operators.sequences import SkewAwareWindow
from wearmart.operators.skew import hot_key_filter
from wearmart.periods import Period
from wearmart.schemas import MART
from wearmart.session import estimate_size_bytes, estimate_partition_count

# HTTP status codes for a request.
OK, NO_USER, BAD_FORMAT = 200, 401, 422

# Rows are fetched in blocks of this size; each request over-fetches by less than two blocks.
_BLOCK_ROWS = 128


def validate_requests(requests: DataFrame, claim: str = USER_CLAIM) -> DataFrame:
    """Add each request's ``user_id``, taken only from the claims, and its validation ``status``."""
    status = (
        when(col("user_id").isNull(), NO_USER)
        .when(~col("report_format").isin(list(FORMATS)), BAD_FORMAT)
        .otherwise(OK)
    )
    return (
        requests.withColumn("claim", claim_value(col("claims"), claim))
        .select(
            "request_id",
            claim_text(col("claim")).alias("user_id"),
            coalesce("report_format", lit(DEFAULT_FORMAT)).alias("report_format"),
            "from_ts",
            "to_ts",
        )
        .withColumn("status", status)
    )


def get_rejected_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the rejected requests with their ``reason``."""
    reason = when(col("status") == NO_USER, "no user claim").otherwise("unknown format")
    return validated_requests.filter(col("status") != OK).select(
        "request_id", "user_id", "report_format", "status", reason.alias("reason")
    )


def get_bounding_period(requests: DataFrame) -> Period:
    """Return the shortest period covering all requests, unbounded on any side where a request is."""

    def aggregate_bound(column: str, agg_func: Callable[[Column], Column]) -> Column:
        valid_bound = when(year(column).between(MINYEAR, MAXYEAR), col(column))
        return when(count(valid_bound) == count("*"), agg_func(valid_bound))

    return Period(
        *requests.agg(
            aggregate_bound("from_ts", F.min), aggregate_bound("to_ts", F.max)
        ).first()
    )


def with_report_offsets(
    validated_requests: DataFrame, usage: DataFrame, limit: int = REPORT_LIMIT
) -> DataFrame:
    """Add each request's offset and row counts within its user's hourly rows, in report order.

    ``skipped_rows`` are too recent for the period, ``matching_rows`` fall within it, and the first
    ``returned_rows`` of those fit the limit. All are 0 for a rejected request.

    Each period bound needs the number of rows starting at or after a timestamp. The bounds are
    unioned with the user's hourly counts and sorted newest first, so one running sum resolves all.
    """
    bound_structs = array(
        struct(lit("from").alias("end"), col("from_ts").alias("since")),
        struct(lit("to").alias("end"), hour_start(col("to_ts")).alias("since")),
    )
    request_bounds = (
        validated_requests.filter(col("status") == OK)
        .select("user_id", "request_id", inline(bound_structs), lit(0).alias("rows"))
        .filter((col("end") == "from") | col("since").isNotNull())
    )
    hourly_counts = usage.groupBy("user_id", col("period_start").alias("since")).agg(
        count("*").alias("rows")
    )
    timeline = request_bounds.unionByName(hourly_counts, allowMissingColumns=True)
    sort_order = [desc_nulls_last("since"), asc_nulls_first("request_id"), asc("end")]

    def get_offset(bound: str) -> Column:
        return F.max(when(col("end") == bound, col("rows_since")))

    offsets = (
        SkewAwareWindow.of(timeline, ["user_id"], sort_order, hot_among=request_bounds)
        .running_sum(rows_since=col("rows"))
        .rows.filter(col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            get_offset("to").alias("skipped_rows"),
            get_offset("from").alias("reached_rows"),
        )
    )
    matching_rows = greatest(col("reached_rows") - col("skipped_rows"), lit(0))
    return (
        validated_requests.join(offsets, "request_id", "left")
        .fillna(0, ["skipped_rows", "reached_rows"])
        .withColumns(
            {
                "matching_rows": matching_rows,
                "returned_rows": least(matching_rows, lit(limit)),
            }
        )
        .drop("reached_rows")
    )


def get_request_outcomes(request_offsets: DataFrame) -> DataFrame:
    """Return each request's status, row counts and whether its report was truncated."""
    is_truncated = col("matching_rows") > col("returned_rows")
    outcomes = request_offsets.select(
        "request_id", "user_id", "status", "matching_rows", "returned_rows"
    )
    return outcomes.withColumn("truncated", is_truncated)


def fetch_reports(
    request_offsets: DataFrame, mart: DataFrame, key: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Fetch each request's report rows, tagged with its ``key``. Cost scales with the rows returned."""

    def get_block_index(row_offset: Column) -> Column:
        return floor(row_offset / _BLOCK_ROWS)

    offset = col("skipped_rows")
    row_count = col("returned_rows")
    request_blocks = request_offsets.filter(row_count > 0).select(
        *key,
        "user_id",
        offset,
        row_count,
        explode(
            sequence(get_block_index(offset), get_block_index(offset + row_count - 1))
        ).alias("block"),
    )
    indexed_mart = with_row_numbers(mart).withColumn(
        "block", get_block_index(col("position") - 1)
    )
    num_partitions = estimate_partition_count(
        mart.sparkSession,
        estimate_size_bytes(mart) + _BLOCK_ROWS * estimate_size_bytes(request_offsets),
    )
    join_key = ["user_id", "block"]
    if (is_hot := hot_key_filter(request_blocks, ["user_id"])) is not None:
        # Salt the requests of hot-key users and replicate each block for every salt that needs it.
        salt = when(is_hot, pmod(xxhash64(*key), lit(num_partitions))).otherwise(0)
        request_blocks = request_blocks.withColumn("lane", salt)
        indexed_mart = indexed_mart.join(
            request_blocks.select(*join_key, "lane").distinct(), join_key
        )
        join_key = [*join_key, "lane"]

    row_no = col("position") - offset
    return (
        # The join fans out, so its input must not be coalesced into a few partitions based on size.
        indexed_mart.repartition(num_partitions, *join_key)
        .join(request_blocks, join_key)
        .filter(row_no.between(1, row_count))
        .select(*key, row_no.cast("int").alias("row_no"), *MART.names)
    )
