"""Enrich aggregated usage with customer attributes.

Usage is aggregated first, so these joins see at most one row per user-device pair and hour. The
customer table grows with the fleet, so it has no broadcast hint: Spark picks the strategy by size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from wearmart.functions.text import null_to_empty, trimmed_upper
from wearmart.operators.rollup import rollup_hours
from wearmart.schemas import CRM_COLUMNS, CUSTOMER_DETAILS, MART, DEVICE_KEY

# Placeholder for a null email or country in marts written by the legacy system.
LEGACY_NULL_TEXT = "None"


def build_mart(
    events: DataFrame, customers: DataFrame, null_text: str = ""
) -> DataFrame:
    """Build the mart from events, with one row per clock hour and user-device pair and no nulls."""
    return to_mart(rollup_hours(events), customers, null_text)


def to_mart(
    hourly_usage: DataFrame, customers: DataFrame, null_text: str = ""
) -> DataFrame:
    """Enrich hourly usage with customer attributes and select the mart columns."""
    return with_customer(hourly_usage, customers, null_text).select(MART.names)


def select_customer_attributes(customers: DataFrame, null_text: str = "") -> DataFrame:
    """Select the device key and ``crm_*`` attributes, filling null attributes with ``null_text``."""
    attributes = [
        coalesce(name, lit(null_text)).alias(f"crm_{name}") for name in CUSTOMER_DETAILS
    ]
    return customers.select(*DEVICE_KEY, *attributes)


def with_customer(
    df: DataFrame, customers: DataFrame, null_text: str = ""
) -> DataFrame:
    """Add the ``crm_*`` columns from a customer table with one row per user-device pair.

    Null attributes of a matched customer become ``null_text``. Unmatched rows get empty strings.
    """
    return df.join(
        select_customer_attributes(customers, null_text), DEVICE_KEY, "left"
    ).fillna("", CRM_COLUMNS)


def normalize_countries(customers: DataFrame) -> DataFrame:
    """Return the trimmed, uppercased country of each user-device pair."""
    return customers.select(*DEVICE_KEY, trimmed_upper(col("country")).alias("country"))


def with_country(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the normalized ``country``, or an empty string if it is unknown."""
    return df.join(normalize_countries(customers), DEVICE_KEY, "left").fillna(
        "", ["country"]
    )


def with_customer_as_of(
    df: DataFrame, snapshots: DataFrame, as_of_col: str, valid_from_col: str
) -> DataFrame:
    """Add the ``crm_*`` columns and ``crm_updated_at`` as of each row's ``as_of_col`` timestamp.

    Among snapshot rows whose ``valid_from_col`` is at or before that timestamp, selects the
    latest by ``updated_at``, then by ``load_id``.

    The as-of join is implemented as a union and a window per user-device pair, which keeps the
    work linear. Each window partition has one row per hour and one per load.
    """
    version = struct("updated_at", "load_id", *CUSTOMER_DETAILS)
    versions = snapshots.select(
        *DEVICE_KEY, col(valid_from_col).alias("_at"), version.alias("_version")
    )
    timeline = df.withColumn("_at", col(as_of_col)).unionByName(
        versions, allowMissingColumns=True
    )
    as_of_window = Window.partitionBy(*DEVICE_KEY).orderBy("_at")

    def get_version_field(name: str) -> Column:
        return col("_winner")[name]

    return (
        timeline.withColumn("_winner", F.max("_version").over(as_of_window))
        .filter(col("_version").isNull())
        .select(
            *df.columns,
            *(
                null_to_empty(get_version_field(name)).alias(f"crm_{name}")
                for name in CUSTOMER_DETAILS
            ),
            get_version_field("updated_at").alias("crm_updated_at"),
        )
    )


def build_mart_as_of(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build the mart with point-in-time customer attributes as of the end of each hour."""
    enriched = with_customer_as_of(
        rollup_hours(events), snapshots, "period_end", "updated_at"
    )
    return enriched.select(*MART.names, "crm_updated_at")
