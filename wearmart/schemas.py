"""Schemas of the source, staging and mart tables. All timestamps are timezone-naive UTC."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT, TIME = StringType(), TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def required_fields(**types: DataType) -> list[StructField]:
    """Build non-nullable fields from column names and types."""
    return [StructField(name, data_type, False) for name, data_type in types.items()]


def nullable_fields(**types: DataType) -> list[StructField]:
    """Build nullable fields from column names and types."""
    return [StructField(name, data_type, True) for name, data_type in types.items()]


# Composite key: devices can be loaned or reassigned, so neither ID is unique on its own.
DEVICE_KEY = ["user_id", "prosthesis_id"]
HOURLY_KEY = ["period_start", *DEVICE_KEY]

# Events can share a device timestamp, so arrival order is the tiebreaker.
EVENT_ORDER = ["event_ts", "event_id"]

EVENTS = StructType(
    required_fields(
        event_id=LONG, event_ts=TIME, user_id=TEXT, prosthesis_id=TEXT, event_type=TEXT
    )
    + nullable_fields(signal_level=DOUBLE, noise_level=DOUBLE, battery_level=INT)
)
READING_COLUMNS = EVENTS.names[1:]
REQUIRED_READING_COLUMNS = ["event_ts", *DEVICE_KEY, "event_type"]

# Events from the upload gateway keep their message ID so that ingestion is idempotent.
STORED_EVENTS = StructType(EVENTS.fields + nullable_fields(message_id=LONG))

INBOX = StructType(
    required_fields(message_id=LONG, received_at=TIME)
    + nullable_fields(**{name: EVENTS[name].dataType for name in READING_COLUMNS})
)

ARCHIVE = StructType(required_fields(line_id=LONG, file_name=TEXT, raw_line=TEXT))

CUSTOMERS = StructType(
    required_fields(user_id=TEXT, prosthesis_id=TEXT, client_name=TEXT)
    + nullable_fields(email=TEXT, country=TEXT)
    + required_fields(updated_at=TIME)
)
CUSTOMER_DETAILS = ["client_name", "email", "country"]
REQUIRED_CUSTOMER_COLUMNS = [*DEVICE_KEY, "client_name"]

STORED_CUSTOMERS = StructType(CUSTOMERS.fields + nullable_fields(last_change_id=LONG))

CUSTOMER_SNAPSHOTS = StructType(
    required_fields(load_id=LONG, loaded_at=TIME) + CUSTOMERS.fields
)

CUSTOMER_STAGING = StructType(required_fields(load_id=LONG) + CUSTOMERS.fields)

CUSTOMER_CHANGES = StructType(
    required_fields(change_id=LONG, batch_id=LONG, received_at=TIME)
    + nullable_fields(**{field.name: field.dataType for field in CUSTOMERS})
)

REPORT_REQUESTS = StructType(
    required_fields(request_id=LONG, requested_at=TIME)
    + nullable_fields(claims=TEXT, from_ts=TIME, to_ts=TIME, report_format=TEXT)
)

REFRESH_RUNS = StructType(
    required_fields(run_id=LONG, started_at=TIME)
    + nullable_fields(window_start=TEXT, window_end=TEXT, run_state=TEXT)
)

_HOUR_FIELDS = required_fields(
    period_start=TIME, period_end=TIME, user_id=TEXT, prosthesis_id=TEXT
)
_CRM_FIELDS = required_fields(crm_client_name=TEXT, crm_email=TEXT, crm_country=TEXT)
_METRIC_FIELDS = required_fields(
    telemetry_events_count=LONG,
    movements_count=LONG,
    avg_signal_level=DOUBLE,
    avg_noise_level=DOUBLE,
    errors_count=LONG,
    battery_low_events=LONG,
)
CRM_COLUMNS = [field.name for field in _CRM_FIELDS]
METRIC_COLUMNS = [field.name for field in _METRIC_FIELDS]

# The minimal set of hourly columns needed to count and paginate a user's report.
ACTIVITY_COLUMNS = [*HOURLY_KEY, "telemetry_events_count"]

HOURLY_USAGE = StructType(_HOUR_FIELDS + _METRIC_FIELDS)

# Partial aggregates: unlike averages, counts and sums can be updated incrementally.
HOURLY_PARTIALS = StructType(
    required_fields(period_start=TIME, user_id=TEXT, prosthesis_id=TEXT)
    + [field for field in _METRIC_FIELDS if field.dataType == LONG]
    + required_fields(signal_readings=LONG, noise_readings=LONG)
    + nullable_fields(signal_sum=DOUBLE, noise_sum=DOUBLE)
)

MART = StructType(_HOUR_FIELDS + _CRM_FIELDS + _METRIC_FIELDS)

DAILY_MART = StructType(
    required_fields(event_day=DateType(), user_id=TEXT, prosthesis_id=TEXT)
    + _CRM_FIELDS
    + _METRIC_FIELDS
    + required_fields(signal_readings=LONG, noise_readings=LONG, active_hours=LONG)
)

USER_SKETCHES = StructType(
    required_fields(event_day=DateType(), event_count=LONG, users=BinaryType())
)

DEVICE_STATE = StructType(
    required_fields(
        user_id=TEXT, prosthesis_id=TEXT, last_event_ts=TIME, last_event_type=TEXT
    )
    + nullable_fields(
        last_signal_level=DOUBLE, last_noise_level=DOUBLE, last_battery_level=INT
    )
    + required_fields(event_count=LONG)
)

ERROR_RATES = StructType(
    required_fields(window_start=TIME, window_end=TIME, country=TEXT)
    + required_fields(event_count=LONG, errors_count=LONG, error_rate=DOUBLE)
)

LOW_BATTERY_ALERTS = StructType(
    required_fields(
        event_id=LONG,
        event_ts=TIME,
        user_id=TEXT,
        prosthesis_id=TEXT,
        battery_level=INT,
    )
    + nullable_fields(previous_level=INT)
    + required_fields(crm_email=TEXT)
)

SILENCE_ALERTS = StructType(
    required_fields(user_id=TEXT, prosthesis_id=TEXT, last_event_ts=TIME, due_at=TIME)
)
