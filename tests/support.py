"""Test helpers for building small inputs and comparing results."""

import re
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error
from pyspark.sql.pandas.types import to_arrow_schema

from wearmart import schemas
from wearmart.operators.frames import create_literal_df
from wearmart.operators.skew import HOT_KEY_MIN_ROWS_CONF

SOURCE_TABLES = {
    "telemetry_events": schemas.EVENTS,
    "telemetry_inbox": schemas.INBOX,
    "telemetry_archive": schemas.ARCHIVE,
    "crm_users": schemas.CUSTOMERS,
    "crm_snapshots": schemas.CUSTOMER_SNAPSHOTS,
    "crm_changes": schemas.CUSTOMER_CHANGES,
    "report_requests": schemas.REPORT_REQUESTS,
    "refresh_runs": schemas.REFRESH_RUNS,
}

# Simulate large inputs by disabling automatic broadcast joins and lowering the hot key threshold.
LARGE_DATA_CONF = {
    HOT_KEY_MIN_ROWS_CONF: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

TASK_FAILURE_ERRORS = (PySparkException, Py4JJavaError)

_event_ids = count(1)


def to_datetime(value):
    """Parse an ISO 8601 string into a datetime, returning non-string values unchanged."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_event(
    ts, user="a", device="p1", kind="movement", signal=None, noise=None, battery=None
):
    """Build an event row with a monotonically increasing ID."""
    return (
        next(_event_ids),
        to_datetime(ts),
        user,
        device,
        kind,
        signal,
        noise,
        battery,
    )


def customer(
    user="a", device="p1", name="Ann", email=None, country=None, updated="2024-01-01"
):
    """Build a customer row."""
    return (user, device, name, email, country, to_datetime(updated))


def make_events_df(spark, rows):
    return create_literal_df(spark, rows, schemas.EVENTS)


def make_customers_df(spark, rows):
    return create_literal_df(spark, rows, schemas.CUSTOMERS)


class InMemorySources:
    """In-memory event and customer sources that tests can modify between runs."""

    def __init__(self, spark, events=(), customers=()):
        self.spark = spark
        self.event_rows = list(events)
        self.customer_rows = list(customers)

    def events(self, period):
        return make_events_df(self.spark, self.event_rows).where(
            period.holds("event_ts")
        )

    def customers(self):
        return make_customers_df(self.spark, self.customer_rows)


def with_task_failure(df, column="user_id"):
    """Return a DataFrame whose tasks fail when they evaluate the given column."""
    return df.repartition(2).withColumn(column, raise_error(col(column)).cast("string"))


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_nulls_first_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_shuffle_keys(df):
    """Return the partitioning columns of each shuffle in the DataFrame's physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"\bExchange (.*)", plan)
    return [re.findall(r"(\w+)#\d+", shuffle) for shuffle in shuffles]


def list_data_files(path):
    """Return the relative paths of all Parquet files under a directory."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("*.parquet")}


def write_table(path, rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def run_sql(query, data_dir):
    """Run a DuckDB query against the source tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SOURCE_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(query))


def assert_matches_sql(result_df, query, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result.

    Row order is ignored, and floating-point values are compared with a small tolerance.
    """
    actual, expected = result_df.toArrow(), run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual, expected = (
        t.sort_by([(name, "ascending") for name in exact_columns])
        for t in (actual, expected)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        *(t.select(exact_columns).to_pylist() for t in (actual, expected)), strict=True
    ):
        assert actual_row == expected_row, f"{actual_row} is not {expected_row}"
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-11, err_msg=name
        )


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]
