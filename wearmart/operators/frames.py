"""Helpers to create, cast, union, upsert and deduplicate DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    return df.select([col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, avoiding Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_single_row_df(spark: SparkSession, **values: str | int) -> DataFrame:
    """Create a one-row DataFrame of literals in a single partition."""
    return spark.range(0, 1, 1, 1).select(
        [lit(v).alias(name) for name, v in values.items()]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def upsert(target: DataFrame, updates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``updates`` inserted, replacing rows that match on ``key_cols``."""
    return (
        target.join(updates, list(key_cols), "left_anti")
        .select(target.columns)
        .unionByName(updates)
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols``.

    Uses an aggregation so that rows are deduplicated map-side before the shuffle.
    """
    latest = max_by(struct(*df.drop(*key_cols).columns), struct(*order_cols)).alias(
        "latest"
    )
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")
