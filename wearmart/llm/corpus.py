"""Helpers for reading corpus tables and passing their rows through operators unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from wearmart.session import estimate_scan_tasks

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``labels`` table with all its columns.

    Text processing costs far more than a shuffle, so a table too small to use every core is
    repartitioned first.
    """
    df = spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = (
        estimate_scan_tasks(df) < parallelism and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if needs_repartition else df


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def document_key() -> Column:
    """Return a key that distinguishes documents even with duplicate or null IDs. Sorts by ID, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id, xxhash64("text").alias("text_hash")
    )


def pack_rows(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct column to avoid name collisions with ``temp_columns``."""
    aliased_columns = (column.alias(name) for name, column in temp_columns.items())
    return rows.select(struct("*").alias("row"), *aliased_columns)


def unpack_rows(packed_df: DataFrame, **output_columns: Column) -> DataFrame:
    """Reverse :func:`pack_rows` and add ``output_columns``, replacing columns with the same names."""
    names = packed_df.schema["row"].dataType.names
    # Spark column names are case-insensitive, so an output also replaces a column differing only in case.
    names = [name.lower() if name.lower() in output_columns else name for name in names]
    columns = {name: col("row").getField(name) for name in names} | output_columns
    return packed_df.select([column.alias(name) for name, column in columns.items()])


def refresh_char_count(docs_df: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, after the text has been modified."""
    if "n_chars" not in docs_df.columns:
        return docs_df
    length = F.length("text").cast(docs_df.schema["n_chars"].dataType)
    return docs_df.withColumn("n_chars", coalesce(length, "n_chars"))
