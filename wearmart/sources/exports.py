"""Write and read single-file report exports."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
)
from pyspark.sql.types import ArrayType, StructType

from wearmart.folders import Folder
from wearmart.schemas import MART, TEXT, required_fields


def write_document(document_df: DataFrame, output_dir: str, file_name: str) -> str:
    """Write the ``body`` of a single-row DataFrame as a newline-terminated UTF-8 file.

    Returns the file path. The write is atomic and never overwrites an existing file.
    """
    target = Folder(document_df.sparkSession, output_dir)
    staging_name = f"_draft-{secrets.token_hex(8)}"
    staging_path = target.make_folder(staging_name)
    try:
        # Strip the trailing newline because the text writer appends its own.
        text_df = document_df.select(regexp_replace("body", r"\n\z", ""))
        text_df.coalesce(1).write.mode("append").text(
            staging_path, compression="none", lineSep="\n"
        )
        (part_file,) = (
            entry for entry in target.names(staging_name) if entry.startswith("part-")
        )
        target.move(f"{staging_name}/{part_file}", file_name)
    finally:
        target.discard(staging_name)
    return target.child(file_name)


def read_csv_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV report, adding ``row_no`` in file order."""
    df = spark.read.csv(
        path, MART, header=True, multiLine=True, escape='"', lineSep="\n"
    )
    # A multiline CSV file is read by a single task, so generated IDs are consecutive from zero.
    row_no = (monotonically_increasing_id() + 1).cast("int")
    return df.fillna("").select(row_no.alias("row_no"), *MART.names)


def read_json_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON report's items as rows, with ``report_user_id`` and ``row_no`` in array order."""
    schema = StructType(required_fields(user_id=TEXT, items=ArrayType(MART)))
    return (
        spark.read.json(path, schema, mode="FAILFAST")
        .select(
            col("user_id").alias("report_user_id"),
            posexplode("items").alias("i", "item"),
        )
        .select("report_user_id", (col("i") + 1).alias("row_no"), "item.*")
    )
